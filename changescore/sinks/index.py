"""Document indexes stored as JSON Lines directories, ready for bulk loading into a search engine."""

import uuid
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, rtrim

from changescore.sinks.tables import write_staging
from changescore.workspace import glob_paths, path_exists, rename

_LINE_SCHEMA = "value string, index_name string, batch_id string"
_SOURCE_MEMBER = ',"_source":'


class DocumentIndexes:
    """A sink with one directory per index and one `{"_id":...,"_source":{...}}` line per document.

    Document rows have the columns index_name, doc_id, doc_key (the source message key, or null)
    and document (a JSON object string, stored verbatim).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def append(self, documents: DataFrame, tag: str | None = None) -> None:
        """Append documents, whose IDs must be new to their index. Idempotent per index and tag."""
        header = expr(
            "to_json(named_struct('_id', doc_id, '_key', doc_key), map('ignoreNullFields', 'true'))"
        )
        line = concat(
            rtrim(header, lit("}")), lit(_SOURCE_MEMBER), "document", lit("}")
        )
        lines = documents.select(line.alias("value"), "index_name")
        staging_dir = write_staging(
            lines, self._path, format="text", partitionBy="index_name"
        )
        for index_dir in glob_paths(self._spark, f"{staging_dir}/index_name=*"):
            batch_dir = (
                f"{self._path}/{basename(index_dir)}/batch_id={tag or uuid.uuid4().hex}"
            )
            if not path_exists(self._spark, batch_dir):
                rename(self._spark, index_dir, batch_dir)

    def read(self) -> DataFrame:
        """Read all documents from all indexes."""
        header_sql = f"substring_index(value, '{_SOURCE_MEMBER}', 1)"
        body_sql = f"substring(value, length({header_sql}) + {len(_SOURCE_MEMBER) + 1})"
        if glob_paths(self._spark, f"{self._path}/index_name=*"):
            lines = self._spark.read.schema(_LINE_SCHEMA).text(self._path)
        else:
            lines = self._spark.createDataFrame([], _LINE_SCHEMA).limit(0)
        parts = lines.selectExpr(
            "index_name", f"{header_sql} || '}}' AS head", f"{body_sql} AS rest"
        )
        return parts.selectExpr(
            "index_name",
            "get_json_object(head, '$._id') AS doc_id",
            "get_json_object(head, '$._key') AS doc_key",
            "left(rest, length(rest) - 1) AS document",
        )
