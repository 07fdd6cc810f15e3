"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Totals are additive, so a batch of deltas is applied without reading any other document: an insert
adds its count, a delete subtracts it, and an update does both. The cost of a batch therefore
depends on its own size, not on the size of the corpus.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit

from changescore.llm.corpus import select_texts
from changescore.llm.tokenizing import TextEncoder
from changescore.operators.bounded import create_literal_table
from changescore.workspace import glob_paths

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, source, lang, tokenizer (file name and hash) and n_tokens for each row.

    Counts cover the full text without added special tokens; null text has zero tokens. Every row is
    counted, including those with a null or duplicate doc_id. Other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = encoder.value.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(bounds))
            )

    texts_df = select_texts(
        documents, col("source").cast("string"), col("lang").cast("string")
    )
    counts_df = texts_df.mapInArrow(
        count, "doc_id bigint, source string, lang string, n_tokens bigint"
    )
    versioned_df = counts_df.withColumn("tokenizer", lit(encoder.value.version))
    return versioned_df.select("doc_id", *GROUP_COLUMNS, "n_tokens")


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their token counts."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones; a document may also change groups."""
    return delete_deltas(old_counts).union(insert_deltas(new_counts))


@dataclass(frozen=True)
class TokenTotals:
    """Token totals stored in a folder, with one numbered version per committed batch.

    Each version is written to a staging directory and then renamed into place. The rename
    atomically publishes the totals and records the batch, so a crash can neither lose a batch nor
    apply it twice. If two writers start from the same version, the second to commit fails and can
    retry.

    A null source or language forms its own group, and a null count is treated as zero. Groups whose
    document and token totals are both zero are dropped. Batches may arrive out of order, so a
    delete committed before its insert shows as a negative total until the insert arrives.
    """

    spark: SparkSession
    folder: str

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply deltas idempotently; do nothing and return False if `batch_id` is already committed.

        With `foreachBatch`, pass the micro-batch id.
        """
        versions = self._versions()
        batch_dir = f"batch-{quote(str(batch_id), safe='')}"
        if any(version.endswith(f"/{batch_dir}") for version in versions):
            return False
        combined_df = reduce(DataFrame.unionByName, deltas, self._read(versions))
        sums = (
            F.sum(measure).alias(measure) for measure in ("n_documents", "n_tokens")
        )
        totals_df = (
            combined_df.groupBy(*GROUP_COLUMNS)
            .agg(*sums)
            .where("n_documents != 0 OR n_tokens != 0")
        )
        staging_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        totals_df.write.parquet(f"{staging_path}/{batch_dir}")
        self._rename(staging_path, f"{self.folder}/version-{len(versions):012d}")
        return True

    def read(self) -> DataFrame:
        """Return the current totals: source, lang, tokenizer, n_documents and n_tokens."""
        return self._read(self._versions())

    def with_subtotals(self) -> DataFrame:
        """Return the totals and per-tokenizer subtotals, flagged by `all_sources` and `all_langs`."""
        sets = [
            GROUP_COLUMNS,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        return (
            self.read()
            .groupingSets(sets, *GROUP_COLUMNS)
            .agg(
                (grouping("source") == 1).alias("all_sources"),
                (grouping("lang") == 1).alias("all_langs"),
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )

    def _versions(self) -> list[str]:
        return sorted(glob_paths(self.spark, f"{self.folder}/version-*/batch-*"))

    def _read(self, versions: list[str]) -> DataFrame:
        if not versions:
            return create_literal_table(self.spark, [], TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(versions[-1])

    def _rename(self, source: str, target: str) -> None:
        """Rename using Hadoop's `FileContext`, which fails if the target exists."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source = hadoop.Path(source)
        target = hadoop.Path(target)
        no_options = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 0
        )
        context = hadoop.FileContext.getFileContext(
            self.spark._jsc.hadoopConfiguration()
        )
        context.rename(source, target, no_options)


def _signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    n_tokens_sql = f"{sign} * coalesce(bigint(n_tokens), 0) AS n_tokens"
    return counts_df.selectExpr(*GROUP_COLUMNS, f"{sign}L AS n_documents", n_tokens_sql)
