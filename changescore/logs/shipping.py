"""Convert log entries to search index documents and topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    from_json,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from changescore.functions.json_text import row_json
from changescore.functions.times import format_utc
from changescore.logs.entries import file_chunk, parse_log_lines
from changescore.operators.ordered import ordered_scan, sum_before
from changescore.sinks.topics import PARTITIONS

# Daily index name format that existing dashboards depend on.
INDEX_NAME = ".ds-filebeat-8.5.3-%s-000001"


def prepare_for_shipping(lines: DataFrame) -> DataFrame:
    """Parse log lines for shipping, retaining the raw text only for malformed lines."""
    raw_line = expr("if(entry_ts IS NULL, raw_line, NULL)")
    return parse_log_lines(lines).withColumn("raw_line", raw_line).drop("log")


def entry_to_json(include_file_id: bool = False) -> Column:
    """Serialize a log entry as nested JSON, optionally including the file ID next to the path."""
    file_fields = (
        "file_path AS path, string(file_id) AS id"
        if include_file_id
        else "file_path AS path"
    )
    return row_json(
        struct(
            format_utc("entry_ts", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("@timestamp"),
            expr("struct(host_name AS name) AS host"),
            expr(
                f"struct(byte_offset AS offset, struct({file_fields}) AS file) AS log"
            ),
            expr("log_stream AS stream"),
            "message",
            expr("struct('container' AS type) AS input"),
            expr("struct(agent_id AS id) AS agent"),
        )
    )


def build_entry_documents(entries: DataFrame) -> DataFrame:
    """Build documents for the daily (UTC) indexes, keyed by file ID and byte offset."""
    return entries.select(
        format_string(INDEX_NAME, format_utc("entry_ts", "yyyy.MM.dd")).alias(
            "index_name"
        ),
        concat_ws("+", "file_id", "byte_offset").alias("doc_id"),
        expr("string(NULL) AS doc_key"),
        entry_to_json().alias("document"),
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Parse stored JSON log documents into flat rows."""
    document_schema = (
        "`@timestamp` string, host struct<name string>, "
        "log struct<offset bigint, file struct<path string>>, stream string, message string, "
        "input struct<type string>, agent struct<id string>"
    )
    return documents.withColumn(
        "doc", from_json("document", document_schema)
    ).selectExpr(
        "bigint(substring_index(doc_id, '+', 1)) AS file_id",
        "doc.log.offset AS byte_offset",
        "index_name",
        "timestamp(doc.`@timestamp`) AS entry_ts",
        "doc.host.name AS host_name",
        "doc.agent.id AS agent_id",
        "doc.log.file.path AS file_path",
        "doc.stream AS log_stream",
        "doc.input.type AS input_type",
        "doc.message",
    )


def build_round_robin_messages(
    entries: DataFrame, sent_counts: DataFrame | None, include_file_id: bool
) -> DataFrame:
    """Build messages from log entries, assigning topic partitions round-robin per agent.

    Assignment resumes from each agent's `entries` count in `sent_counts`. Sequence numbers come
    from an ordered scan over file chunks, so a high-volume agent is spread across multiple tasks.
    """
    order_cols = ["file_id", "byte_offset"]
    chunk = struct("file_id", file_chunk())
    numbered = ordered_scan(
        entries, ["agent_id"], order_cols, chunk, turn=sum_before(lit(1))
    )
    if sent_counts is not None:
        numbered = numbered.join(sent_counts, "agent_id", "left")
        numbered = numbered.withColumn("turn", col("turn") + zeroifnull("entries"))
    return numbered.select(
        "file_id",
        "byte_offset",
        "agent_id",
        pmod("turn", lit(PARTITIONS)).cast("int").alias("partition_no"),
        entry_to_json(include_file_id).alias("record_value"),
    )
