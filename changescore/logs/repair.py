"""Reassemble split log messages and detect byte ranges lost during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, min_by

from changescore.logs.entries import (
    LINE_END,
    deduplicate_lines,
    file_chunk,
    parse_valid_entries,
    strip_trailing_newline,
)
from changescore.operators.ordered import lead_struct, max_before, ordered_scan
from changescore.workspace import materialize

_STREAM_KEY = ["file_id", "log_stream"]


def reassemble_messages(lines: DataFrame) -> DataFrame:
    """Return one row per message, concatenating fragments split by the container runtime.

    An entry without a trailing newline continues in the entry of the same stream that starts at its
    end offset. Such entries are rare, so only they and their continuations are sorted and grouped.
    """
    entries = parse_valid_entries(lines).selectExpr(
        *_STREAM_KEY,
        "byte_offset",
        "entry_ts",
        "log",
        f"{LINE_END} AS line_end",
        "endswith(log, chr(10)) AS is_complete",
    )
    entries = materialize(deduplicate_lines(entries), "log-entries")
    continuations = entries.where("NOT is_complete").selectExpr(
        *_STREAM_KEY, "line_end AS byte_offset", "true AS continues"
    )
    flagged = entries.join(
        continuations.distinct(), [*_STREAM_KEY, "byte_offset"], "left"
    )
    is_unsplit = expr("is_complete AND continues IS NULL")
    fragments = ordered_scan(
        materialize(flagged.where(~is_unsplit), "log-pieces"),
        _STREAM_KEY,
        ["byte_offset"],
        file_chunk(),
        head=max_before(expr("if(continues, NULL, byte_offset)")),
    )
    fragments = fragments.withColumn("head", expr("if(continues, head, byte_offset)"))
    reassembled = fragments.groupBy(*_STREAM_KEY, "head").agg(
        F.min("byte_offset").alias("byte_offset"),
        min_by("entry_ts", "byte_offset").alias("entry_ts"),
        count("*").alias("pieces"),
        max_by("is_complete", "byte_offset").alias("is_complete"),
        expr(
            "array_join(sort_array(collect_list(struct(byte_offset, log))).log, '') AS log"
        ),
    )
    unsplit = flagged.where(is_unsplit).withColumn("pieces", lit(1))
    columns = [
        "file_id",
        "byte_offset",
        "entry_ts",
        "log_stream",
        "pieces",
        "is_complete",
    ]
    return reassembled.unionByName(unsplit, allowMissingColumns=True).select(
        *columns, strip_trailing_newline("log").alias("message")
    )


def find_missing_ranges(lines: DataFrame) -> DataFrame:
    """Return the byte ranges missing between consecutive stored lines of each file."""
    spans = lines.selectExpr(
        "file_id", "byte_offset", f"{LINE_END} AS gap_start", "host_name", "file_path"
    ).distinct()
    return (
        ordered_scan(
            spans,
            ["file_id"],
            ["byte_offset"],
            file_chunk(),
            next=lead_struct("byte_offset"),
        )
        .where("next.byte_offset > gap_start")
        .selectExpr(
            "file_id",
            "gap_start",
            "next.byte_offset - gap_start AS missing_bytes",
            "host_name",
            "file_path",
        )
    )
