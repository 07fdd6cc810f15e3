"""Parse raw container log lines into log entries.

A line is identified by (file_id, byte_offset); stored lines may contain duplicates. The container
runtime writes each entry as a JSON object with the string fields log, stream and time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, shiftright

from changescore.operators.projection import with_pushdown_barrier, with_json_object

LINE_ID = ("byte_offset", "file_id")
LINE_END = "byte_offset + octet_length(raw_line) + 1"

_PATH_PATTERN = (
    r"\A/var/log/containers/([^_/]+)_([^_/]+)_([^_/]+)-[0-9a-fA-F]{64}\.log\z"
)
_PATH_PARTS = ("pod", "namespace", "container")
_ENTRY_SCHEMA = "log variant, stream variant, time string"
_ENTRY_TS_SQL = r"""
    CASE WHEN entry.time RLIKE r'\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z'
        AND schema_of_variant(entry.log) = 'STRING' AND schema_of_variant(entry.stream) = 'STRING'
    THEN date_trunc('MILLISECOND', try_cast(entry.time AS timestamp)) END
"""


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add entry_ts, log_stream, log and message columns; `entry_ts` is null for malformed lines.

    Timestamps are truncated to milliseconds. `message` is `log` with one trailing newline removed.
    """
    parsed = with_json_object(lines, "entry", "raw_line", _ENTRY_SCHEMA)
    return (
        with_pushdown_barrier(parsed, entry_ts=_ENTRY_TS_SQL, log="string(entry.log)")
        .withColumns(
            {
                "log_stream": expr("string(entry.stream)"),
                "message": strip_trailing_newline("log"),
            }
        )
        .drop("entry")
    )


def parse_valid_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines and return the valid entries, including duplicates."""
    return parse_log_lines(lines).where("entry_ts IS NOT NULL")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by file_id and byte_offset."""
    return lines.dropDuplicates(list(LINE_ID))


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that could not be parsed as log entries."""
    return parsed.where("entry_ts IS NULL").select(
        "file_id", "byte_offset", "host_name", "agent_id", "file_path", "raw_line"
    )


def file_chunk() -> Column:
    """Return the index of the 1 MiB chunk where a line starts, used to partition ordered scans."""
    return shiftright("byte_offset", 20)


def extract_path_part(name: str) -> Column:
    """Extract the pod, namespace or container from `file_path`; null for a nonstandard path."""
    part = regexp_extract("file_path", _PATH_PATTERN, _PATH_PARTS.index(name) + 1)
    return nullif(part, lit("")).alias(name)


def strip_trailing_newline(column: str) -> Column:
    """Remove one trailing newline from a string column, if present."""
    return expr(
        f"if(endswith({column}, chr(10)), left({column}, length({column}) - 1), {column})"
    )
