"""Parse broker records into change events.

A record is identified by (topic, partition_no, record_offset); an archive may contain duplicates.
Its value is a JSON payload, bare or wrapped as `{"schema": ..., "payload": ...}`, or null for a
tombstone. The payload holds the operation, the before and after images, and the database log
sequence number (`lsn`). Producer retries redeliver the same change at a new offset.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from changescore.functions.json_text import (
    leading_member_sql,
    member_sql,
    object_sql,
    parse_sql,
)
from changescore.functions.rows import text_sql, try_cast_sql
from changescore.operators.picking import first_per_key
from changescore.operators.projection import with_pushdown_barrier, with_json_object
from changescore.schemas import CAPTURED_TABLES, SourceTable

OPERATIONS = ("c", "u", "d", "r")
DEFAULT_KEY = "id"

# The offset comes first because Spark sorts fastest on a high-cardinality leading column.
RECORD_ID = ("record_offset", "partition_no", "topic")
CHANGE_ID = ("lsn", "row_key", "op", "topic")
LOG_ORDER = ("lsn", "partition_no", "record_offset")

# Treat invalid UTF-8 as malformed; the parser would otherwise silently replace the bad bytes.
VALUE_TEXT = "try_validate_utf8(string(record_value)) AS text"
# Whether the JSON in column `text` has an object-valued `schema`, usually its first field.
HAS_SCHEMA = f"""
    startswith(text, '{{"schema":{{')
    OR {parse_sql("text", "schema struct<type string>")}.schema IS NOT NULL
"""

_PAYLOAD = (
    "before string, after string, op string, ts_ms bigint, "
    "source struct<lsn bigint, ts_ms bigint, txId bigint, schema string, `table` string>"
)
# Null and missing payloads both parse to null, so the JSON keys are checked only in that case.
_IS_WRAPPED = """
    envelope.payload IS NOT NULL
    OR envelope IS NOT NULL AND array_contains(json_object_keys(text), 'payload')
"""
_AFTER_SCHEMA = """substring_index(text, '"payload"', -1)"""
_IMAGE_PATH = "if(is_wrapped, '.payload.', '.') || name"
_IMAGES = f"""
    zip_with(
        array('before', 'after'),
        array(payload.before, payload.after),
        (name, parsed) -> {object_sql("text", _IMAGE_PATH, "parsed", _AFTER_SCHEMA)}) AS images
"""
_ESCAPED_LETTER = r"\u00"
_MAX_MILLIS = (2**63 - 1) // 1000
_REJECTION_REASON = f"""
    CASE
        WHEN NOT is_object THEN 'not_json'
        WHEN NOT has_payload THEN 'no_payload'
        WHEN op IS NULL OR op NOT IN {OPERATIONS} THEN 'bad_op'
        WHEN lsn IS NULL OR commit_ts IS NULL THEN 'no_position'
        WHEN row_key IS NULL THEN 'no_key'
    END
"""


def parse_records(
    records: DataFrame, tables: tuple[SourceTable, ...] = CAPTURED_TABLES
) -> DataFrame:
    """Parse each non-tombstone record in a single pass. Supports streaming DataFrames.

    Adds op, lsn, commit_ts, ts_ms (capture time), tx_id, source_table, before and after (compact
    JSON objects or null), row_key (the primary key as a string) and problem (null for a valid
    change). The primary key defaults to `id` for topics not covered by `tables`.
    """
    envelopes = _open(
        records.where("record_value IS NOT NULL"),
        f"payload struct<{_PAYLOAD}>, {_PAYLOAD}",
    )
    bare_sql = "struct(envelope.before, envelope.after, envelope.op, envelope.ts_ms, envelope.source)"
    payloads = envelopes.selectExpr(
        "*", f"if(is_wrapped, envelope.payload, {bare_sql}) AS payload"
    )
    keyed = with_pushdown_barrier(
        payloads.selectExpr("*", _IMAGES), row_key=_row_key(tables)
    )
    flattened = keyed.selectExpr(
        *records.columns,
        "payload.op",
        "payload.source.lsn",
        f"if(payload.source.ts_ms BETWEEN -{_MAX_MILLIS} AND {_MAX_MILLIS}, "
        "timestamp_millis(payload.source.ts_ms), NULL) AS commit_ts",
        "payload.ts_ms",
        "payload.source.txId AS tx_id",
        "concat(payload.source.schema, '.', payload.source.table) AS source_table",
        "images[0] AS before",
        "images[1] AS after",
        "row_key",
        "envelope IS NOT NULL AS is_object",
        "payload IS NOT NULL AS has_payload",
    )
    return flattened.selectExpr(
        "* EXCEPT (is_object, has_payload)", f"{_REJECTION_REASON} AS problem"
    )


def parse_topic(records: DataFrame, table: SourceTable) -> DataFrame:
    """Apply `parse_records` to a single table's topic."""
    return parse_records(records.where(col("topic") == table.topic), (table,))


def parse_change_events(
    records: DataFrame,
    table: SourceTable | None = None,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return valid change events for one table or all tables, without deduplicating.

    `only` restricts the operations. Values that cannot match are filtered out before parsing.
    """
    predicate = isnull("problem")
    if only is not None:
        substrings = [*(f'"{op}"' for op in only), _ESCAPED_LETTER]
        prefilters = (
            f"contains(string(record_value), {text_sql(substring)})"
            for substring in substrings
        )
        records = records.where(" OR ".join(prefilters))
        predicate &= col("op").isin(*only)
    parsed = parse_records(records) if table is None else parse_topic(records, table)
    return parsed.where(predicate).drop("problem")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by topic, partition and offset. Redeliveries at new offsets are kept."""
    return records.dropDuplicates(list(RECORD_ID))


def deduplicate_changes(delivered: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate changes, keeping the delivery with the lowest (partition, offset).

    Returns the change and record ID columns plus `columns`.
    """
    projected = delivered.select(*CHANGE_ID, "partition_no", "record_offset", *columns)
    return first_per_key(projected, CHANGE_ID, ["partition_no", "record_offset"])


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return malformed records with their raw bytes and rejection reason, excluding tombstones."""
    return parsed.where("problem IS NOT NULL").selectExpr(
        "topic",
        "partition_no",
        "record_offset",
        "record_ts",
        "problem AS reason",
        "bigint(octet_length(record_value)) AS value_bytes",
        "record_key",
        "record_value",
    )


def with_payload(records: DataFrame) -> DataFrame:
    """Add `payload` (the full payload as compact JSON) and `has_schema`.

    `payload` is null unless the value is a single JSON object whose payload is also an object.
    `has_schema` indicates whether the value embeds a schema object.
    """
    wrapped_sql = object_sql("text", "'.payload'", "envelope.payload", _AFTER_SCHEMA)
    bare_sql = member_sql("text", "''")
    payload_sql = f"CASE WHEN is_wrapped THEN {wrapped_sql} WHEN envelope IS NOT NULL THEN {bare_sql} END"
    envelopes = _open(records, "payload string")
    payloads = with_pushdown_barrier(
        envelopes, payload=payload_sql, has_schema=f"is_wrapped AND ({HAS_SCHEMA})"
    )
    return payloads.select(*records.columns, "payload", "has_schema")


def with_typed_rows(changes: DataFrame, table: SourceTable, **images: str) -> DataFrame:
    """Parse JSON row images into structs with the table's schema.

    Each keyword maps an output column to an image column. Missing fields and values of the wrong
    type become null, unknown fields are ignored, and a null image yields a null struct.
    """
    string_schema = ", ".join(f"`{name}` string" for name in table.columns)
    raw_structs = {
        f"_{name}": parse_sql(image, string_schema) for name, image in images.items()
    }
    typed_structs = {
        name: _typed_row(table, f"_{name}", image) for name, image in images.items()
    }
    return (
        with_pushdown_barrier(changes, **raw_structs)
        .withColumns(typed_structs)
        .drop(*raw_structs)
    )


def typed_key(table: SourceTable) -> Column:
    """Cast `row_key` to the table's primary key type."""
    return expr(try_cast_sql("row_key", table.key.type))


def _typed_row(table: SourceTable, raw_struct: str, image: str) -> Column:
    fields = []
    for field in table.fields:
        raw_value = f"{raw_struct}.`{field.name}`"
        value = try_cast_sql(raw_value, field.type)
        if field.type in ("int", "bigint"):
            # Spark renders very large and very small numbers in scientific notation.
            # Accept it for JSON numbers, but not for quoted strings.
            is_number = f"contains({raw_value}, 'E') AND NOT contains({image}, '\"' || {raw_value} || '\"')"
            number = f"try_cast(try_cast({raw_value} AS double) AS {field.type})"
            value = f"if({is_number}, {number}, {value})"
        fields.append(f"{value} AS `{field.name}`")
    return expr(f"if({raw_struct} IS NULL, NULL, struct({', '.join(fields)}))")


def _open(records: DataFrame, schema: str) -> DataFrame:
    """Add `text` (the decoded value), `envelope` (parsed with `schema`) and `is_wrapped`."""
    decoded = records.selectExpr("*", VALUE_TEXT)
    envelopes = with_json_object(decoded, "envelope", "text", schema)
    return envelopes.selectExpr("*", f"{_IS_WRAPPED} AS is_wrapped")


def _row_key(tables: tuple[SourceTable, ...]) -> str:
    image = "images[if(payload.op = 'd', 0, 1)]"
    key_sql = leading_member_sql(image, DEFAULT_KEY)
    for table in tables:
        if table.key.name != DEFAULT_KEY:
            table_key_sql = leading_member_sql(image, table.key.name)
            key_sql = f"if(topic = {text_sql(table.topic)}, {table_key_sql}, {key_sql})"
    return key_sql
