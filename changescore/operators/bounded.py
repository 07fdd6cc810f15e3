"""Size guards for broadcast joins and for collecting settings tables to the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, inline
from pyspark.sql.types import StructType, TimestampType

from changescore.functions.json_text import nested_literal
from changescore.functions.rows import text_sql

BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_SETTINGS_ROWS = 10_000
MAX_POINT_LOOKUPS = 200


def broadcast_if_small(
    df: DataFrame, row_count: int, text_bytes: int | None = 0
) -> DataFrame:
    """Broadcast a narrow table of known size if it is small; otherwise let the join shuffle."""
    return broadcast(df) if _is_broadcastable(row_count, text_bytes) else df


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in `keys_df` before the shuffle, using a broadcast semi join.

    If the keys are too large to broadcast, return `rows` unchanged for the later join to filter.
    """
    is_small = _is_broadcastable(*keys_df.selectExpr(*_size_sql(keys_df)).first())
    return rows.join(broadcast(keys_df), keys_df.columns, "semi") if is_small else rows


def lookup(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str], position: str
) -> DataFrame:
    """Return the rows of a large table whose join keys match a row in `batch`.

    Matching rows must also be equal in `position`. Its values in the batch, or their range if there
    are many, are pushed down to the scan to skip files and pages. A small batch is broadcast to
    avoid shuffling the table. `batch` is read up to three times, so it should be cached or
    materialized.
    """
    is_timestamp = batch.schema[position].dataType == TimestampType()
    position_sql = f"unix_micros({position})" if is_timestamp else position

    def literal_sql(value: int | str) -> str:
        value_sql = text_sql(value) if isinstance(value, str) else str(value)
        return f"timestamp_micros({value_sql})" if is_timestamp else value_sql

    batch_keys = batch.select(*key_cols)
    stats = batch.selectExpr(
        f"min({position_sql})", f"max({position_sql})", *_size_sql(batch_keys)
    )
    low, high, row_count, text_bytes = stats.first()
    if not row_count:
        return table.limit(0)
    predicate = f"{position} BETWEEN {literal_sql(low)} AND {literal_sql(high)}"
    if row_count <= MAX_POINT_LOOKUPS and low != high:
        values = {value for (value,) in batch.selectExpr(position_sql).collect()}
        predicate = _balanced_or_sql(
            [f"{position} = {literal_sql(value)}" for value in sorted(values)]
        )
    batch_keys = broadcast_if_small(batch_keys, row_count, text_bytes)
    return (
        table.where(predicate)
        .join(batch_keys, list(key_cols), "semi")
        .select(table.columns)
    )


def collect_settings(table: DataFrame, description: str) -> list[Row]:
    """Collect a hand-maintained settings table, raising if it exceeds `MAX_SETTINGS_ROWS`."""
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"more than {MAX_SETTINGS_ROWS} {description}; divide them among several jobs"
        )
    return rows


def create_settings_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a settings DataFrame, broadcast if small enough. Inverse of `collect_settings`."""
    table = create_literal_table(spark, rows, schema)
    return broadcast(table) if len(rows) <= MAX_SETTINGS_ROWS else table


def create_literal_table(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan. Unlike `createDataFrame`, this needs no Python worker."""
    names = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    table = nested_literal(records, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(table))


def _size_sql(df: DataFrame) -> tuple[str, str]:
    """Build SQL aggregates for the row count and the total bytes in string and binary columns."""
    length_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return "count(*)", f"sum({' + '.join(['0L', *length_exprs])})"


def _is_broadcastable(row_count: int, text_bytes: int | None) -> bool:
    return row_count <= BROADCAST_ROWS and (text_bytes or 0) <= MAX_BROADCAST_BYTES


def _balanced_or_sql(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to keep the expression shallow.

    Parquet checks each OR branch against a page, but for an IN list it checks only the range.
    """
    mid = len(conditions) // 2
    if not mid:
        return conditions[0]
    return f"({_balanced_or_sql(conditions[:mid])} OR {_balanced_or_sql(conditions[mid:])})"
