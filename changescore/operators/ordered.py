"""Window functions for groups too large for one task.

A standard window sorts each group in a single task. `ordered_scan` splits the groups into chunks
of consecutive rows, evaluates the window within each chunk, and carries values across chunk
boundaries using one summary row per chunk. The result is identical to the standard window's.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from changescore.functions.json_text import nested_literal
from changescore.workspace import materialize

MIN_CHUNK_ROWS_SETTING = "spark.changescore.minChunkRows"
_MIN_CHUNK_ROWS = 25_000
_MAX_CHUNKS = 4096
_SAMPLES_PER_CHUNK = 20


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated in chunks.

    `over` evaluates it over a window, `summary` aggregates a chunk into a value that can be passed
    back to `over`, and `combine` merges the current chunk's result with that of the other chunks.
    """

    value: Column
    over: Callable[[Column, WindowSpec, Sequence[str]], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: str) -> WindowMeasure:
    """Select the previous row's columns as a struct; null for a group's first row."""
    return WindowMeasure(
        struct(*columns),
        lambda value, window, order: lag(value).over(window.orderBy(*order)),
        max_by,
        coalesce,
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Select the next row's columns as a struct; null for a group's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda value, window, order: lead(value).over(window.orderBy(*order)),
        min_by,
        coalesce,
    )


def sum_before(amount: Column) -> WindowMeasure:
    """Sum `amount` over all preceding rows; 0 if there are none."""
    return WindowMeasure(
        amount,
        lambda value, window, order: zeroifnull(
            F.sum(value).over(_preceding_rows_window(window, order))
        ),
        lambda value, _: F.sum(value),
        lambda local_sum, carry: local_sum + zeroifnull(carry),
    )


def max_before(value: Column) -> WindowMeasure:
    """Compute the maximum non-null value over all preceding rows."""
    return WindowMeasure(
        value,
        lambda value, window, order: F.max(value).over(
            _preceding_rows_window(window, order)
        ),
        lambda value, _: F.max(value),
        greatest,
    )


def min_after(value: Column) -> WindowMeasure:
    """Compute the minimum non-null value over all following rows."""
    return WindowMeasure(
        value,
        # Reverse the order: Spark updates a growing frame cheaply but recomputes a shrinking one.
        lambda value, window, order: F.min(value).over(
            _preceding_rows_window(window, list(map(desc, order)))
        ),
        lambda value, _: F.min(value),
        least,
    )


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_id: Column | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order`.

    `chunk_id` must be non-decreasing along `order`. It may be null for all rows of a small group,
    or None if all groups are small. Keys must not be null. `df` is read twice unless `chunk_id` is
    None, so it should be cheap to compute, cached or materialized.
    """
    if chunk_id is None:
        return df.withColumns(
            _build_window_columns(measures, Window.partitionBy(*keys), order)
        )
    chunk_keys = [*keys, "_chunk"]
    chunked_df = df.withColumn("_chunk", chunk_id)
    sort_key = struct(*order)
    summary_df = (
        chunked_df.dropna(subset="_chunk")
        .groupBy(*chunk_keys)
        .agg(
            *(
                measure.summary(measure.value, sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    carry_df = summary_df.select(
        *chunk_keys,
        *(
            measure.over(col(name), Window.partitionBy(*keys), ["_chunk"]).alias(
                f"_carried_{name}"
            )
            for name, measure in measures.items()
        ),
    )
    partial_df = chunked_df.withColumns(
        _build_window_columns(measures, Window.partitionBy(*chunk_keys), order)
    )
    combined_cols = {
        name: measure.combine(col(name), col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    temp_cols = ["_chunk", *(f"_carried_{name}" for name in measures)]
    # The window output is already sorted by chunk, so a sort-merge join shuffles only the summaries.
    return (
        partial_df.join(carry_df.hint("merge"), chunk_keys, "left")
        .withColumns(combined_cols)
        .drop(*temp_cols)
    )


def range_partitioned_scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Run `ordered_scan` on materialized rows whose sort key (e.g. text) has no natural chunks.

    Chunks come from range partitioning. Spark resamples on each run, so they are materialized.
    """
    num_chunks = min(df.count() // _get_min_chunk_rows(df), _MAX_CHUNKS)
    if num_chunks <= 2:
        return ordered_scan(df, keys, order, None, **measures)
    partitioned_df = df.repartitionByRange(num_chunks, *keys, *order)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    return ordered_scan(partitioned_df, keys, order, col("_range"), **measures).drop(
        "_range"
    )


def build_balanced_chunks(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> Column | None:
    """Build a `chunk_id` for `ordered_scan` when the leading sort column is a skewed integer.

    Sampling finds the hot keys and the boundaries that split them into even chunks. The expected
    sample size is at most 81,920 rows for any input, and the sample affects only performance.
    """
    row_count = df.count()
    rows_per_chunk = max(_get_min_chunk_rows(df), row_count / _MAX_CHUNKS)
    if row_count <= 2 * rows_per_chunk:
        return None
    fraction = min(1.0, _SAMPLES_PER_CHUNK / rows_per_chunk)
    stride = math.ceil(rows_per_chunk * fraction)
    key_hash = xxhash64(*keys)
    hot_groups = (
        df.select(key_hash.alias("group"), position_col)
        .sample(fraction, seed=0)
        .groupBy("group")
        .agg(collect_list(position_col).alias("positions"))
        .where(size("positions") > 2 * stride)
        .collect()
    )
    if not hot_groups:
        return None
    positions = sorted(value for row in hot_groups for value in row.positions)
    boundaries = sorted(set(positions[stride::stride]))
    return when(
        key_hash.isin([row.group for row in hot_groups]),
        _bucket_index(col(position_col), boundaries),
    )


def _get_min_chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_CHUNK_ROWS_SETTING, str(_MIN_CHUNK_ROWS)))


def _bucket_index(position: Column, boundaries: list[int]) -> Column:
    """Count the sorted boundaries that are at most `position`, using binary search."""
    boundary_array = nested_literal(boundaries, "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = try_element_at(boundary_array, index + step) <= position
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _build_window_columns(
    measures: dict[str, WindowMeasure], window: WindowSpec, order: Sequence[str]
) -> dict[str, Column]:
    return {
        name: measure.over(measure.value, window, order)
        for name, measure in measures.items()
    }


def _preceding_rows_window(
    window: WindowSpec, order: Sequence[Column | str]
) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
