"""Select the first, last or top N rows per key.

Rows are reduced map-side before the shuffle, so each task shuffles only a few rows even for a
hot key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, pmod, struct, xxhash64


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order`."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted by `order` with nulls first."""
    return _select_row_per_key(df, keys, order, max_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order` and numbered from 1 in `rank_col`."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        # Above the threshold Spark limits only after the shuffle, so limit per salted key first.
        salt = pmod(xxhash64(*df.columns), lit(256))
        df = _rank_and_limit(df, [*keys, salt], order, n, rank_col).drop(rank_col)
    return _rank_and_limit(df, keys, order, n, rank_col)


def _rank_and_limit(
    df: DataFrame,
    partition_keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = agg_func(expr(f"struct({value_cols_sql})"), struct(*order))
    return df.groupBy(*keys).agg(selected_row.alias("picked")).select(*keys, "picked.*")
