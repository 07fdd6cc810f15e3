"""Time series identity and sample deduplication.

Rows with the same series and `sample_ts` are deduplicated into one sample with their maximum
reading. If all readings are null or NaN, they form a stale marker, which signals the series' end.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    when,
    xxhash64,
    zeroifnull,
)

from changescore.functions.labels import label_pairs, label_text
from changescore.functions.times import period_start

SERIES_ID = ("series_high", "series_low")
VALID_READING = "nanvl(reading, NULL)"
CHUNK_S = 1800

_FEWEST_TASK_ROWS = 25_000
_MOST_TASK_ROWS = 500_000


def with_series_id(df: DataFrame, *columns: str) -> DataFrame:
    """Set `SERIES_ID` to a 128-bit hash of the given columns, which must not contain nulls.

    With ten billion series, the probability of any collision is below one in 10**18.
    """
    hashes = (
        expr(f"xxhash64('{id_col}', {', '.join(columns)})") for id_col in SERIES_ID
    )
    return df.withColumns(dict(zip(SERIES_ID, hashes, strict=True)))


@dataclass(frozen=True)
class SeriesSet:
    """Samples normalized into a narrow `points` table and per-series metadata in `names`.

    Labels make up most of a row and repeat thousands of times a day. Separating them means only
    `SERIES_ID`, sample_ts and reading are sorted and shuffled, patterns are evaluated once per
    series, and labels are joined to the result at the end.
    """

    points: DataFrame
    names: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str] = ("metric",)) -> "SeriesSet":
        """Split samples into series, one per distinct combination of `key_cols` and label set.

        Both tables include `key_cols`. `names` adds label_map without absent labels, label_text,
        row_count, and the series' lowest and highest reading.
        """

        def add_series_id(source_df: DataFrame) -> DataFrame:
            return with_series_id(
                source_df.withColumn("pairs", label_pairs()), *key_cols, "pairs"
            )

        raw_stats = df.groupBy(
            *key_cols, expr("map_entries(label_map) AS spelling")
        ).agg(
            expr("count(*) AS row_count"),
            expr(f"min({VALID_READING}) AS lowest"),
            expr(f"max({VALID_READING}) AS highest"),
        )
        aggs = (
            "sum(row_count) AS row_count",
            "min(lowest) AS lowest",
            "max(highest) AS highest",
        )
        names = (
            add_series_id(
                raw_stats.withColumn("label_map", map_from_entries("spelling"))
            )
            .groupBy(*SERIES_ID, *key_cols, "pairs")
            .agg(*map(expr, aggs))
            .selectExpr("* EXCEPT (pairs)", "map_from_entries(pairs) AS label_map")
            .withColumn("label_text", label_text())
        )
        return cls(
            add_series_id(df).select(*SERIES_ID, *key_cols, "sample_ts", "reading"),
            names,
        )

    def where(self, condition: Column) -> "SeriesSet":
        """Filter series by a predicate on their key columns, which is pushed down to the scan."""
        return SeriesSet(self.points.where(condition), self.names.where(condition))

    def named(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Replace the series ids in `df` with columns computed from `names`."""
        metadata_df = self.names.select(*SERIES_ID, *columns)
        return metadata_df.join(df, list(SERIES_ID)).drop(*SERIES_ID)


def aggregate_by_timestamp(
    points: DataFrame,
    sizes: DataFrame,
    key_cols: Sequence[str] = SERIES_ID,
    chunk_s: int = CHUNK_S,
) -> DataFrame:
    """Compute row_count and the `low` and `high` valid reading per series and `sample_ts`.

    `sizes` holds each series' row_count. Rows are partitioned by series and `chunk`, the start of
    their `chunk_s`-second interval, so per-chunk operations need no further shuffle.

    A row takes only a few bytes in files and shuffles, so partitions are sized by row count.
    Map-side aggregation would hold a whole input split in memory for little benefit. It is used
    only for series too large for one task, whose duplicates could otherwise skew a partition.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        aggs = ("sum(row_count) AS row_count", "min(low) AS low", "max(high) AS high")
        return df.groupBy(*key_cols, "chunk", "sample_ts").agg(*map(expr, aggs))

    key = xxhash64(*key_cols)
    hot_keys_agg = collect_list(when(col("row_count") > _MOST_TASK_ROWS, key))
    total, hot_keys = sizes.agg(zeroifnull(F.sum("row_count")), hot_keys_agg).first()
    df = points.select(
        *key_cols,
        period_start("sample_ts", chunk_s).alias("chunk"),
        "sample_ts",
        expr("1L AS row_count"),
        *(expr(VALID_READING).alias(name) for name in ("low", "high")),
    )
    if hot_keys:
        df = df.where(~key.isin(hot_keys)).union(
            aggregate(df.where(key.isin(hot_keys)))
        )
    cores = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, total // _FEWEST_TASK_ROWS), total // _MOST_TASK_ROWS + 1, 2
    )
    return aggregate(df.repartition(num_partitions, *key_cols, "chunk"))


def deduplicate_samples(
    points: DataFrame, key_cols: Sequence[str] = SERIES_ID, chunk_s: int = CHUNK_S
) -> DataFrame:
    """Return one `reading` per series and `sample_ts`, excluding stale markers.

    The result is partitioned as in `aggregate_by_timestamp`. The points are counted first, so they
    are read twice.
    """
    valid_df = points.where(f"{VALID_READING} IS NOT NULL")
    sizes = valid_df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    samples = aggregate_by_timestamp(valid_df, sizes, key_cols, chunk_s)
    return samples.selectExpr(*key_cols, "chunk", "sample_ts", "high AS reading")
