"""Reports on the stored samples themselves, which need no ticks."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hll_sketch_estimate, max_by

from changescore.functions.labels import escaped_label_text
from changescore.functions.sketches import distinct_sketch, percentiles
from changescore.functions.times import period_index, period_start
from changescore.metrics.series import (
    CHUNK_S,
    SERIES_ID,
    SeriesSet,
    deduplicate_samples,
    aggregate_by_timestamp,
)
from changescore.metrics.targets import discovered
from changescore.operators.ordered import lag_struct, ordered_scan, sum_before
from changescore.workspace import materialize

WINDOW_S = 300


def profile_series(samples: DataFrame) -> DataFrame:
    """Every series with its lifetime, longest gap, repeated rows and conflicting readings."""
    series = SeriesSet.of(samples)
    names = materialize(series.names, "series")
    # Stored labels compress so well that far too many would pass for small enough to broadcast.
    series = replace(series, names=names.hint("merge"))
    timed = aggregate_by_timestamp(series.points, names).withColumn(
        "sampled", expr("if(high IS NULL, NULL, unix_micros(sample_ts))")
    )
    # Gaps are measured inside each chunk of time first, and then between the chunks.
    in_chunk = f"OVER (PARTITION BY {', '.join(SERIES_ID)}, chunk ORDER BY sampled)"
    chunks = (
        timed.selectExpr("*", f"sampled - lag(sampled) {in_chunk} AS gap")
        .groupBy(*SERIES_ID, "chunk")
        .agg(
            count("sampled").alias("samples"),
            expr("count_if(sampled IS NULL) AS stale_markers"),
            expr("sum(row_count - 1) AS extra_rows"),
            expr("count_if(low != high) AS conflicts"),
            F.min("sampled").alias("opened"),
            F.max("sampled").alias("closed"),
            F.max("gap").alias("gap"),
        )
    )
    in_series = f"OVER (PARTITION BY {', '.join(SERIES_ID)} ORDER BY opened)"
    counts = ("samples", "stale_markers", "extra_rows", "conflicts")
    profiles = (
        chunks.selectExpr("*", f"opened - lag(closed) {in_series} AS gap_before")
        .groupBy(*SERIES_ID)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            expr("timestamp_micros(min(opened)) AS first_ts"),
            expr("timestamp_micros(max(closed)) AS last_ts"),
            expr("max(greatest(gap, gap_before)) div 1000 AS longest_gap_ms"),
        )
    )
    return series.named(
        profiles, "metric", escaped_label_text().alias("label_key"), "label_text"
    )


def estimate_label_cardinalities(samples: DataFrame) -> DataFrame:
    """Per metric and label: its rows and series, and about how many values it takes.

    Rows are folded into series first, so only those are split into their labels.
    """
    return (
        SeriesSet.of(samples)
        .names.selectExpr(
            "metric", "row_count", "explode(label_map) AS (label_name, text)"
        )
        .groupBy("metric", "label_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(distinct_sketch("text")).alias("est_values"),
            count("*").alias("est_series"),
        )
    )


def rollup(points: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Count, extremes, mean and newest sample per series id and window."""
    return (
        deduplicate_samples(points, chunk_s=window_s)
        .groupBy(*SERIES_ID, col("chunk").alias("window_start"))
        .agg(
            count("*").alias("samples"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            avg("reading").alias("mean_reading"),
            max_by("reading", "sample_ts").alias("last_reading"),
        )
    )


def compute_counter_increases(
    samples: DataFrame, window_s: int = WINDOW_S
) -> DataFrame:
    """The growth of each counter per window. A fall is a reset, after which it grew from zero."""
    series = SeriesSet.of(samples.where(col("metric").endswith("_total")))
    counters = deduplicate_samples(series.points)
    chunk = period_index("sample_ts", CHUNK_S)
    increases = (
        ordered_scan(
            counters, SERIES_ID, ["sample_ts"], chunk, prior=lag_struct("reading")
        )
        .where("prior IS NOT NULL")
        .groupBy(*SERIES_ID, period_start("sample_ts", window_s).alias("window_start"))
        .agg(
            expr(
                "sum(reading - if(reading < prior.reading, 0, prior.reading)) AS increase"
            ),
            expr("count_if(reading < prior.reading) AS resets"),
        )
        .withColumn("per_second", col("increase") / window_s)
    )
    return series.named(increases, "metric", "label_text")


def compute_latency_percentiles(
    samples: DataFrame, window_s: int = WINDOW_S
) -> DataFrame:
    """Fleet-wide percentiles of every latency metric per window."""
    series = SeriesSet.of(samples.where(col("metric").contains("latency")))
    latencies = series.named(deduplicate_samples(series.points), "metric")
    window = period_start("sample_ts", window_s).alias("window_start")
    return latencies.groupBy("metric", window).agg(
        count("*").alias("samples"),
        *percentiles("reading", p50=0.5, p95=0.95, p99=0.99),
        F.max("reading").alias("max_reading"),
    )


def compute_scrape_availability(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """How many scrapes each target answered, and its longest streak of failed ones."""
    scrapes = deduplicate_samples(samples.where("metric = 'up'"), ["target_id"])
    chunk = period_index("sample_ts", CHUNK_S)
    # Failures belong to one streak if the same number of successes lies before them.
    answered = sum_before(expr("int(reading != 0)"))
    streaks = (
        ordered_scan(scrapes, ["target_id"], ["sample_ts"], chunk, answered=answered)
        .groupBy("target_id", "answered")
        .agg(count("*").alias("scrapes"), expr("count_if(reading = 0) AS failed"))
    )
    totals = streaks.groupBy("target_id").agg(
        F.sum("scrapes").alias("scrapes"),
        F.sum("failed").alias("failed"),
        F.max("failed").alias("longest_failure"),
    )
    places = targets.select(
        "target_id",
        discovered("pod_name").alias("pod_name"),
        discovered("pod_node_name").alias("node_name"),
    )
    return totals.join(places, "target_id", "left").selectExpr(
        *places.columns,
        "scrapes",
        "failed",
        "(scrapes - failed) / scrapes AS availability",
        "longest_failure",
    )
