"""Dashboard panel queries, evaluated per series or group at each tick of a timeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from changescore.functions.labels import label
from changescore.metrics.rules import Matcher, filter_by_matchers
from changescore.metrics.series import SERIES_ID, SeriesSet
from changescore.metrics.ticks import (
    compute_sliding_counts,
    compute_tick_states,
    compute_tick_values,
)
from changescore.metrics.timeline import Timeline
from changescore.operators.bounded import prefilter_by_keys
from changescore.workspace import materialize

# Metric names used by the panels, as defined by the exporters.
VOLUME_AVAILABLE = "kubelet_volume_stats_available_bytes"
VOLUME_CAPACITY = "kubelet_volume_stats_capacity_bytes"
CONSUMER_LAG = "kafka_consumergroup_lag"
PARTITION_OFFSET = "kafka_topic_partition_current_offset"
CONTAINER_SEEN = "container_last_seen"

BROKER_VOLUMES = Matcher(
    "persistentvolumeclaim", "=~", "data(-[0-9]+)?-(.+)-kafka-[0-9]+"
)
USER_TOPICS = Matcher("topic", "!=", "__consumer_offsets")


def pivot_metrics(timeline: Timeline, *matchers: Matcher, **metrics: str) -> DataFrame:
    """Pivot metrics into columns, with one row per label set and tick and null for missing values.

    Uses one aggregation instead of a join so that all metrics are evaluated in a single pass.
    """
    series = _select_series(timeline, list(metrics.values()), *matchers)
    values = series.named(
        compute_tick_values(series.points, timeline), "metric", "label_text"
    )
    metric_cols = (
        F.max(when(col("metric") == metric, col("value"))).alias(name)
        for name, metric in metrics.items()
    )
    eval_ts = timeline.clock.time_of("tick").alias("eval_ts")
    return values.groupBy("label_text", eval_ts).agg(*metric_cols)


def compute_free_space(
    timeline: Timeline, volume_matcher: Matcher = BROKER_VOLUMES
) -> DataFrame:
    """Compute the free space percentage of volumes that report both available bytes and capacity."""
    volume_stats = pivot_metrics(
        timeline,
        volume_matcher,
        available_bytes=VOLUME_AVAILABLE,
        capacity_bytes=VOLUME_CAPACITY,
    ).where("available_bytes IS NOT NULL AND capacity_bytes IS NOT NULL")
    return volume_stats.selectExpr(
        "*", "try_divide(available_bytes * 100, capacity_bytes) AS free_percent"
    )


def coalesce_metrics(timeline: Timeline, preferred: str, fallback: str) -> DataFrame:
    """Return the `preferred` metric per label set and tick, using `fallback` where it is missing."""
    return pivot_metrics(timeline, preferred=preferred, fallback=fallback).select(
        "label_text",
        "eval_ts",
        when(isnull("preferred"), fallback).otherwise(preferred).alias("metric"),
        coalesce("preferred", "fallback").alias("reading"),
    )


def compute_consumer_lag(
    timeline: Timeline, topic_pattern: str = ".*", group_pattern: str = ".*"
) -> DataFrame:
    """Compute lag per matching consumer group and topic, and its share of the total at each tick."""
    series = _select_series(
        timeline,
        [CONSUMER_LAG],
        Matcher("topic", "=~", f"(?s){topic_pattern}"),
        Matcher("consumergroup", "=~", f"(?s){group_pattern}"),
    )
    values = compute_tick_values(series.points, timeline)
    lags = (
        series.named(values, *_label_columns("consumergroup", "topic", "partition"))
        .groupBy("tick", "consumergroup", "topic")
        .agg(
            count("*").alias("series_count"),
            F.sum("value").alias("total_lag"),
            F.max("value").alias("max_lag"),
            expr("min_by(partition, struct(-value, partition)) AS worst_partition"),
        )
    )
    lags = materialize(lags, "lags")
    fleet_totals = lags.groupBy("tick").agg(F.sum("total_lag").alias("fleet_lag"))
    return lags.join(fleet_totals, "tick").select(
        timeline.clock.time_of("tick").alias("eval_ts"),
        *lags.drop("tick").columns,
        try_divide("total_lag", "fleet_lag").alias("fleet_share"),
    )


def compute_partition_activity(timeline: Timeline, window_s: int = 600) -> DataFrame:
    """Count offset samples and offset changes per topic partition over a sliding window."""
    series = _select_series(timeline, [PARTITION_OFFSET], USER_TOPICS)
    return series.named(
        compute_sliding_counts(series.points, timeline, window_s), "label_text"
    ).select(
        "label_text",
        timeline.clock.time_of("tick").alias("eval_ts"),
        "samples",
        "changes",
        expr("changes = 0 AS is_idle"),
    )


def find_overdue_containers(timeline: Timeline, timeout_s: int = 90) -> DataFrame:
    """Find containers that are still reported but were last seen at least `timeout_s` ago.

    `fresh_peers` counts the containers with the same name that are not overdue.
    """
    series = _select_series(timeline, [CONTAINER_SEEN])
    eval_time_s = f"tick * {timeline.clock.step_s}"
    # Null out the labels and age of fresh series so they aggregate to one count per name and tick.
    grouped = (
        series.named(
            compute_tick_values(series.points, timeline),
            "label_text",
            *_label_columns("container"),
        )
        .selectExpr(
            "tick",
            "container",
            f"if(value > {eval_time_s} - {timeout_s}, NULL, label_text) AS label_text",
            f"if(value > {eval_time_s} - {timeout_s}, NULL, {eval_time_s} - value) AS age_s",
        )
        .groupBy("tick", "container", "label_text", "age_s")
        .agg(count("*").alias("fresh_peers"))
    )
    grouped = materialize(grouped, "containers")
    overdue = grouped.where("label_text IS NOT NULL").drop("fresh_peers")
    fresh_counts = grouped.where("label_text IS NULL").select(
        "tick", "container", "fresh_peers"
    )
    return overdue.join(fresh_counts, ["tick", "container"], "left").select(
        "label_text",
        timeline.clock.time_of("tick").alias("eval_ts"),
        "age_s",
        zeroifnull("fresh_peers").alias("fresh_peers"),
    )


def find_restarted_containers(timeline: Timeline) -> DataFrame:
    """Detect restarts by finding containers with multiple series within the lookback window."""
    label_names = ["namespace", "pod", "container"]
    series = _select_series(timeline, [CONTAINER_SEEN])
    return (
        series.named(
            compute_tick_states(series.points, timeline), *_label_columns(*label_names)
        )
        .groupBy(*label_names, timeline.clock.time_of("tick").alias("eval_ts"))
        .agg(
            expr(f"count_if(age_s < {timeline.clock.lookback_s}) AS incarnations"),
            count("value").alias("running"),
        )
        .where("incarnations > 1")
    )


def _select_series(
    timeline: Timeline, metrics: Sequence[str], *matchers: Matcher
) -> SeriesSet:
    series = timeline.series.where(col("metric").isin(*metrics))
    if not matchers:
        return series
    series_metadata = materialize(
        filter_by_matchers(series.names, matchers), "matching-series"
    )
    return SeriesSet(
        prefilter_by_keys(series.points, series_metadata.select(*SERIES_ID)),
        series_metadata,
    )


def _label_columns(*names: str) -> list[Column]:
    return [label(name).alias(name) for name in names]
