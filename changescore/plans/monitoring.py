"""Jobs that ingest raw readings as metric samples and build chart data and reports from them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changescore.metrics import charts, naming, reports, targets
from changescore.metrics.ingest import ingest, unusable_readings
from changescore.plans.inputs import naming_rules, load_timeline
from changescore.session import run_concurrently
from changescore.sinks.quarantine import replace_quarantine
from changescore.sinks.tables import replace_output
from changescore.sources.tables import read_table, stream_table
from changescore.streaming.metrics import LatestSamplesJob, RollupJob
from changescore.workspace import new_work_dir


def select_pod_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pod ports that each monitor scrapes.

    Returns one row per monitor and target matching its namespace, label and port selectors.
    Unlisted pods are not monitored.
    """
    return targets.monitored_pods(read_table(spark, data_dir, "scrape_targets"))


def relabel_node_targets(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[targets.ScrapeJob] = targets.NODE_JOBS,
) -> DataFrame:
    """Resolve each node's scrape address and target labels.

    Returns one row per target of the node jobs, after relabelling. Nodes are scraped through the
    Kubernetes API server proxy.
    """
    return targets.scrape_addresses(read_table(spark, data_dir, "scrape_targets"), jobs)


def name_bean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each JMX MBean to its metric name and labels.

    Returns one row per MBean with the first matching naming rule. Unmatched MBeans, whose readings
    are dropped, have nulls instead.
    """
    readings_df = read_table(spark, data_dir, "raw_readings")
    return naming.bean_names(readings_df, naming_rules(spark, data_dir))


def naming_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the MBeans each naming rule matches and those for which it is the first match.

    Rules with no matches can be removed. A rule with `shadowed_by` set may need a higher priority.
    """
    readings_df = read_table(spark, data_dir, "raw_readings")
    return naming.rule_coverage(
        readings_df, read_table(spark, data_dir, "naming_rules")
    )


def ingest_pod_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job: targets.ScrapeJob = targets.BROKER_PODS,
) -> DataFrame:
    """Ingest broker pod readings as samples, applying MBean naming rules and adding pod labels.

    Returns one row per target, series and timestamp. Counts of readings from unknown targets or
    unmatched MBeans are written to quarantine.
    """
    output_dir = output_dir or new_work_dir(spark, "ingest")
    rules = naming_rules(spark, data_dir)
    write_samples = partial(_store_samples, spark, data_dir, output_dir, job, rules)
    write_quarantine = partial(
        _quarantine_invalid_readings, spark, data_dir, output_dir, rules
    )
    samples_df, _ = run_concurrently(spark, [write_samples, write_quarantine])
    return samples_df


def ingest_container_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job: targets.ScrapeJob = targets.CONTAINERS,
) -> DataFrame:
    """Ingest container readings as samples, dropping unused series.

    Returns one row per target, series and timestamp. Scraped labels take precedence over node
    labels because they describe the container.
    """
    return _store_samples(
        spark, data_dir, output_dir or new_work_dir(spark, "ingest"), job
    )


def ingest_kubelet_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job: targets.ScrapeJob = targets.KUBELETS,
) -> DataFrame:
    """Ingest node and volume readings as samples.

    Returns one row per target, series and timestamp. Node labels take precedence, and conflicting
    scraped labels are prefixed with `exported_`.
    """
    return _store_samples(
        spark, data_dir, output_dir or new_work_dir(spark, "ingest"), job
    )


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the series in the sample store.

    Returns one row per series with its first and last sample times, longest gap, and counts of
    stale markers, duplicate rows and timestamps with conflicting readings. `label_key` is the label
    text with separators escaped, which distinguishes label sets that render as the same text.
    """
    return reports.profile_series(read_table(spark, data_dir, "metric_samples"))


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label cardinality to find the labels that drive series count and storage cost.

    Returns one row per metric and label with row, series and approximate distinct value counts.
    """
    return reports.estimate_label_cardinalities(
        read_table(spark, data_dir, "metric_samples")
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's increase and per-second rate over five-minute windows.

    Raw counter values are of little use because they reset to zero on process restart. Resets are
    counted, and the increase is adjusted for them.
    """
    return reports.compute_counter_increases(
        read_table(spark, data_dir, "metric_samples")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles across all series of each latency metric.

    Returns approximate percentiles and the exact maximum per metric and five-minute window.
    """
    return reports.compute_latency_percentiles(
        read_table(spark, data_dir, "metric_samples")
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's scrape success rate and maximum number of consecutive failures.

    Includes the target's pod and node to help locate failures.
    """
    samples_df = read_table(spark, data_dir, "metric_samples")
    return reports.compute_scrape_availability(
        samples_df, read_table(spark, data_dir, "scrape_targets")
    )


def volume_free_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of free space on broker volumes.

    Returns one row per volume and 30-second tick where both available bytes and capacity are
    present.
    """
    return charts.compute_free_space(load_timeline(spark, data_dir))


def volume_bytes_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available bytes for all volumes, falling back to capacity to fill gaps.

    Returns one row per volume and 30-second tick. Capacity is only an upper bound, so `metric`
    identifies the source of each value.
    """
    timeline = load_timeline(spark, data_dir)
    return charts.coalesce_metrics(
        timeline, charts.VOLUME_AVAILABLE, charts.VOLUME_CAPACITY
    )


def consumer_lag_by_group(
    spark: SparkSession, data_dir: str, topics: str = ".*", groups: str = ".*"
) -> DataFrame:
    """Compute consumer lag for the groups and topics matching the given patterns.

    Returns one row per 30-second tick, group and topic, with its highest-lag partition and its
    share of total lag.
    """
    return charts.compute_consumer_lag(load_timeline(spark, data_dir), topics, groups)


def partition_offset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset changes to show whether topic partitions are still receiving messages.

    Returns one row per partition and 30-second tick, with sample and offset change counts for the
    preceding ten minutes. A partition is idle if its offset did not change.
    """
    return charts.compute_partition_activity(load_timeline(spark, data_dir))


def containers_not_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List containers that are still reported but were last seen at least 90 seconds ago.

    Returns one row per series and 30-second tick. `fresh_peers` counts the recently seen containers
    with the same name.
    """
    return charts.find_overdue_containers(load_timeline(spark, data_dir))


def container_restart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List containers that restarted in the last five minutes, to help diagnose restart alerts.

    Each restart creates a new series. Returns one row per container and 30-second tick with
    multiple series, including how many of them are running.
    """
    return charts.find_restarted_containers(load_timeline(spark, data_dir))


def stream_latest_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest value of every series for status pages.

    Returns one row per series with its latest sample and whether a later stale marker has ended
    the series.
    """
    job = LatestSamplesJob(spark, output_dir or new_work_dir(spark, "latest-samples"))
    return job.run(
        stream_table(spark, data_dir, "metric_samples"), interval
    ).latest.read()


def stream_metric_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain five-minute rollups per series, which are cheaper to chart and retain than samples.

    Each row has the count, min, max, mean and last value. Late data updates its event-time window.
    """
    job = RollupJob(spark, output_dir or new_work_dir(spark, "rollup"))
    return job.run(
        stream_table(spark, data_dir, "metric_samples"), interval
    ).figures.read()


def _store_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    job: targets.ScrapeJob,
    rules: Sequence[naming.NamingRule] = (),
) -> DataFrame:
    readings_df = read_table(spark, data_dir, "raw_readings")
    samples_df = ingest(
        readings_df, read_table(spark, data_dir, "scrape_targets"), [job], rules
    )
    stored_df = replace_output(samples_df, output_dir, "samples")
    return stored_df.selectExpr(
        "target_id", "metric", "label_text", "sample_ts AS read_ts", "reading"
    )


def _quarantine_invalid_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    rules: Sequence[naming.NamingRule],
) -> DataFrame:
    readings_df = read_table(spark, data_dir, "raw_readings")
    invalid_df = unusable_readings(
        readings_df, read_table(spark, data_dir, "scrape_targets"), rules
    )
    return replace_quarantine(invalid_df, output_dir, "unusable")
