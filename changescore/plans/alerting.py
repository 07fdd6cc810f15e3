"""Jobs that evaluate the alert rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changescore.metrics import alerts
from changescore.metrics.timeline import DEFAULT_CLOCK, Clock
from changescore.plans.inputs import alert_rules, naming_rules, load_timeline
from changescore.sinks.tables import replace_output
from changescore.sources.tables import read_table, stream_table
from changescore.streaming.metrics import AlertJob, MonitorJob
from changescore.workspace import materialize, new_work_dir


def evaluate_alert_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_s: int = DEFAULT_CLOCK.step_s,
    lookback_s: int = DEFAULT_CLOCK.lookback_s,
) -> DataFrame:
    """Write the state of every alert at every evaluation tick of the stored samples.

    An alert is pending until its condition has held for the rule's `for` duration, then firing,
    and resolved on the tick after it last holds. Returns one row per alert, label set and tick.
    """
    rules = alert_rules(spark, data_dir)
    clock = Clock(step_s, lookback_s)
    states_df = alerts.compute_alert_states(
        load_timeline(spark, data_dir, clock), rules
    )
    output_df = alerts.format_alert_states(states_df, rules, clock)
    return replace_output(
        output_df, output_dir or new_work_dir(spark, "alerts"), "states"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alert episodes for post-incident review.

    Returns one row per alert run that fired, with its timestamps, its minimum and maximum values
    and its message as rendered at firing time.
    """
    rules = alert_rules(spark, data_dir)
    states_df = alerts.compute_alert_states(load_timeline(spark, data_dir), rules)
    return alerts.build_episodes(states_df, rules, DEFAULT_CLOCK)


def alert_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected series, hits, runs and fired runs for each alert rule.

    A rule that selects no series monitors nothing; one with many runs that never fire is flapping.
    """
    return alerts.rule_coverage(
        load_timeline(spark, data_dir), alert_rules(spark, data_dir)
    )


def notify_alert_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    receiver: str = alerts.RECEIVER,
) -> DataFrame:
    """Write one digest to the outbox for each tick at which an alert fires or resolves.

    A digest groups all firing and newly resolved alerts, so a widespread outage does not flood
    the receiver. No notifications are sent.
    """
    rules = alert_rules(spark, data_dir)
    states_df = materialize(
        alerts.compute_alert_states(load_timeline(spark, data_dir), rules),
        "alert-states",
    )
    digests_df = alerts.build_digests(states_df, rules, DEFAULT_CLOCK, receiver)
    return replace_output(
        digests_df, output_dir or new_work_dir(spark, "alerts"), "outbox"
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of firing and resolved transitions for each series' threshold alerts.

    Pending durations persist across batches and restarts, and late samples correct the table.
    """
    return _stream_transitions(
        spark, data_dir, output_dir, interval, "threshold"
    ).select("alert", "label_text", "eval_ts", "state", "active_since", "alert_value")


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of firing and resolved transitions for alerts on absent series.

    A series counts as absent only while other samples still arrive, so an outage of the
    monitoring system itself does not trigger these alerts.
    """
    return _stream_transitions(spark, data_dir, output_dir, interval, "absent").select(
        "alert", "eval_ts", "state", "severity", "active_since"
    )


def monitor_scrapes_to_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    readings_table: str = "raw_readings",
) -> DataFrame:
    """Run the monitoring pipeline as one stream, from raw readings to the digest outbox.

    Readings are named and relabelled, unioned with the stored samples, and evaluated against all
    rules. Returns the outbox. With a trigger `interval` such as "30 seconds" it keeps running.
    """
    job = MonitorJob(
        spark,
        output_dir or new_work_dir(spark, "monitor"),
        alert_rules(spark, data_dir),
        partial(read_table, spark, data_dir, "scrape_targets"),
        naming_rules(spark, data_dir),
    )
    readings_df = stream_table(spark, data_dir, readings_table)
    samples_df = stream_table(spark, data_dir, "metric_samples")
    return job.run(job.inputs(readings_df, samples_df), interval).outbox.read()


def _stream_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    interval: str | None,
    shape: str,
) -> DataFrame:
    rules = alert_rules(spark, data_dir).of_shape(shape)
    job = AlertJob(spark, output_dir or new_work_dir(spark, "alerts"), rules)
    return job.run(
        stream_table(spark, data_dir, "metric_samples"), interval
    ).transitions.read()
