"""Jobs that ship and analyze container logs."""

from pyspark.sql import DataFrame, SparkSession

from changescore.logs import analysis, repair, shipping
from changescore.metrics.alerts import compute_alert_states, get_fired_runs
from changescore.plans.inputs import alert_rules, load_timeline
from changescore.sinks.index import DocumentIndexes
from changescore.sinks.topics import FolderTopic
from changescore.sources.tables import read_table, stream_table
from changescore.streaming.logs import LogShippingJob, LogVolumeJob
from changescore.workspace import new_work_dir


def ship_logs_to_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream container log lines into daily document indexes.

    Returns one row per entry, read back from the indexes. Lines that cannot be parsed are
    quarantined.
    """
    output_dir = output_dir or new_work_dir(spark, "log-index")
    job = LogShippingJob(
        spark, output_dir, DocumentIndexes(spark, f"{output_dir}/indexes")
    )
    job.run(stream_table(spark, data_dir, "container_logs"), interval)
    return shipping.flatten_documents(job.indexes.read())


def ship_logs_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = "container-logs",
    interval: str | None = None,
) -> DataFrame:
    """Publish each container log entry as a JSON message for downstream consumers.

    Each agent's entries are spread round-robin across three partitions to avoid skew from busy
    hosts. Returns all messages sent so far with their partitions; a rerun sends only new entries.
    """
    output_dir = output_dir or new_work_dir(spark, "log-topic")
    job = LogShippingJob(
        spark, output_dir, topic=FolderTopic(spark, f"{output_dir}/topics", topic)
    )
    return job.run(
        stream_table(spark, data_dir, "container_logs"), interval
    ).messages.read()


def stream_log_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track log volume to identify noisy or failing containers.

    Returns entry, stderr and byte counts per container and five-minute window.
    """
    job = LogVolumeJob(spark, output_dir or new_work_dir(spark, "log-volume"))
    return job.run(
        stream_table(spark, data_dir, "container_logs"), interval
    ).totals.read()


def join_split_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble long log messages that the container runtime split into fragments.

    Returns one row per message, marked incomplete if a later fragment is missing or malformed.
    """
    return repair.reassemble_messages(read_table(spark, data_dir, "container_logs"))


def log_shipping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the byte ranges missing from the stored log files.

    Returns one row per gap between consecutive stored lines. Content in a gap is not searchable.
    """
    return repair.find_missing_ranges(read_table(spark, data_dir, "container_logs"))


def search_logs(spark: SparkSession, data_dir: str, word: str = "timeout") -> DataFrame:
    """Return the ten most recent log entries containing `word` (case-insensitive).

    Each row also includes the total hit count, capped at 10,000.
    """
    return analysis.search_entries_by_word(
        read_table(spark, data_dir, "container_logs"), word
    )


def logs_during_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a pod's logs around each of its threshold incidents to support triage.

    Returns one row per incident, with entry counts and the first error. The window runs from five
    minutes before the incident to its last threshold breach.
    """
    timeline = load_timeline(spark, data_dir)
    incidents = get_fired_runs(
        compute_alert_states(
            timeline, alert_rules(spark, data_dir).of_shape("threshold")
        )
    )
    return analysis.summarize_incident_logs(
        incidents, read_table(spark, data_dir, "container_logs"), timeline.clock
    )
