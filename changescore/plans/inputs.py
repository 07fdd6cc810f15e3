"""Input table readers shared by multiple jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changescore.changes.envelope import parse_change_events
from changescore.metrics.naming import NamingRule, read_naming_rules
from changescore.metrics.rules import RuleSet
from changescore.metrics.timeline import DEFAULT_CLOCK, Clock, Timeline
from changescore.schemas import CUSTOMERS
from changescore.sources.csv_files import parse_lines, sound_rows
from changescore.sources.tables import read_table, stream_table


def read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived records for all topics."""
    return read_table(spark, data_dir, "change_records")


def stream_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived records for all topics as a stream."""
    return stream_table(spark, data_dir, "change_records")


def read_customer_change_records(
    spark: SparkSession, data_dir: str, only: Collection[str] | None = None
) -> DataFrame:
    """Read archived customer change events, optionally filtered to the operations in `only`."""
    return parse_change_events(read_archived_records(spark, data_dir), CUSTOMERS, only)


def read_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the customer CSV files to be loaded and scored."""
    return read_table(spark, data_dir, "churn_csv").where(
        col("file_name").startswith("test/")
    )


def read_padding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixed customer rows that cover every standard contract and payment method."""
    lines = read_table(spark, data_dir, "churn_csv").where("file_name = 'padding.csv'")
    return sound_rows(parse_lines(lines, CUSTOMERS))


def load_timeline(
    spark: SparkSession, data_dir: str, clock: Clock = DEFAULT_CLOCK
) -> Timeline:
    """Load the stored metric samples and their evaluation ticks."""
    return Timeline.of(read_table(spark, data_dir, "metric_samples"), clock)


def alert_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Load the configured alert rules."""
    return RuleSet.from_table(read_table(spark, data_dir, "alert_rules"))


def naming_rules(spark: SparkSession, data_dir: str) -> list[NamingRule]:
    """Load the configured metric naming rules."""
    return read_naming_rules(read_table(spark, data_dir, "naming_rules"))
