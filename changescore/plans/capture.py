"""Jobs that load the source tables and publish their change events to topics."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from changescore.changes import capture
from changescore.changes.envelope import parse_change_events
from changescore.changes.inserts import insert_rows
from changescore.plans import inputs
from changescore.schemas import CUSTOMERS, IDENTITIES, SourceTable
from changescore.sinks.quarantine import replace_quarantine
from changescore.sinks.tables import BatchTable, replace_output
from changescore.sinks.topics import FolderTopic
from changescore.sources.csv_files import broken_lines, parse_lines, sound_rows
from changescore.sources.tables import fingerprint_inputs, read_table
from changescore.streaming.capture import CaptureJob
from changescore.streaming.changes import PublishedHistoryJob
from changescore.workspace import cached, new_work_dir

_MESSAGE_COLUMNS = (
    "topic",
    "string(record_key) AS record_key",
    "op",
    "before AS before_json",
    "after AS after_json",
)


def load_churn_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse customer CSV lines into a typed table.

    Returns one row per data line. A line with an unclosed quote or the wrong field count is not
    `well_formed`; it is quarantined so that one malformed line does not fail the load.
    """
    output_dir = output_dir or new_work_dir(spark, "csv-load")
    with cached(
        parse_lines(read_table(spark, data_dir, "churn_csv"), CUSTOMERS)
    ) as parsed_df:
        valid_df = replace_output(sound_rows(parsed_df), output_dir, "customers")
        malformed_df = replace_quarantine(broken_lines(parsed_df), output_dir)
    return valid_df.unionByName(malformed_df, allowMissingColumns=True).selectExpr(
        "file_name", "line_no", "line_text IS NULL AS well_formed", *CUSTOMERS.columns
    )


def insert_csv_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming customers into a copy of the dump, enforcing the table's constraints.

    Returns a verdict for each well-formed line: inserted, no_key, too_long, exists or repeat.
    Rejected lines are also stored, and a rerun inserts nothing.
    """
    output_dir = output_dir or new_work_dir(spark, "csv-insert")
    customers = BatchTable(spark, f"{output_dir}/customers")
    if not customers.exists():
        customers.append(read_table(spark, data_dir, "churn_base"))
    incoming_df = sound_rows(
        parse_lines(inputs.read_incoming_lines(spark, data_dir), CUSTOMERS)
    )
    results_df = insert_rows(
        customers, BatchTable(spark, f"{output_dir}/rejected"), incoming_df, CUSTOMERS
    )
    return results_df.select(
        "file_name", "line_no", "customerid", "verdict", "long_column"
    )


def capture_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include: Collection[str] = capture.INCLUDED_TABLES,
) -> DataFrame:
    """Publish every row of the included tables as a snapshot message.

    Snapshots bootstrap new consumers. Each table has its own topic. Returns the messages read
    back from the topics, with keys and rows as JSON. A dump already published to `output_dir` is
    skipped.
    """
    dump_names = {CUSTOMERS.name: "churn_live", IDENTITIES.name: "identity_base"}
    tables = capture.resolve_included_tables(include)
    dumps = {
        table: read_table(spark, data_dir, dump_names[table.name]) for table in tables
    }
    records_df = capture.publish_snapshots(
        spark, dumps, output_dir or new_work_dir(spark, "snapshot")
    )
    return parse_change_events(records_df).selectExpr(*_MESSAGE_COLUMNS)


def capture_table_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Diff the two customer dumps and publish the differences as change messages.

    This replaces log-based CDC when only dumps are available. Returns one row per inserted,
    updated or deleted customer, read back from the topic. A pair of dumps already published to
    `output_dir` is skipped.
    """
    topic = FolderTopic(
        spark, output_dir or new_work_dir(spark, "capture"), CUSTOMERS.topic
    )
    old_df, new_df = (
        read_table(spark, data_dir, name) for name in ("churn_base", "churn_live")
    )
    tag = f"changes.{fingerprint_inputs(old_df, new_df)}"
    topic.publish(capture.build_change_messages(old_df, new_df, CUSTOMERS), tag)
    return parse_change_events(topic.read(tag), CUSTOMERS).selectExpr(
        "row_key AS customerid", "op", "before AS before_json", "after AS after_json"
    )


def capture_across_restarts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include: Collection[str] = capture.INCLUDED_TABLES,
    server: str = SourceTable.server,
) -> DataFrame:
    """Simulate the capture job's lifecycle on the dumps to show what consumers must handle.

    The job snapshots both tables, publishes the changes after customers switch to the live dump,
    then restarts on the restored base dump and snapshots again. Returns this run's messages,
    excluding tombstones, with their LSN and their step number as `round_no`. The `capture` command
    runs the same job against a database.
    """
    output_dir = output_dir or new_work_dir(spark, "capture")
    dump_names = {CUSTOMERS.name: "churn_base", IDENTITIES.name: "identity_base"}

    def read_dump(table: SourceTable) -> DataFrame:
        return read_table(spark, data_dir, dump_names[table.name])

    sources = {
        table: partial(read_dump, table)
        for table in capture.resolve_included_tables(include, server)
    }
    topic_factory = partial(FolderTopic, spark, f"{output_dir}/topics")
    job = CaptureJob(spark, output_dir, sources, topic_factory)
    lsns = [job.start()]
    dump_names[CUSTOMERS.name] = "churn_live"
    lsns.append(job.poll())
    dump_names[CUSTOMERS.name] = "churn_base"
    lsns.append(CaptureJob(spark, output_dir, sources, topic_factory).start())

    records_df = reduce(
        DataFrame.union, (topic_factory(table.topic).read() for table in sources)
    )
    round_no = array_position(lit(lsns), col("lsn")).cast("int")
    messages_df = (
        parse_change_events(records_df)
        .withColumn("round_no", round_no)
        .where("round_no > 0")
    )
    return messages_df.selectExpr("round_no", *_MESSAGE_COLUMNS, "lsn")


def route_included_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    server: str = "replica",
    include: Collection[str] = capture.INCLUDED_TABLES,
) -> DataFrame:
    """Route the included tables' changes to another server's topics, stripping their schemas.

    The embedded schema dominates message size, and consumers that know the table do not need it.
    Returns one row per record and partitions the output by target topic.
    """
    output_dir = output_dir or new_work_dir(spark, "routing")
    routed_df = capture.route_changes(
        inputs.read_archived_records(spark, data_dir), server, include
    )
    output_df = replace_output(
        routed_df, output_dir, "routed", partitionBy="target_topic"
    )
    return output_df.drop("record_key")


def publish_identity_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish the identity history as flat messages with an embedded schema.

    Sinks such as document indexes require this format. Returns each record's schema and payload
    as JSON. A rerun publishes only new records.
    """
    topic_name = f"{IDENTITIES.name}_captured"
    output_dir = output_dir or new_work_dir(spark, "identities")
    topic = FolderTopic(spark, f"{output_dir}/topics", topic_name)
    job = PublishedHistoryJob(spark, output_dir, IDENTITIES, topic)
    job.run(inputs.stream_archived_records(spark, data_dir), interval)
    return job.messages(job.history.read()).rows
