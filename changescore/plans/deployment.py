"""Entry points that run against a deployment's files, database and topics.

Unlike the other jobs, these do not require a directory of input tables. Connection settings and
credentials come from the environment; see `changescore.settings`.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from changescore.changes.capture import INCLUDED_TABLES, resolve_included_tables
from changescore.changes.history import DATABASE_KEY
from changescore.logs.tailing import LogTailer
from changescore.model import training
from changescore.model.forest import DEFAULT_FOREST, ChurnModel, ForestSettings
from changescore.schemas import CAPTURED_TOPICS, SourceTable
from changescore.settings import ScoringSettings, database_from_environment
from changescore.sinks.database import DatabaseTable, KeylessTable
from changescore.sinks.index import DocumentIndexes
from changescore.sinks.topics import open_topic
from changescore.sources.database import Database
from changescore.sources.tables import stream_records
from changescore.sources.text_files import read_lines
from changescore.streaming.capture import CaptureJob
from changescore.streaming.changes import IndexJob
from changescore.streaming.job import poll_forever
from changescore.streaming.logs import LogShippingJob
from changescore.streaming.scoring import ScoringJob, run_both_histories


def capture(
    spark: SparkSession,
    output_dir: str,
    include: Collection[str] = INCLUDED_TABLES,
    server: str = SourceTable.server,
    kafka_servers: str | None = None,
    interval: str | None = None,
    resume: bool = False,
) -> None:
    """Publish a snapshot of the included tables, then poll for changes if `interval` is set.

    With `resume`, previously captured tables skip the snapshot and publish only new changes.
    """
    database = _require_database()
    sources = {
        table: partial(database.dump, spark, table)
        for table in resolve_included_tables(include, server)
    }
    topic_factory = partial(
        open_topic,
        spark,
        topics_dir=f"{output_dir}/topics",
        kafka_servers=kafka_servers,
    )
    job = CaptureJob(spark, output_dir, sources, topic_factory)
    (job.poll if resume else job.start)()
    if interval:
        poll_forever(spark, interval, job.poll)


def train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    trees: int = DEFAULT_FOREST.trees,
    max_depth: int = DEFAULT_FOREST.max_depth,
    bins: int = DEFAULT_FOREST.bins,
) -> DataFrame:
    """Train on customer CSV files, write the held-out predictions and save the model."""
    settings = ForestSettings(trees, max_depth, bins)
    return training.train_from_csv(spark, input_dir, output_dir, model_dir, settings)


def score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Score customer CSV files with the saved model and write the predictions as CSV."""
    return training.score_lines(
        read_lines(spark, input_dir), model_dir, output_dir, single_file
    )


def score_stream(spark: SparkSession, catch_up: bool = False) -> None:
    """Score the customer change stream, reading all settings from the environment.

    Runs indefinitely by default. With `catch_up`, stops after processing the available input.
    """
    settings = ScoringSettings.from_environment()
    topics_dir = f"{settings.output_dir}/topics"
    kafka_servers = settings.kafka_servers
    records = _read_topic_streams(spark, settings, [settings.source_topic])
    history_table = None
    if settings.database:
        history_table = DatabaseTable(
            spark, settings.database, settings.history_table, DATABASE_KEY
        )
    job = ScoringJob(
        spark,
        settings.output_dir,
        ChurnModel.load(spark, settings.model_dir),
        open_topic(spark, settings.prediction_topic, topics_dir, kafka_servers),
        history_table,
        settings.source_table,
    )
    job.run(records, None if catch_up else settings.interval)


def stream_histories(spark: SparkSession, catch_up: bool = False) -> None:
    """Append customer and identity changes to existing history tables with no primary key.

    Uses the same settings and `catch_up` behavior as `score_stream`.
    """
    settings = ScoringSettings.from_environment()
    database = _require_database()
    run_both_histories(
        _read_topic_streams(spark, settings, CAPTURED_TOPICS),
        settings.output_dir,
        ChurnModel.load(spark, settings.model_dir),
        KeylessTable(spark, database, settings.history_table),
        KeylessTable(spark, database, settings.identity_table),
        None if catch_up else settings.interval,
    )


def index_topic(
    spark: SparkSession,
    topic: str,
    output_dir: str,
    topics_dir: str | None = None,
    kafka_servers: str | None = None,
    interval: str | None = None,
) -> None:
    """Index a topic's messages as documents, running indefinitely if `interval` is set."""
    records = open_topic(spark, topic, topics_dir, kafka_servers).stream()
    IndexJob(spark, output_dir).run(records, interval)


def index_log_files(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    host_name: str,
    agent_id: str = "changescore",
    index_dir: str | None = None,
    topic: str | None = None,
    kafka_servers: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Tail log files matching a glob and ship their lines to daily indexes and an optional `topic`.

    Picks up appends and rotations since the last run, and keeps polling if `interval` is set.
    Returns the tracked files with their file_id and generation.
    """
    tailer = LogTailer(spark, f"{output_dir}/spool", pattern, host_name, agent_id)
    indexes = DocumentIndexes(spark, index_dir or f"{output_dir}/indexes")
    topic_sink = topic and open_topic(
        spark, topic, f"{output_dir}/topics", kafka_servers
    )
    job = LogShippingJob(spark, output_dir, indexes, topic_sink, names_files=True)

    def ship_new_lines() -> None:
        tailer.poll()
        job.run(tailer.stream())

    ship_new_lines()
    if interval:
        poll_forever(spark, interval, ship_new_lines)
    return tailer.files()


def _read_topic_streams(
    spark: SparkSession, settings: ScoringSettings, topics: Collection[str]
) -> DataFrame:
    if not settings.kafka_servers:
        return stream_records(spark, settings.source_dir)
    streams = (
        open_topic(spark, name, None, settings.kafka_servers).stream()
        for name in topics
    )
    return reduce(DataFrame.union, streams)


def _require_database() -> Database:
    database = database_from_environment()
    if database is None:
        raise ValueError("set CHANGESCORE_JDBC_URL")
    return database
