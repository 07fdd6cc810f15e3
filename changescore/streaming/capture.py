"""Long-running change data capture (CDC) that diffs successive dumps of the source tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from changescore.changes.capture import (
    build_change_messages,
    now_ms,
    build_snapshot_messages,
)
from changescore.schemas import SourceTable
from changescore.session import run_concurrently
from changescore.sinks.tables import BatchTable
from changescore.sinks.topics import Topic
from changescore.workspace import materialize, own_work_folders

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_KNOWN = "known"


class TableCapture:
    """Publishes one table's snapshots and changes to its topic.

    Each dump is persisted before publishing, tagged with the kind of messages to publish and their
    log sequence number (LSN). Each step first completes any publish interrupted by a failure.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: SourceTable, topic: Topic
    ) -> None:
        self.table = table
        self.topic = topic
        self._dumps = BatchTable(spark, f"{folder}/dumps", table.schema)
        self._published = BatchTable(spark, f"{folder}/published")

    def position(self) -> int:
        """Return the LSN of the latest dump, or 0 if there is none."""
        return max(
            (int(tag.partition(".")[2]) for tag in self._dumps.tags()), default=0
        )

    def begin_with(self, df: DataFrame) -> None:
        """Store `df` as the baseline that consumers already have, unless a dump exists."""
        if not self._dumps.exists():
            self._dumps.append(df, f"{_KNOWN}.0")

    def snapshot(self, df: DataFrame, lsn: int) -> None:
        """Publish a full snapshot."""
        self._publish_latest()
        self._dumps.append(df, f"{_SNAPSHOT}.{lsn}")
        self._publish_latest()

    def poll(self, df: DataFrame, lsn: int) -> None:
        """Publish changes since the latest dump; `df` is stored only if there are changes."""
        self._publish_latest()
        with own_work_folders(df.sparkSession):
            df = materialize(df, "dump")
            previous_df = self._dumps.read_batches(self._dumps.tags()[-1])
            if not build_change_messages(previous_df, df, self.table).rows.isEmpty():
                self._dumps.append(df, f"{_CHANGES}.{lsn}")
        self._publish_latest()

    def _publish_latest(self) -> None:
        *previous_tags, tag = self._dumps.tags() or [_KNOWN]
        kind, _, lsn = tag.partition(".")
        if kind == _KNOWN or self._published.has(tag):
            return
        latest_df = self._dumps.read_batches(tag)
        if kind == _SNAPSHOT:
            messages = build_snapshot_messages(latest_df, self.table, int(lsn))
        else:
            previous_df = self._dumps.read_batches(previous_tags[-1])
            messages = build_change_messages(
                previous_df, latest_df, self.table, int(lsn)
            )
        self.topic.publish(messages, tag)
        self._published.append(
            latest_df.sparkSession.sql("SELECT now() AS published_at"), tag
        )


class CaptureJob:
    """Runs CDC on several tables, publishing snapshots on every start and changes on each poll.

    `sources` maps each table to its dump function, and `topics` opens a topic by name. All messages
    in a step share one LSN, which is based on wall-clock time but strictly increasing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Mapping[SourceTable, Callable[[], DataFrame]],
        topics: Callable[[str], Topic],
    ) -> None:
        self.spark = spark
        self.sources = sources
        self.captures = [
            TableCapture(spark, f"{folder}/{table.name}", table, topics(table.topic))
            for table in sources
        ]
        self._lsn = max((capture.position() for capture in self.captures), default=0)

    def start(self) -> int:
        """Publish a new snapshot of every table and return its LSN."""
        return self._step(TableCapture.snapshot)

    def poll(self) -> int:
        """Publish the changes in all tables and return their LSN."""
        return self._step(TableCapture.poll)

    def _step(self, action: Callable[[TableCapture, DataFrame, int], None]) -> int:
        self._lsn = max(now_ms(), self._lsn + 1)
        tasks = (
            partial(action, capture, self.sources[capture.table](), self._lsn)
            for capture in self.captures
        )
        run_concurrently(self.spark, tasks)
        return self._lsn
