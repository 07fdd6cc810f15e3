"""Streaming jobs for container logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changescore.logs.analysis import compute_entry_sizes, aggregate_log_volume
from changescore.logs.entries import LINE_ID, get_malformed_lines
from changescore.logs.shipping import (
    build_round_robin_messages,
    build_entry_documents,
    prepare_for_shipping,
)
from changescore.sinks.index import DocumentIndexes
from changescore.sinks.quarantine import Quarantine
from changescore.sinks.state import MergedTable
from changescore.sinks.tables import BatchTable
from changescore.sinks.topics import Messages, Topic
from changescore.streaming.job import DeduplicatingJob, IncrementalAggregationJob


class LogShippingJob(DeduplicatingJob):
    """Ships each log entry once and quarantines malformed lines.

    If `indexes` is set, each entry is written to its daily index. If `topic` is set, each entry is
    published as an unkeyed message and copied to the `messages` table. `names_files` adds the file
    ID to each message, so consumers can distinguish rotated files that share a path.
    """

    identity = LINE_ID
    lanes = ("file_id",)
    position = "byte_offset"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        indexes: DocumentIndexes | None = None,
        topic: Topic | None = None,
        names_files: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self.indexes = indexes
        self.topic = topic
        self.names_files = names_files
        self.messages = BatchTable(spark, f"{folder}/messages")
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self._dealt = MergedTable(spark, f"{folder}/dealt", _sum_entries_per_agent)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_for_shipping(stream)

    def deliver(self, new_df: DataFrame, tag: str) -> None:
        self.quarantine.append(get_malformed_lines(new_df), tag)
        entries = new_df.where("entry_ts IS NOT NULL")
        if self.indexes:
            self.indexes.append(build_entry_documents(entries), tag)
        if self.topic:
            self._publish(entries, tag)

    def _publish(self, entries: DataFrame, tag: str) -> None:
        sent_counts = self._dealt.read() if self._dealt.exists() else None
        rows = self.messages.append(
            build_round_robin_messages(entries, sent_counts, self.names_files), tag
        )
        value = col("record_value")
        partition = col("partition_no")
        self.topic.publish(Messages(rows, LINE_ID, value, partition=partition), tag)
        self._dealt.append(
            _sum_entries_per_agent(rows.withColumn("entries", lit(1))), tag
        )


class LogVolumeJob(IncrementalAggregationJob):
    """Counts entries, error entries and bytes per container in five-minute windows."""

    identity = LINE_ID
    lanes = ("file_id",)
    position = "byte_offset"
    groups = ("namespace", "pod", "container", "window_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_entry_sizes(stream)

    def tally(self, new_df: DataFrame) -> DataFrame:
        return aggregate_log_volume(new_df)


def _sum_entries_per_agent(rows: DataFrame) -> DataFrame:
    return rows.groupBy("agent_id").agg(F.sum("entries").alias("entries"))
