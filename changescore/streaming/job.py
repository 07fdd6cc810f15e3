"""Base classes for streaming jobs: checkpointing, restarts and exactly-once output.

Spark replays a micro-batch after a failure. Each batch is therefore tagged and table writes are
idempotent per tag, so a job that fails between two outputs writes only the missing ones on retry.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from changescore.operators.bounded import lookup
from changescore.session import (
    INITIAL_PARTITIONS_SETTING,
    run_concurrently,
    default_settings,
)
from changescore.sinks.state import MergedTable, StateTable
from changescore.sources.tables import BATCH_BYTES_PER_CORE
from changescore.workspace import cached, own_work_folders

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark sizes partitions by compressed bytes, and messages are ten times larger once cached.
_PARTITION_BYTES = 8 << 20


def poll_forever(
    spark: SparkSession, interval: str, poll: Callable[[], object]
) -> None:
    """Call `poll` once per `interval`, such as "5 seconds", until it raises."""
    interval_s = (
        spark.range(1).select(expr(f"INTERVAL {interval}")).first()[0].total_seconds()
    )
    while True:
        time.sleep(-time.monotonic() % interval_s)
        poll()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one directory.

    A new job created on the same directory resumes from that checkpoint.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._write_tagged)
        )
        with default_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def run(self, stream: DataFrame, interval: str | None = None) -> Self:
        """Process all available input and stop, or keep running if `interval` is given."""
        self.start(stream, interval).awaitTermination()
        return self

    def _write_tagged(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts but changes with the checkpoint directory, so
        # batch IDs that restart from zero are not mistaken for ones already written.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with own_work_folders(self.spark):
            self.write_batch(batch_df, f"{query_id[:8]}.{batch_id}")


def run_jobs_concurrently(
    inputs: Mapping[StreamJob, DataFrame], interval: str | None = None
) -> None:
    """Run several jobs on their streams concurrently; if one fails, stop the others."""
    with ExitStack() as stack:
        queries = []
        for job, stream in inputs.items():
            queries.append(job.start(stream, interval))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def _limit_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune AQE to shuffle larger batches into more partitions, not larger ones."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        INITIAL_PARTITIONS_SETTING: str(
            max(num_partitions, max_batch_bytes // _PARTITION_BYTES)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_PARTITION_BYTES),
    }
    return default_settings(spark, settings)


class DeduplicatingJob(StreamJob):
    """A job that processes each row once, no matter how often or how late duplicates arrive.

    Duplicates can arrive after any watermark, so a state store would have to retain every ID
    forever, and all copies of a row would be shuffled to one task. Instead, duplicates within a
    batch are dropped before the shuffle, and seen IDs are stored in a Parquet table. The `lanes`
    columns identify a source partition, such as a topic partition or file, within which the
    `position` offset usually increases. A row above its partition's high-water mark is guaranteed
    to be new, so only late rows and duplicates need a lookup.
    """

    lanes: ClassVar[Sequence[str]]
    position: ClassVar[str]
    identity: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._seen = StateTable(
            spark, f"{folder}/seen", order=[*self.lanes, self.position]
        )
        self._reached = MergedTable(spark, f"{folder}/reached", self._furthest)

    @abstractmethod
    def deliver(self, new_df: DataFrame, tag: str) -> None:
        """Write rows that no earlier batch has delivered."""

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        if self._seen.has(tag):
            return
        keys = list(self.identity)
        with _limit_partition_size(batch_df.sparkSession), cached(
            batch_df.dropDuplicates(keys)
        ) as deduped_df:
            if self._seen.exists():
                duplicates = self._repeats(deduped_df)
                with cached(
                    deduped_df.join(duplicates, keys, "anti").select(batch_df.columns)
                ) as new_df:
                    self._admit(new_df, tag)
            else:
                self._admit(deduped_df, tag)

    def _repeats(self, batch_df: DataFrame) -> DataFrame:
        high_water_marks = self._reached.read().withColumnRenamed(
            self.position, "_reached"
        )
        joined_df = batch_df.select(*self.identity).join(
            high_water_marks, list(self.lanes)
        )
        candidates = joined_df.where(col(self.position) <= col("_reached"))
        return lookup(self._seen.read(), candidates, self.identity, self.position)

    def _admit(self, new_df: DataFrame, tag: str) -> None:
        """Deliver new rows, recording their IDs last so a retry treats the same rows as new."""
        save_high_water_marks = partial(
            self._reached.append, self._furthest(new_df), tag
        )
        run_concurrently(
            self.spark, [partial(self.deliver, new_df, tag), save_high_water_marks]
        )
        self._seen.append(new_df.select(*self.identity), tag)

    def _furthest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.lanes).agg(F.max(self.position).alias(self.position))


class IncrementalAggregationJob(DeduplicatingJob):
    """A job that maintains aggregates per group; each batch stores only its partial aggregates."""

    groups: ClassVar[Sequence[str]]
    folds: ClassVar[Mapping[str, Callable[[str], Column]]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = MergedTable(spark, f"{folder}/totals", self._add_up)

    @abstractmethod
    def tally(self, new_df: DataFrame) -> DataFrame:
        """Return the `groups` columns, then partial aggregates (summed unless set in `folds`)."""

    def deliver(self, new_df: DataFrame, tag: str) -> None:
        self.totals.append(self.tally(new_df), tag)

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        measure_cols = (name for name in partials_df.columns if name not in self.groups)
        agg_exprs = (
            self.folds.get(name, F.sum)(name).alias(name) for name in measure_cols
        )
        return partials_df.groupBy(*self.groups).agg(*agg_exprs)
