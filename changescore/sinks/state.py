"""State tables that a job reads in every batch to track processed input and earlier results.

The files contain partial results and superseded rows, so read them through these classes.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from changescore.operators.picking import last_per_key
from changescore.sinks.tables import BatchTable, archive_output, write_staging
from changescore.workspace import glob_paths, rename

Transform = Callable[[DataFrame], DataFrame]

FAN_IN = 16

# Lookups read whole Parquet pages, so keep the pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class StateTable(BatchTable):
    """A table that uses tiered compaction to limit the number of files opened per read.

    Every `fan_in` batches are compacted into one directory, every `fan_in` of those are compacted
    again, and so on; `condense` may reduce the rows during compaction. Files are sorted by
    `order`, so lookups on those columns skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        condense: Transform | None = None,
        order: Sequence[Column | str] = (),
        fan_in: int = FAN_IN,
    ) -> None:
        super().__init__(spark, path, **(_SMALL_PAGE_OPTIONS if order else {}))
        self._condense = condense or (lambda df: df)
        self._order = order
        self._fan_in = fan_in

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        if not self.has(tag):
            self._merge_due_batches()
        return super().append(
            df.sortWithinPartitions(*self._order) if self._order else df, tag
        )

    def read(self) -> DataFrame:
        return self._load(list(self.parts().values()))

    def parts(self) -> dict[int, str]:
        """Return the table's active data directories, keyed by their first batch number."""
        parts, next_batch = {}, 0
        for start, end in sorted(self._merges, key=lambda span: (span[0], -span[1])):
            if start == next_batch:
                parts[start], next_batch = self._merged_folder(start, end), end
        uncompacted = (
            (tag, number)
            for tag, number in self._batches.items()
            if number >= next_batch
        )
        return parts | {
            number: self._folder(tag, number) for tag, number in uncompacted
        }

    @cached_property
    def _merges(self) -> set[tuple[int, ...]]:
        paths = glob_paths(self.spark, f"{self.path}/_merges/[0-9]*")
        return {tuple(map(int, path.rpartition("/")[2].split("-"))) for path in paths}

    def _merged_folder(self, start: int, end: int) -> str:
        return f"{self.path}/_merges/{start}-{end}"

    def _merge_due_batches(self) -> None:
        end, span = self.batch_count(), 1
        while end and end % (span * self._fan_in) == 0:
            span *= self._fan_in
        paths_to_compact = [
            path for start, path in self.parts().items() if start >= end - span
        ]
        if len(paths_to_compact) < 2:
            return
        self._set_aside_merged()
        compacted_df = self._condense(self._load(paths_to_compact))
        sorted_df = compacted_df.orderBy(*self._order) if self._order else compacted_df
        staging_dir = write_staging(sorted_df, self.path, **self._options)
        rename(self.spark, staging_dir, self._merged_folder(end - span, end))
        self._merges.add((end - span, end))

    def _set_aside_merged(self) -> None:
        """Archive data superseded by earlier compactions; no retry or active read needs it."""
        active_paths = set(self.parts().values())
        for tag, number in list(self._batches.items()):
            if self._folder(tag, number) not in active_paths:
                archive_output(self.spark, self._folder(tag, self._batches.pop(tag)))
        for span in list(self._merges):
            if self._merged_folder(*span) not in active_paths:
                archive_output(self.spark, self._merged_folder(*span))
                self._merges.remove(span)


class MergedTable(StateTable):
    """A merge-on-read table of partial results that `condense` reduces to one row per key.

    `condense` must preserve its input columns and give the same result whether applied
    incrementally or all at once. Each appended batch must already be reduced.
    """

    def read(self) -> DataFrame:
        df = super().read()
        return self._condense(df) if len(self.parts()) > 1 else df


class UpsertTable:
    """A keyed table with last-write-wins semantics across batches."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], **options
    ) -> None:
        def get_latest_versions(df: DataFrame) -> DataFrame:
            return last_per_key(df, keys, ["_version", "_present"]).select(df.columns)

        self._versions = MergedTable(spark, path, get_latest_versions, **options)

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._versions.exists()

    def has(self, tag: str | None) -> bool:
        """Return whether a batch with this tag exists."""
        return self._versions.has(tag)

    def upsert(
        self,
        df: DataFrame,
        tag: str | None = None,
        replacing: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows by key and return them as stored.

        Other keys that satisfy `replacing`, and match a row of `among` if provided, are deleted
        in the same write.
        """
        versions = df.withColumn("_present", lit(True))
        if replacing is not None and self.exists():
            tombstones = self.read().where(replacing).withColumn("_present", lit(False))
            if among is not None:
                tombstones = tombstones.join(among, among.columns, "semi")
            versions = versions.unionByName(tombstones)
        version = lit(self._versions.batch_count()).cast("bigint")
        return self._present(
            self._versions.append(versions.withColumn("_version", version), tag)
        )

    def read(self) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down to the file scan."""
        return self._present(self._versions.read())

    @staticmethod
    def _present(versions: DataFrame) -> DataFrame:
        return versions.where("_present").drop("_version", "_present")
