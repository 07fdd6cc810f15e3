"""A persistent replica of a source table, maintained by merging change events."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from changescore.changes.envelope import (
    LOG_ORDER,
    parse_change_events,
    typed_key,
    with_typed_rows,
)
from changescore.changes.replay import contenders, get_latest_changes
from changescore.schemas import SourceTable
from changescore.sinks.state import StateTable

CHANGE_COLUMNS = ("row_key", "op", *LOG_ORDER)

_DUMP_TAG = "dump"


class Replica:
    """A merge-on-read table with soft deletes and rows versioned by log position.

    A merge stores only the latest changes for the affected keys, and reads select the highest log
    position. Merges are therefore idempotent and order-independent: a late-arriving change cannot
    overwrite a newer row or restore a deleted one.
    """

    def __init__(self, spark: SparkSession, path: str, table: SourceTable) -> None:
        self.table = table
        self.versions = StateTable(spark, path, contenders, order=["row_key"])

    def load_dump(self, dump: DataFrame) -> None:
        """Load the initial dump, which any change overrides. Subsequent calls are no-ops."""
        rows = dump.selectExpr(
            f"string({self.table.key.name}) AS row_key",
            "'r' AS op",
            "bigint(NULL) AS lsn",
            "int(NULL) AS partition_no",
            "bigint(NULL) AS record_offset",
            f"struct({', '.join(self.table.columns)}) AS row",
        )
        self.versions.append(rows.repartitionByRange("row_key"), _DUMP_TAG)

    def new_versions(self, delivered: DataFrame) -> DataFrame:
        """Return the row versions that merging these events would write."""
        compacted = contenders(delivered.select(*CHANGE_COLUMNS, "after"))
        return with_typed_rows(compacted, self.table, row="after").drop("after")

    def merge(self, delivered: DataFrame, tag: str | None = None) -> None:
        """Apply inserts, updates and deletes."""
        self.versions.append(self.new_versions(delivered), tag)

    def merge_arrivals(
        self, records: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Merge the changes that reached the broker in the given UTC date range (inclusive)."""
        start = datetime.combine(start_date, time(), UTC)
        end = datetime.combine(end_date + timedelta(days=1), time(), UTC)
        records_in_range = records.where(
            (col("record_ts") >= start) & (col("record_ts") < end)
        )
        self.merge(parse_change_events(records_in_range, self.table))

    def read_with_deleted(self) -> DataFrame:
        """Return all rows, including soft-deleted ones, with is_deleted and the latest LSN."""
        key = self.table.key.name
        latest_changes = get_latest_changes(self.versions.read(), "row").withColumns(
            {"row": expr("if(op = 'd', NULL, row)"), "row_key": typed_key(self.table)}
        )
        return latest_changes.selectExpr(
            f"row_key AS `{key}`",
            f"row.* EXCEPT (`{key}`)",
            "op = 'd' AS is_deleted",
            "lsn",
        )

    def read(self) -> DataFrame:
        """Return the current rows with their latest LSN (null if unchanged since the dump)."""
        return self.read_with_deleted().where("NOT is_deleted").drop("is_deleted")
