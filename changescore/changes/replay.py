"""Replay change events to compute current state, point-in-time states and net changes.

Changes are applied in log order (`lsn`, then partition and offset), regardless of arrival time or
order. All functions accept duplicate and redelivered events and pre-aggregate them before the
shuffle, so a hot key with millions of changes produces only a few rows per task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from changescore.changes.envelope import (
    LOG_ORDER,
    OPERATIONS,
    deduplicate_changes,
    typed_key,
    with_typed_rows,
)
from changescore.functions.rows import differing_columns
from changescore.functions.times import utc_day
from changescore.operators.picking import last_per_key
from changescore.schemas import SourceTable

# Within a key and operation, pick the highest LSN, breaking ties by lowest partition and offset.
_LATEST_CHANGE_ORDER = "struct(lsn, -partition_no, -record_offset)"


def get_latest_changes(
    delivered: DataFrame, *columns: str, per: Sequence[str] = ("row_key",)
) -> DataFrame:
    """Return the latest change per key with op, `LOG_ORDER` and `columns`, in a single shuffle.

    Two operations on a key may share an LSN. Ties are ordered by first delivery, so the latest
    change is selected per operation before the operations are compared.
    """
    change_sql = f"struct({', '.join([*LOG_ORDER, 'op', *columns])})"
    latest_per_op = (
        f"max_by({change_sql}, {_LATEST_CHANGE_ORDER}) FILTER (WHERE op = '{op}')"
        for op in OPERATIONS
    )
    latest = expr(f"greatest({', '.join(latest_per_op)})").alias("last")
    return delivered.groupBy(*per).agg(latest).select(*per, "last.*")


def contenders(delivered: DataFrame) -> DataFrame:
    """Compact events to the latest per key and operation.

    The discarded events can never become a key's latest change, regardless of later arrivals.
    """
    compacted = last_per_key(delivered, ["row_key", "op"], [expr(_LATEST_CHANGE_ORDER)])
    return compacted.select(delivered.columns)


def get_latest_state(delivered: DataFrame, table: SourceTable) -> DataFrame:
    """Rebuild the current table from changes alone, with each row's LSN and commit time."""
    active_rows = get_latest_changes(delivered, "commit_ts", "after").where("op != 'd'")
    return with_typed_rows(active_rows, table, row="after").select(
        "row.*", "lsn", "commit_ts"
    )


def get_states_as_of(
    dump: DataFrame,
    delivered: DataFrame,
    table: SourceTable,
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Rebuild the table at each timestamp from the dump and changes committed strictly earlier."""
    as_of = explode(array(*map(lit, sorted(set(timestamps)))))
    prior_changes = delivered.withColumn("as_of", as_of).where("commit_ts < as_of")
    latest_changes = get_latest_changes(
        prior_changes, "after", per=["row_key", "as_of"]
    )
    state = _apply_changes(
        _dump_rows(dump, table).withColumn("as_of", as_of),
        latest_changes,
        table,
        "as_of",
    )
    return state.where("row IS NOT NULL").select("as_of", "row.*", "lsn")


def reconcile(
    dump: DataFrame, delivered: DataFrame, live: DataFrame, table: SourceTable
) -> DataFrame:
    """Apply all changes to the dump and return the differences from the live table.

    A key is `missing` from the replica, `extra` in it, or `different` in the listed columns.
    """
    replica = _apply_changes(
        _dump_rows(dump, table), get_latest_changes(delivered, "after"), table
    )
    joined = replica.join(_dump_rows(live, table, "live"), "row_key", "full")
    in_both = expr("row IS NOT NULL AND live IS NOT NULL")
    return joined.where("NOT row <=> live").select(
        typed_key(table).alias(table.key.name),
        expr(
            "if(row IS NULL, 'missing', if(live IS NULL, 'extra', 'different')) AS finding"
        ),
        when(in_both, differing_columns("row", "live", table.columns)).alias(
            "differing"
        ),
        col("lsn").alias("last_lsn"),
    )


def compute_net_changes(delivered: DataFrame, table: SourceTable) -> DataFrame:
    """Aggregate changes into one net change per key and UTC commit date.

    Snapshot reads are ignored, and rows inserted and then deleted on the same day are omitted.
    """
    changes = deduplicate_changes(delivered.where("op != 'r'"), "commit_ts", "after")
    position = struct(*LOG_ORDER)
    daily_changes = changes.groupBy(
        "row_key", utc_day("commit_ts").alias("commit_day")
    ).agg(
        min_by("op", position).alias("first_op"),
        max_by("op", position).alias("last_op"),
        max_by(expr("if(op = 'd', NULL, after)"), position).alias("after"),
        count("*").alias("changes"),
        F.max("lsn").alias("last_lsn"),
    )
    net_changes = with_typed_rows(
        daily_changes.where("first_op != 'c' OR last_op != 'd'"), table, row="after"
    )
    return net_changes.withColumn("row_key", typed_key(table)).selectExpr(
        "commit_day",
        f"row_key AS `{table.key.name}`",
        f"row.* EXCEPT (`{table.key.name}`)",
        "if(first_op = 'c', 'c', if(last_op = 'd', 'd', 'u')) AS net_op",
        "changes",
        "last_lsn",
    )


def _dump_rows(dump: DataFrame, table: SourceTable, alias: str = "dumped") -> DataFrame:
    return dump.selectExpr(
        f"string({table.key.name}) AS row_key",
        f"struct({', '.join(table.columns)}) AS {alias}",
    )


def _apply_changes(
    base_rows: DataFrame,
    latest_changes: DataFrame,
    table: SourceTable,
    *extra_keys: str,
) -> DataFrame:
    """Apply each key's latest change to the base rows. `row` is null for deleted keys."""
    join_keys = ["row_key", *extra_keys]
    return (
        with_typed_rows(latest_changes, table, row="after")
        .join(base_rows, join_keys, "full")
        .selectExpr(
            *join_keys, "lsn", "if(op IS NULL, dumped, if(op = 'd', NULL, row)) AS row"
        )
    )
