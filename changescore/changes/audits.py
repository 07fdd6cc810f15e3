"""Data quality checks for missing, duplicate and out-of-order change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, shiftright, when

from changescore.changes.embedded_schema import image_json
from changescore.changes.envelope import (
    LOG_ORDER,
    deduplicate_changes,
    typed_key,
    with_typed_rows,
)
from changescore.functions.rows import differing_columns
from changescore.operators.ordered import (
    build_balanced_chunks,
    lead_struct,
    max_before,
    lag_struct,
    ordered_scan,
    sum_before,
)
from changescore.schemas import SourceTable
from changescore.workspace import materialize

_PARTITION = ["topic", "partition_no"]

_IMAGE_PROBLEM = """
    CASE
        WHEN op = 'c' THEN 'already_exists'
        WHEN prior_image IS NULL THEN 'no_prior_row'
        WHEN NOT claimed <=> built THEN 'before_differs'
    END
"""


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Summarize record counts, duplicates and offset gaps per topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Gaps within a bitmap are derived
    from its bits, and gaps between bitmaps are found with an ordered scan.
    """
    bitmaps = records.groupBy(
        *_PARTITION, shiftright("record_offset", 6).alias("word")
    ).agg(
        count("*").alias("row_count"),
        F.min("record_offset").alias("low"),
        F.max("record_offset").alias("high"),
        expr("bit_or(shiftleft(1L, int(record_offset & 63))) AS bits"),
    )
    bitmaps = ordered_scan(
        bitmaps, _PARTITION, ["word"], shiftright("word", 16), prior=lag_struct("high")
    )
    bitmaps = bitmaps.selectExpr(
        "*",
        """array_remove(array_append(
               transform(split(trim(BOTH '0' FROM bin(bits)), '1+'), run -> bigint(length(run))),
               coalesce(low - prior.high - 1, 0)), 0L) AS gap_lengths""",
    )
    return bitmaps.groupBy(*_PARTITION).agg(
        expr("sum(bit_count(bits)) AS records"),
        expr("sum(row_count - bit_count(bits)) AS copied_rows"),
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        expr("sum(size(gap_lengths)) AS gaps"),
        expr("max(high) - min(low) + 1 - sum(bit_count(bits)) AS missing"),
        expr("coalesce(max(array_max(gap_lengths)), 0) AS longest_gap"),
    )


def find_out_of_order_changes(delivered: DataFrame) -> DataFrame:
    """Return changes that arrived after a newer change in the same topic partition.

    `behind_ms` is how far the commit time lags the latest commit time at earlier offsets. A change
    is `superseded` if a newer change for the same key precedes it, in which case a consumer that
    applies changes in arrival order would end up with stale data.
    """
    changes = materialize(deduplicate_changes(delivered, "commit_ts"), "changes")
    key_columns = [*_PARTITION, "row_key"]
    out_of_order = ordered_scan(
        changes,
        _PARTITION,
        ["record_offset"],
        shiftright("record_offset", 15),
        newest=max_before(col("lsn")),
        latest=max_before(col("commit_ts")),
    ).where("newest > lsn")
    stale = ordered_scan(
        changes,
        key_columns,
        ["record_offset"],
        build_balanced_chunks(changes, key_columns, "record_offset"),
        newest=max_before(col("lsn")),
    ).where("newest > lsn")
    join_keys = [*_PARTITION, "record_offset"]
    return out_of_order.join(
        stale.selectExpr(*join_keys, "true AS is_stale"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "row_key",
        "lsn",
        "unix_millis(latest) - unix_millis(commit_ts) AS behind_ms",
        "is_stale IS NOT NULL AS superseded",
    )


def find_before_image_mismatches(
    dump: DataFrame, delivered: DataFrame, table: SourceTable
) -> DataFrame:
    """Return changes that conflict with the row state rebuilt from the dump and earlier changes.

    Images are compared as strings first; only mismatches are parsed and compared by column.
    """
    dump_images = dump.select(
        col(table.key.name).cast("string").alias("row_key"),
        image_json(dump).alias("image"),
    )
    changes = deduplicate_changes(delivered, "before", "after").selectExpr(
        "row_key", "op", *LOG_ORDER, "before", "if(op = 'd', NULL, after) AS image"
    )
    history = materialize(
        changes.unionByName(dump_images, allowMissingColumns=True), "changes"
    )
    chunk = build_balanced_chunks(history, ["row_key"], "lsn")
    candidates = (
        ordered_scan(
            history, ["row_key"], LOG_ORDER, chunk, prior=lag_struct("lsn", "image")
        )
        .withColumn("prior_image", col("prior.image"))
        .where(
            "op = 'c' AND prior_image IS NOT NULL "
            "OR op IN ('u', 'd') AND (prior_image IS NULL OR before != prior_image)"
        )
    )
    typed = with_typed_rows(candidates, table, claimed="before", built="prior_image")
    mismatched_columns = differing_columns("claimed", "built", table.columns)
    return (
        typed.withColumn("problem", expr(_IMAGE_PROBLEM))
        .where("problem IS NOT NULL")
        .select(
            typed_key(table).alias(table.key.name),
            "lsn",
            "op",
            "problem",
            col("prior.lsn").alias("prior_lsn"),
            when(col("problem") == "before_differs", mismatched_columns).alias(
                "differing"
            ),
        )
    )


def find_missed_deletes(
    dump: DataFrame, delivered: DataFrame, table: SourceTable
) -> DataFrame:
    """Return keys that existed in the replica before a snapshot but are missing from it.

    If `changed_later` is true, the lost event was the snapshot read rather than a delete. Snapshots
    are numbered in log order, so the numbers between two changes to a key identify exactly the
    snapshots it is missing from. This avoids a cross join of keys and snapshots.
    """
    key_states = materialize(_key_states_by_lsn(delivered), "steps")
    positions = materialize(_snapshot_counts(key_states), "positions")
    snapshots = positions.where("is_snapshot").selectExpr(
        "snapshots AS snapshot_no", "lsn AS snapshot_lsn"
    )
    dump_keys = dump.selectExpr(
        f"string({table.key.name}) AS row_key", "0L AS snapshots", "true AS is_held"
    )
    history = key_states.join(positions, "lsn").unionByName(
        dump_keys, allowMissingColumns=True
    )
    chunk = build_balanced_chunks(key_states, ["row_key"], "lsn")
    intervals = ordered_scan(
        history, ["row_key"], ["lsn"], chunk, next=lead_struct("snapshots", "is_read")
    )
    last_missed_sql = (
        f"coalesce(next.snapshots - int(next.is_read), {snapshots.count()})"
    )
    missing_keys = intervals.where(
        f"is_held AND snapshots < {last_missed_sql}"
    ).selectExpr(
        "row_key",
        "lsn",
        f"explode(sequence(snapshots + 1, {last_missed_sql})) AS snapshot_no",
    )
    final_lsns = key_states.groupBy("row_key").agg(F.max("lsn").alias("final_lsn"))
    return (
        missing_keys.join(final_lsns, "row_key", "left")
        .join(snapshots, "snapshot_no")
        .select(
            "snapshot_lsn",
            typed_key(table).alias(table.key.name),
            col("lsn").alias("last_lsn"),
            expr("coalesce(final_lsn > snapshot_lsn, false) AS changed_later"),
        )
    )


def _key_states_by_lsn(delivered: DataFrame) -> DataFrame:
    """For each key and LSN, flag whether a snapshot read the key and if it exists afterwards."""
    first_delivery_sql = (
        "min(struct(partition_no, record_offset)) FILTER (WHERE op = '{}')".format
    )
    latest_upsert_sql = f"greatest({first_delivery_sql('c')}, {first_delivery_sql('u')}, {first_delivery_sql('r')})"
    return delivered.groupBy("lsn", "row_key", "topic").agg(
        expr("bool_or(op = 'r') AS is_read"),
        expr(
            f"coalesce({latest_upsert_sql} > {first_delivery_sql('d')}, {first_delivery_sql('d')} IS NULL) AS is_held"
        ),
    )


def _snapshot_counts(key_states: DataFrame) -> DataFrame:
    """Return a snapshot flag and the cumulative snapshot count for each LSN."""
    positions = key_states.groupBy("topic", "lsn").agg(
        bool_or("is_read").alias("is_snapshot")
    )
    chunk = build_balanced_chunks(key_states, ["topic"], "lsn")
    running_counts = ordered_scan(
        positions,
        ["topic"],
        ["lsn"],
        chunk,
        earlier=sum_before(expr("int(is_snapshot)")),
    )
    return running_counts.selectExpr(
        "lsn", "is_snapshot", "earlier + int(is_snapshot) AS snapshots"
    )
