"""Row version history (SCD Type 2) and primary key lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from changescore.changes.envelope import LOG_ORDER, deduplicate_changes, with_typed_rows
from changescore.operators.chains import resolve_chains
from changescore.operators.ordered import (
    build_balanced_chunks,
    lead_struct,
    min_after,
    lag_struct,
    ordered_scan,
    sum_before,
)
from changescore.schemas import SourceTable
from changescore.workspace import materialize


def build_version_history(delivered: DataFrame, table: SourceTable) -> DataFrame:
    """Build an SCD Type 2 history of each row, with validity intervals based on commit time.

    An event that leaves the typed row unchanged, such as a snapshot read, creates no new version.
    """
    changes = with_typed_rows(
        deduplicate_changes(delivered, "commit_ts", "after"), table, row="after"
    )
    changes = materialize(
        changes.selectExpr(
            "row_key", *LOG_ORDER, "commit_ts", "if(op = 'd', NULL, row) AS row"
        ),
        "changes",
    )
    chunk = build_balanced_chunks(changes, ["row_key"], "lsn")
    boundaries = (
        ordered_scan(changes, ["row_key"], LOG_ORDER, chunk, prior=lag_struct("row"))
        .where("NOT row <=> prior.row")
        .drop("prior")
    )
    versions = ordered_scan(
        boundaries if chunk is None else materialize(boundaries, "borders"),
        ["row_key"],
        LOG_ORDER,
        chunk,
        earlier=sum_before(expr("int(row IS NOT NULL)")),
        ending=lead_struct("commit_ts"),
    )
    return versions.where("row IS NOT NULL").selectExpr(
        "row.*",
        "earlier + 1 AS version_no",
        "commit_ts AS valid_from",
        "ending.commit_ts AS valid_to",
        "ending IS NULL AS is_current",
    )


def build_key_lineage(delivered: DataFrame) -> DataFrame:
    """Return each primary key change with the row's final key.

    The database logs a key change as exactly one delete and one insert at the same LSN. The chain
    continues if the next delete of the new key is also a key change; if it is a regular delete,
    `is_deleted` is true.
    """
    events = materialize(
        delivered.where("op IN ('c', 'd')").select("lsn", "row_key", "op").distinct(),
        "events",
    )
    # Deletes sort before inserts at the same LSN, so an insert matches only strictly later deletes.
    events = ordered_scan(
        events.withColumn("is_insert", col("op") == "c"),
        ["row_key"],
        ["lsn", "is_insert"],
        build_balanced_chunks(events, ["row_key"], "lsn"),
        next_delete=min_after(expr("if(is_insert, NULL, lsn)")),
    )
    key_changes = events.groupBy("lsn").agg(
        count("*").alias("changes"),
        expr("max(row_key) FILTER (WHERE NOT is_insert) AS old_id"),
        expr("max(row_key) FILTER (WHERE is_insert) AS new_id"),
        expr("max(next_delete) FILTER (WHERE is_insert) AS next_delete"),
    )
    key_changes = materialize(
        key_changes.where("changes = 2 AND old_id != new_id"), "moves"
    )
    # Key changes with no later delete join to themselves to avoid skew from null join keys.
    join_condition = expr("coalesce(next_delete, lsn) = next_move")
    edges = key_changes.join(
        key_changes.selectExpr("lsn AS next_move"), join_condition, "left"
    ).selectExpr(
        "lsn AS node",
        "nullif(next_move, lsn) AS successor",
        "struct(new_id AS final_id, next_delete IS NOT NULL AS is_deleted) AS tail",
    )
    return key_changes.join(resolve_chains(edges), expr("lsn = node")).select(
        "lsn", "old_id", "new_id", "tail.final_id", "hops", "tail.is_deleted"
    )
