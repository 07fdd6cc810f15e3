"""Column-level diffs and churn transitions derived from update events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from changescore.changes.envelope import deduplicate_changes, typed_key, with_typed_rows
from changescore.functions.rows import sum_or_zero
from changescore.functions.times import utc_day
from changescore.schemas import CUSTOMERS, SourceTable


def get_typed_updates(delivered: DataFrame, table: SourceTable) -> DataFrame:
    """Return deduplicated updates that have a before image, with typed `old` and `new` structs."""
    updates = deduplicate_changes(
        delivered.where("op = 'u'"), "commit_ts", "before", "after"
    )
    typed = with_typed_rows(
        updates.where("before IS NOT NULL"), table, old="before", new="after"
    )
    return typed.select(
        typed_key(table).alias(table.key.name), "lsn", "commit_ts", "old", "new"
    )


def get_changed_fields(delivered: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, "
        f"string(old.`{name}`) AS old_value, string(new.`{name}`) AS new_value)"
        for name in table.columns
    )
    return (
        get_typed_updates(delivered, table)
        .selectExpr(
            table.key.name, "lsn", "commit_ts", f"inline(array({column_structs}))"
        )
        .where("NOT old_value <=> new_value")
        .select(
            table.key.name, "lsn", "column_name", "commit_ts", "old_value", "new_value"
        )
    )


def summarize_churn_transitions(delivered: DataFrame) -> DataFrame:
    """Aggregate churn, reactivations and their charges by UTC commit date and prior contract."""
    transitions = get_typed_updates(delivered, CUSTOMERS).selectExpr(
        "*",
        "old.churn = 'No' AND new.churn = 'Yes' AS departed",
        "old.churn = 'Yes' AND new.churn = 'No' AS returned",
    )
    return (
        transitions.where("departed OR returned")
        .groupBy(utc_day("commit_ts").alias("commit_day"), "old.contract")
        .agg(
            count_if("departed").alias("departures"),
            count_if("returned").alias("comebacks"),
            sum_or_zero(expr("if(departed, old.monthlycharges, 0)")).alias(
                "monthly_lost"
            ),
            sum_or_zero(expr("if(returned, new.monthlycharges, 0)")).alias(
                "monthly_regained"
            ),
        )
    )
