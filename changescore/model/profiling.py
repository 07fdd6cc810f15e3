"""Feature profiling: split gains, quantile bins, and drift from the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, shiftright

from changescore.functions.sketches import RANK_ACCURACY
from changescore.model.attributes import (
    ATTRIBUTES,
    CATEGORIES,
    CHARGES,
    LABEL,
    filter_labelled,
    levels,
)
from changescore.operators.ordered import ordered_scan, sum_before
from changescore.workspace import materialize

_GINI_GAIN_SQL = """
    CASE WHEN left_rows = all_rows THEN 0D ELSE
        2 * (left_rows / all_rows) * (1 - left_rows / all_rows)
        * pow(left_churned / left_rows - (all_churned - left_churned) / (all_rows - left_rows), 2)
    END
"""


def compute_split_gains(customers: DataFrame) -> DataFrame:
    """Compute the decrease in Gini impurity for every candidate split of the labelled rows.

    Charge columns split on `<= value` and all other attributes on `= value`. Nulls go to the right
    branch.
    """
    counts = (
        levels(filter_labelled(customers), ATTRIBUTES, LABEL)
        .groupBy("column_name", col("level_text").alias("split_value"))
        .agg(count("*").alias("rows"), expr(f"count_if({LABEL} = 'Yes') AS churned"))
    )
    counts = materialize(counts, "level-counts")
    totals = counts.groupBy("column_name").agg(
        F.sum("rows").alias("all_rows"), F.sum("churned").alias("all_churned")
    )
    values = counts.where("split_value IS NOT NULL")
    is_charge = col("column_name").isin(*CHARGES)
    charges = ordered_scan(
        values.where(is_charge).withColumn(
            "amount", expr("try_cast(split_value AS int)")
        ),
        ["column_name"],
        ["amount"],
        shiftright("amount", 16),
        rows_below=sum_before(col("rows")),
        churned_below=sum_before(col("churned")),
    )
    splits = charges.unionByName(
        values.where(~is_charge), allowMissingColumns=True
    ).selectExpr(
        "column_name",
        "split_value",
        "rows + coalesce(rows_below, 0) AS left_rows",
        "churned + coalesce(churned_below, 0) AS left_churned",
    )
    return splits.join(totals, "column_name").selectExpr(
        *splits.columns, f"{_GINI_GAIN_SQL} AS gain"
    )


def compute_charge_bins(customers: DataFrame, num_bins: int) -> DataFrame:
    """Compute approximate cut points that divide each charge column into equal-frequency bins."""
    quantiles = [i / num_bins for i in range(1, num_bins)]
    charges = customers.unpivot([], list(CHARGES), "column_name", "amount")
    cut_points = charges.groupBy("column_name").agg(
        percentile_approx("amount", quantiles, RANK_ACCURACY).alias("cuts"),
        count("amount").alias("value_count"),
    )
    return cut_points.selectExpr(
        "*", "posexplode(cuts) AS (place, cut_value)"
    ).selectExpr("column_name", "place + 1 AS cut_no", "cut_value", "value_count")


def compute_population_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Compute each categorical column's total and new level counts and population stability index.

    Null counts as a level. Additive smoothing of 0.5 per level avoids zero proportions.
    """
    combined_df = levels(training, CATEGORIES, "false AS is_live").union(
        levels(live, CATEGORIES, "true AS is_live")
    )
    counts = combined_df.groupBy("column_name", "level_text").agg(
        expr("count_if(NOT is_live) + 0.5D AS old"),
        expr("count_if(is_live) + 0.5D AS new"),
    )
    # Each table's proportions sum to 1, so the table sizes inside the logarithm of
    # sum((q - p) * ln(q / p)) cancel out, and the remaining sums need only one pass.
    psi_sql = (
        "sum(new * ln(new / old)) / sum(new) - sum(old * ln(new / old)) / sum(old)"
    )
    return counts.groupBy("column_name").agg(
        count("*").alias("levels"),
        expr("count_if(old < 1) AS new_levels"),
        expr(f"greatest({psi_sql}, 0D) AS psi"),
    )
