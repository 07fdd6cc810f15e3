"""Scoring with category codes refitted per batch, and the resulting training-serving skew.

Legacy deployments saved only the forest. They refit the codes on every batch, after padding it
with fixed rows so that every expected level is present. These functions reproduce that for
comparison; new jobs should score with the saved encoding.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from changescore.functions.times import utc_day
from changescore.model.attributes import CATEGORIES, LABEL
from changescore.model.encoding import assign_codes, build_category_codes, count_levels
from changescore.model.forest import ChurnModel, predicted_label
from changescore.model.shares import LevelShares
from changescore.schemas import CUSTOMERS
from changescore.workspace import materialize


def union_with_padding(history: DataFrame, padding: DataFrame) -> DataFrame:
    """Union history and padding rows by column name; padding rows get a null `recorded_ts`."""
    return padding.select(CUSTOMERS.columns).unionByName(
        history, allowMissingColumns=True
    )


def refit_encoding(model: ChurnModel, padded_df: DataFrame) -> ChurnModel:
    """Return a model with the same forest and category codes refitted on this batch.

    Each level is coded by its frequency rank in the batch, and the forest treats it as the level
    that had that code in training. Codes not assigned in training are treated as unseen.
    """
    train_counts = model.encoding.table
    is_label = col("column_name") == LABEL
    train_codes = assign_codes(train_counts.where(~is_label)).drop("level_text")
    remapped_df = (
        build_category_codes(padded_df)
        .drop("row_count")
        .join(train_codes, ["column_name", "code"])
    )
    table = train_counts.where(is_label).unionByName(remapped_df.drop("code"))
    return replace(model, encoding=LevelShares.of(materialize(table, "level-shares")))


def count_prediction_flips(model: ChurnModel, refit_history: DataFrame) -> DataFrame:
    """Compare predictions made with refitted codes to the saved model's, per UTC ingestion day."""
    upserts = refit_history.where("operation != 'd'")
    rescored_df = model.score(upserts).withColumn("saved", predicted_label())
    label_filter = "FILTER (WHERE churn IN ('Yes', 'No'))"
    return rescored_df.groupBy(utc_day("recorded_ts").alias("recorded_day")).agg(
        count("*").alias("scored"),
        expr("count_if(Prediction != saved) AS flipped"),
        expr("avg(abs(ProbabilityYes - float(probability_yes))) AS mean_shift"),
        expr(f"avg(int(Prediction = churn)) {label_filter} AS refit_accuracy"),
        expr(f"avg(int(saved = churn)) {label_filter} AS saved_accuracy"),
    )


def compute_code_drift(
    history: DataFrame, padding: DataFrame, training: DataFrame
) -> DataFrame:
    """Compare each level's code in the padded batch to its training code, per UTC ingestion day."""
    daily = history.withColumn("batch_day", utc_day("recorded_ts")).withColumn(
        "marker", lit("")
    )
    # The marker column is never null, so its counts cover every day that has a batch.
    counts = materialize(
        count_levels(daily, [*CATEGORIES, "marker"], "batch_day"), "daily-levels"
    )
    days = counts.where("column_name = 'marker'").select(
        "batch_day", explode(lit(list(CATEGORIES))).alias("column_name")
    )
    padded_counts = (
        counts.where("column_name != 'marker'")
        .unionByName(days.join(count_levels(padding, CATEGORIES), "column_name"))
        .groupBy("batch_day", "column_name", "level_text")
        .agg(F.sum("row_count").alias("row_count"))
    )
    train_codes = build_category_codes(training).selectExpr(
        "column_name", "level_text", "code AS train_code"
    )
    return (
        assign_codes(padded_counts, "batch_day")
        .join(train_codes, ["column_name", "level_text"], "left")
        .selectExpr(
            "batch_day",
            "column_name",
            "level_text",
            "code AS batch_code",
            "train_code",
            "NOT code <=> train_code AS drifted",
        )
    )
