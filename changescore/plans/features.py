"""Customer feature engineering and profiling jobs that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from changescore.changes.envelope import deduplicate_records
from changescore.changes.history import ORIGIN, history_rows
from changescore.model import profiling, refit, risk
from changescore.model.attributes import CATEGORIES, LABEL, label_index
from changescore.model.encoding import (
    build_category_codes,
    count_levels,
    encode_with_table,
)
from changescore.model.forest import DEFAULT_FOREST
from changescore.model.training import split_by_customer
from changescore.plans.inputs import (
    read_customer_change_records,
    read_padding_rows,
    stream_archived_records,
)
from changescore.schemas import CUSTOMERS
from changescore.sinks.tables import replace_output
from changescore.sources.tables import read_table
from changescore.streaming.scoring import UnseenLevelsJob
from changescore.workspace import materialize, new_work_dir


def churn_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn dashboard's metrics for every combination of its three filters.

    Returns a cube over contract, internet service and payment method, with the customer count,
    churn rate and mean monthly charge for each group.
    """
    return risk.churn_cube(read_table(spark, data_dir, "churn_live"))


def category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save integer codes for the levels of each categorical feature and the label.

    Returns one row per column and level in the training table. The most frequent level gets code 0.
    Saving the codes keeps the encoding consistent at scoring time.
    """
    codes = build_category_codes(
        read_table(spark, data_dir, "churn_train"), [*CATEGORIES, LABEL]
    )
    return replace_output(codes, output_dir or new_work_dir(spark, "encoding"), "codes")


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each live customer as a feature vector using the saved training codes.

    Null and unseen levels share one extra code, so all vectors have the same length and no rows
    are dropped.
    """
    codes = category_index(spark, data_dir, output_dir)
    encoded = encode_with_table(read_table(spark, data_dir, "churn_live"), codes)
    return encoded.select("customerid", "features", label_index().alias("churn_index"))


def split_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write train and test tables with no customers in common.

    Returns each customer's split, with about 75% assigned to train. The split depends only on the
    customer ID and seed, so duplicate rows cannot leak into the test set.
    """
    output_dir = output_dir or new_work_dir(spark, "split")
    rows = split_by_customer(read_table(spark, data_dir, "churn_train"), seed=seed)
    for split_name in ("train", "test"):
        split_rows = rows.where(col("side") == split_name).drop("side")
        replace_output(split_rows, output_dir, split_name)
    return rows.groupBy("customerid", "side").agg(count("*").alias("row_count"))


def pad_changes_with_fixed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy scoring input: the union of upserted rows and the padding file.

    Padding ensures that every standard level appears, even in a small batch. Padding rows have a
    null `recorded_ts`.
    """
    return refit.union_with_padding(
        _read_upserted_rows(spark, data_dir).drop(*ORIGIN),
        read_padding_rows(spark, data_dir),
    )


def refit_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the codes that legacy scoring would refit each day with the training codes.

    Returns one row per day, categorical feature and level. When a code has `drifted`, the model
    misinterprets that level as a different one.
    """
    train_rows = read_table(spark, data_dir, "churn_train")
    return refit.compute_code_drift(
        _read_upserted_rows(spark, data_dir),
        read_padding_rows(spark, data_dir),
        train_rows,
    )


def stream_unseen_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track categorical levels in the change stream that are absent from the training data.

    Returns one row per feature and level, with its record count and first and last seen times.
    The model was not trained on these levels, so a growing list signals a need to retrain.
    """
    train_rows = read_table(spark, data_dir, "churn_train")
    known_levels = materialize(count_levels(train_rows, CATEGORIES), "levels")
    job = UnseenLevelsJob(
        spark, output_dir or new_work_dir(spark, "unseen-levels"), known_levels
    )
    return job.run(stream_archived_records(spark, data_dir), interval).totals.read()


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training and live data for each categorical feature.

    Each row has the total and new level counts and the population stability index (PSI), which
    is 0 if the distribution is unchanged.
    """
    train_rows, live_rows = (
        read_table(spark, data_dir, name) for name in ("churn_train", "churn_live")
    )
    return profiling.compute_population_drift(train_rows, live_rows)


def charge_split_bins(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_FOREST.bins
) -> DataFrame:
    """Compute a random forest's candidate split thresholds for the charge columns.

    Returns one row per column and threshold. Thresholds are approximate quantiles that divide the
    training rows into `bins` equal-frequency bins.
    """
    return profiling.compute_charge_bins(
        read_table(spark, data_dir, "churn_train"), bins
    )


def feature_gini_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each single-feature split separates churned from retained customers.

    Returns one row per feature and split value, with the decrease in Gini impurity. Useful for
    exploring the data without training a model.
    """
    return profiling.compute_split_gains(read_table(spark, data_dir, "churn_train"))


def _read_upserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    upserts = read_customer_change_records(spark, data_dir).where("op != 'd'")
    return history_rows(deduplicate_records(upserts), CUSTOMERS)
