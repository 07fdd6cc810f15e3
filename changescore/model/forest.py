"""The churn classifier: a random forest together with the encoding it was trained on."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, pmod, xxhash64

from changescore.model.attributes import ATTRIBUTES, LABEL, label_index, filter_labelled
from changescore.model.shares import FEATURES, TABLE_SCHEMA, LevelShares
from changescore.session import run_concurrently
from changescore.workspace import cached, glob_paths, rename

_FEWEST_TASK_ROWS = 6_000
_MOST_TASK_ROWS = 1_000_000
_DEFAULT_TASKS = 8
_BUCKETS_PER_TASK = 100


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and seed."""

    trees: int = 15
    max_depth: int = 5
    bins: int = 100
    seed: int = 0


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class ChurnModel:
    """A forest bundled with its encoding, so levels are encoded consistently across batches."""

    encoding: LevelShares
    forest: RandomForestClassificationModel

    @classmethod
    def train(
        cls, customers: DataFrame, settings: ForestSettings = DEFAULT_FOREST
    ) -> "ChurnModel":
        """Fit the encoding and forest on the labelled rows, which are read two or three times."""
        labelled_df = filter_labelled(customers).select(
            "customerid", LABEL, *ATTRIBUTES
        )
        encoding = LevelShares.learn(labelled_df)
        with cached(build_training_vectors(labelled_df, encoding)) as vectors:
            return cls(encoding, fit_forest(vectors, settings))

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether `model_dir` contains a saved model."""
        return bool(_list_saved_versions(spark, model_dir))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ChurnModel":
        """Load the latest model version from `model_dir`."""
        versions = _list_saved_versions(spark, model_dir)
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {model_dir}")
        levels = spark.read.schema(TABLE_SCHEMA).parquet(f"{versions[-1]}/encoding")
        load_forest = partial(
            RandomForestClassificationModel.load, f"{versions[-1]}/forest"
        )
        return cls(
            *run_concurrently(spark, [partial(LevelShares.of, levels), load_forest])
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the latest version in `model_dir`.

        The version is written to a staging directory and renamed once complete, so jobs that start
        during the write still load the previous version intact.
        """
        versions = _list_saved_versions(spark, model_dir)
        next_version = int(versions[-1].rpartition("-")[2]) + 1 if versions else 0
        staging_dir = f"{model_dir}/_drafts/{uuid.uuid4().hex}"
        save_encoding = partial(
            self.encoding.table.write.parquet, f"{staging_dir}/encoding"
        )
        run_concurrently(
            spark, [save_encoding, partial(self.forest.save, f"{staging_dir}/forest")]
        )
        rename(spark, staging_dir, f"{model_dir}/version-{next_version:06d}")

    def score(
        self, customers: DataFrame, output_col: str = "probability_yes"
    ) -> DataFrame:
        """Add each customer's churn probability. Supports streaming DataFrames."""
        return score_vectors(
            self.forest, self.encoding.with_vectors(customers), output_col
        )

    def importances(self) -> dict[str, float]:
        """Return each attribute's feature importance (normalized decrease in Gini impurity)."""
        by_feature = dict(
            zip(FEATURES, self.forest.featureImportances.toArray(), strict=True)
        )
        return {attribute: float(by_feature[attribute]) for attribute in ATTRIBUTES}


def get_training_task_count(row_count: int, concurrent_fits: int = 1) -> int:
    """Return the number of tasks to use when training on `row_count` rows."""
    min_tasks = min(_DEFAULT_TASKS // concurrent_fits, row_count // _FEWEST_TASK_ROWS)
    return max(min_tasks, row_count // _MOST_TASK_ROWS + 1)


def build_training_vectors(
    df: DataFrame, encoding: LevelShares, concurrent_fits: int = 1
) -> DataFrame:
    """Replace the attributes with `features` and repartition evenly for multi-pass training.

    Bagging samples by partition and row position. Both depend only on the data, so the same rows
    produce the same forest on any cluster, even if a lost partition is recomputed. Duplicate rows
    share a partition unless they would cause skew, in which case they are salted.
    """
    num_partitions = get_training_task_count(encoding.row_count, concurrent_fits)
    row_hash = xxhash64(*df.columns)
    hashed_df = df.withColumn("_content", row_hash)
    if encoding.row_count > _MOST_TASK_ROWS and _is_skewed(hashed_df, num_partitions):
        hashed_df = _salt_duplicates(hashed_df, num_partitions)
    vectors = encoding.with_vectors(hashed_df)
    partitioned_df = vectors.drop("customerid", *ATTRIBUTES).repartition(
        num_partitions, "_content"
    )
    return partitioned_df.sortWithinPartitions("_content").drop("_content")


def fit_forest(
    vectors: DataFrame, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit a forest to labelled rows that have `features`.

    Each level of the trees takes one pass over the rows. Node ids are not cached: to update them,
    MLlib would read every row a second time in each pass, and keep an id per row and tree.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = label_index().cast("double").alias("label", metadata=label_metadata)
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.bins,
        seed=settings.seed,
        probabilityCol="_votes",
    )
    forest = classifier.fit(vectors.select("features", label))
    return forest.setRawPredictionCol("").setPredictionCol("")


def score_vectors(
    forest: RandomForestClassificationModel,
    vectors: DataFrame,
    output_col: str = "probability_yes",
) -> DataFrame:
    """Replace `features` with the predicted churn probability."""
    scored_df = forest.transform(vectors).withColumn(
        output_col, vector_to_array("_votes")[1]
    )
    return scored_df.drop("features", "_votes")


def predicted_label(probability_col: str = "probability_yes") -> Column:
    """Return Yes if the churn probability exceeds 0.5, otherwise No."""
    return expr(f"if({probability_col} > 0.5, 'Yes', 'No')")


def compute_accuracy(scored_df: DataFrame) -> float | None:
    """Return prediction accuracy over the labelled rows, or None if there are none."""
    is_correct = (predicted_label() == col(LABEL)).cast("double")
    return filter_labelled(scored_df).agg(avg(is_correct)).first()[0]


def _is_skewed(df: DataFrame, num_partitions: int) -> bool:
    """Return whether any hash partition on `_content` would exceed twice `_MOST_TASK_ROWS`."""
    partition_sizes = df.groupBy(pmod(F.hash("_content"), lit(num_partitions))).count()
    return not partition_sizes.where(col("count") > 2 * _MOST_TASK_ROWS).isEmpty()


def _salt_duplicates(df: DataFrame, num_partitions: int) -> DataFrame:
    """Salt `_content` so that each duplicate of a row gets its own hash.

    A window would number all duplicates of a row in one task, so they are counted and regenerated
    in buckets instead.
    """
    bucket_size = _MOST_TASK_ROWS // _BUCKETS_PER_TASK
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    buckets = counts.withColumn(
        "_first", expr(f"explode(sequence(0, _copies - 1, {bucket_size}))")
    )
    salt = expr(
        f"explode(sequence(_first, least(_first + {bucket_size}, _copies) - 1))"
    )
    salted_df = buckets.repartition(num_partitions, "_content", "_first").withColumn(
        "_number", salt
    )
    return salted_df.withColumn("_content", xxhash64("_content", "_number")).select(
        df.columns
    )


def _list_saved_versions(spark: SparkSession, model_dir: str) -> list[str]:
    return sorted(glob_paths(spark, f"{model_dir}/version-*"))
