"""Corpus table readers and DataFrame helpers shared by all operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from changescore.session import (
    default_settings,
    add_package_to_worker_path,
    tune_session,
)
from changescore.workspace import new_work_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_WORKER_ENVIRONMENT = {
    "TOKENIZERS_PARALLELISM": "false",
    # Arrow's default allocator retains peak memory for the worker's lifetime, on top of NumPy's.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}
_MIN_TASK_BYTES = 2 << 20
_SMALL_FILE_BYTES = 128 << 20

# A row can be several megabytes, so the writer must check the row group size after every row.
_STORAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session to run this package's code in Python workers.

    Each worker uses one core and receives batches small enough to expand to one value per word.
    """
    environment = add_package_to_worker_path(spark).sparkContext.environment
    environment.update(_WORKER_ENVIRONMENT | environment)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    return tune_session(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning a single small file so it is processed in parallel."""
    df = tune_session(spark).read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if (
        num_partitions > 1
        and size_bytes <= _SMALL_FILE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions, df.columns[0])
    return df


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only doc_id, text and `extra_columns` to avoid name clashes; null text becomes ''."""
    configure_session(documents.sparkSession)
    text = expr("coalesce(string(text), '') AS text")
    return documents.select(expr("bigint(doc_id) AS doc_id"), text, *extra_columns)


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the text column in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_partition_count(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Estimate the partition count needed to keep each partition within about `target_size`.

    If that would leave cores idle, use smaller partitions, down to 1/64 of `target_size`.
    """
    cores = spark.sparkContext.defaultParallelism
    rounded_count = math.ceil(total_size / target_size / cores) * cores
    return max(1, min(rounded_count, math.ceil(64 * total_size / target_size)))


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and keep the greatest row per key, comparing columns in order.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("rows")).where("rows > 1").isEmpty():
        return df
    # Maps are not orderable, so columns that may contain one are compared as strings.
    column_types = {
        "`{}`".format(name.replace("`", "``")): dtype for name, dtype in df.dtypes
    }
    sort_columns = (
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else col(name)
        for name, dtype in column_types.items()
    )
    max_row = max_by(struct("*"), struct(*sort_columns)).alias("row")
    return df.groupBy(key).agg(max_row).select("row.*")


def hash_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample about `sample_size` of `total_rows` deterministically, regardless of partitioning."""
    return df.where(
        pmod(xxhash64(key, lit(sample_size)), lit(max(total_rows, 1))) < sample_size
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    Unlike a window, this never collects a group into one task: it aggregates on the map side and
    joins back. Grouping by a struct gives the aggregation its own shuffle, which adaptive query
    execution needs in order to split a skewed join key. Keys must not be null.
    """
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated_df = (
        df.groupBy(struct(*keys).alias("group")).agg(*agg_columns).where(having)
    )
    return df.join(aggregated_df.select("group.*", *aggregates), list(keys))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared work directory, clean up its shuffle files, and read it back.

    This truncates the lineage in a way that survives executor loss.
    """
    spark = df.sparkSession
    work_dir = new_work_dir(spark, purpose)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_STORAGE_OPTIONS).parquet(work_dir)
    return spark.read.schema(df.schema).parquet(work_dir)


def materialize_bucketed(
    df: DataFrame, purpose: str, key: str, num_buckets: int
) -> DataFrame:
    """Like `materialize`, but bucket the result so that grouping by `key` needs no shuffle."""
    spark = df.sparkSession
    work_dir = new_work_dir(spark, purpose)
    # Bucketing requires a catalog table. The DataFrame and files remain valid after it is dropped.
    table_name = work_dir.rpartition("/")[2].replace("-", "_")
    writer = df.write.options(path=work_dir, **_STORAGE_OPTIONS).bucketBy(
        num_buckets, key
    )
    writer.saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
