"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from changescore.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from changescore.session import tune_session

BATCH_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        tune_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def fingerprint_inputs(*tables: DataFrame) -> str:
    """Hash the file paths, sizes and modification times of freshly read tables into a stable tag."""
    metadata_cols = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    hashes = (
        df.selectExpr(f"xxhash64({metadata_cols}) AS file").distinct() for df in tables
    )
    return (
        reduce(DataFrame.union, hashes)
        .selectExpr("hex(coalesce(bit_xor(file), 0))")
        .first()[0]
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place; files added to its directory arrive as new micro-batches."""
    # The braces make the path a glob, the only way a streaming source accepts a single file.
    return stream_folder(spark, f"{data_dir}/{{{name}}}.parquet", TABLE_SCHEMAS[name])


def stream_records(spark: SparkSession, path: str) -> DataFrame:
    """Stream broker records archived as Parquet files from a directory or glob."""
    return stream_folder(spark, path, RECORD_SCHEMA)


def stream_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files, processing any backlog in micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = (
        tune_session(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
    )
    return reader.parquet(path)
