"""Output tables stored as plain file directories that need no special reader.

Each output is a standard Spark write to a hidden staging directory, which is then renamed into
place. Readers never see a partial write, and a failed write needs no recovery. Nothing is deleted:
replaced data is archived in a hidden `_replaced` directory. Each output assumes a single writer.
"""

import re
import uuid
from datetime import date
from functools import cached_property
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changescore.session import default_settings
from changescore.workspace import glob_paths, path_exists, rename

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
_TIMESTAMP_PRUNING_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def write_staging(df: DataFrame, parent_dir: str, **options) -> str:
    """Write `df` (Parquet by default) to a new directory hidden from readers of `parent_dir`."""
    staging_dir = f"{parent_dir}/_drafts/{uuid.uuid4().hex}"
    with default_settings(df.sparkSession, _TIMESTAMP_PRUNING_SETTINGS):
        df.write.save(staging_dir, **{"format": "parquet"} | options)
    return staging_dir


def archive_output(spark: SparkSession, path: str) -> None:
    """Move the output at `path`, if it exists, to an archive directory hidden from readers."""
    if path_exists(spark, path):
        rename(
            spark,
            path,
            f"{dirname(path)}/_replaced/{uuid.uuid4().hex}/{basename(path)}",
        )


def replace_output(df: DataFrame, output_dir: str, name: str, **options) -> DataFrame:
    """Overwrite the directory `name` in `output_dir` with `df` and return the stored rows."""
    spark = df.sparkSession
    path = f"{output_dir}/{name}"
    staging_dir = write_staging(df, output_dir, **options)
    archive_output(spark, path)
    rename(spark, staging_dir, path)
    options.pop("partitionBy", None)
    stored_df = spark.read.load(
        path, schema=df.schema, **{"format": "parquet"} | options
    )
    return stored_df.select(df.columns)


def replace_date_partitions(
    df: DataFrame, path: str, date_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Overwrite the date partitions from `start` to `end` (inclusive; None is unbounded) with `df`.

    The table is partitioned by `date_col`. Returns the stored rows of all partitions.
    """
    spark = df.sparkSession
    # Without rebalancing, every task would write a small file to every date partition.
    staging_dir = write_staging(
        df.hint("rebalance", date_col), path, partitionBy=date_col
    )
    for partition_dir in glob_paths(spark, f"{path}/{date_col}=*"):
        if (
            str(start or date.min)
            <= partition_dir.rpartition("=")[2]
            <= str(end or date.max)
        ):
            archive_output(spark, partition_dir)
    for partition_dir in glob_paths(spark, f"{staging_dir}/{date_col}=*"):
        archive_output(spark, f"{path}/{basename(partition_dir)}")
        rename(spark, partition_dir, f"{path}/{basename(partition_dir)}")
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


class BatchTable:
    """A Parquet table that adds one `batch_id=<number>-<tag>` partition per append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        **options: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._options = options

    def exists(self) -> bool:
        """Return whether any batch has been appended."""
        return bool(self._batches)

    def batch_count(self) -> int:
        """Return the number of batches appended so far."""
        return next(reversed(self._batches.values()), -1) + 1

    def tags(self) -> list[str]:
        """Return the batch tags, oldest first."""
        return list(self._batches)

    def has(self, tag: str | None) -> bool:
        """Return whether a batch with this tag exists."""
        return tag in self._batches

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` and return the stored batch. The write is skipped if `tag` already exists."""
        tag = tag or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits and _.- but is {tag!r}"
            )
        self._schema = df.schema
        if not self.has(tag):
            number = self.batch_count()
            staging_dir = write_staging(df, self.path, **self._options)
            rename(self.spark, staging_dir, self._folder(tag, number))
            self._batches[tag] = number
        return self.read_batches(tag)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_batches(*self._batches)

    def read_batches(self, *tags: str) -> DataFrame:
        """Read the batches with the given tags."""
        return self._load([self._folder(tag, self._batches[tag]) for tag in tags])

    @cached_property
    def _batches(self) -> dict[str, int]:
        paths = sorted(glob_paths(self.spark, f"{self.path}/batch_id=*"))
        parsed_ids = (path.rpartition("=")[2].partition("-") for path in paths)
        return {tag: int(number) for number, _, tag in parsed_ids}

    def _folder(self, tag: str, number: int) -> str:
        return f"{self.path}/batch_id={number:09d}-{tag}"

    def _load(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.load(paths, "parquet", self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.spark.createDataFrame([], self._schema).limit(0)
