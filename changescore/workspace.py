"""Helpers for storing intermediate results on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from changescore.session import runs_in_one_process

_owned_folders: ContextVar[list[str]] = ContextVar("owned_folders")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Name a new folder inside the shared one that `spark.checkpoint.dir` points to."""
    work_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _owned_folders.get([]).append(work_dir)
    return work_dir


@contextmanager
def own_work_folders(spark: SparkSession) -> Iterator[None]:
    """Track the work directories this thread creates in the context and delete them on exit.

    DataFrames created in the context may read from them, so consume or write those before exiting.
    """
    work_dirs: list[str] = []
    token = _owned_folders.set(work_dirs)
    try:
        yield
    finally:
        _owned_folders.reset(token)
        for work_dir in work_dirs:
            file_system, path = _get_fs_and_path(spark, work_dir)
            file_system.delete(path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a work directory as Parquet and read them back.

    This truncates the lineage, tolerates executor loss, and gives downstream steps column pruning
    and accurate size statistics for query planning.
    """
    spark = rows.sparkSession
    work_dir = new_work_dir(spark, purpose)
    rows.write.parquet(work_dir)
    return spark.read.schema(rows.schema).parquet(work_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, path = _get_fs_and_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    # Concatenate the paths in the JVM, since each Py4J call costs as much as listing many files.
    joined = matches and spark._jvm.scala.Predef.genericWrapArray(matches).mkString(
        "\0"
    )
    return joined.split("\0") if joined else []


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising OSError if the target exists or the rename fails."""
    (file_system, src), (_, dst) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"cannot rename {source} to {target}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_in_one_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changescore-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
