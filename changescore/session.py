"""Helpers for creating and configuring Spark sessions and running concurrent actions."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# These settings affect only performance and can be applied to a running session.
TUNING_SETTINGS = {
    # Messages and label sets compress 50:1, so even Spark's smallest default input splits and
    # shuffle partitions would each take many seconds to parse.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let AQE coalesce the partitions of small cached batches to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so disabling whole-stage codegen is faster there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A micro-batch overflows the default cache of 100 generated classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query has its own session, and isolated sessions cannot share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_default_ref_counts: Counter[tuple[str, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    app_name: str = "changescore",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_SETTINGS` and set the shuffle partition count, preserving existing settings.

    On a cluster, the default 200 shuffle partitions would leave most cores idle and spill on the
    rest. Start with a high count instead and let adaptive execution coalesce small partitions.
    """
    _set_if_unset(spark, TUNING_SETTINGS)
    if not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ) and not runs_in_one_process(spark):
        # The lower bound covers dynamic allocation, where executors may not have started yet.
        num_partitions = max(2000, 8 * spark.sparkContext.defaultParallelism)
        _set_if_unset(spark, {INITIAL_PARTITIONS_SETTING: str(num_partitions)})
    return spark


def add_package_to_worker_path(spark: SparkSession) -> SparkSession:
    """Add this package's location on the driver to the Python workers' `PYTHONPATH`."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return spark


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _defaults_lock:
        shared_names = [
            name for name in settings if (session_id, name) in _default_ref_counts
        ]
        acquired_keys = [
            (session_id, name)
            for name in [*shared_names, *_set_if_unset(spark, settings)]
        ]
        _default_ref_counts.update(acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            _default_ref_counts.subtract(acquired_keys)
            for key in (key for key in acquired_keys if not _default_ref_counts[key]):
                del _default_ref_counts[key]
                spark.conf.unset(key[1])


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent actions in a thread pool to make use of idle cores.

    Actions inherit the caller's job group. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    return unset_names
