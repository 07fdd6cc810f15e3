"""Task count scales with sample volume, keeping task size bounded and results unchanged."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from changescore.metrics import reports
from changescore.metrics.series import SeriesSet, aggregate_by_timestamp
from changescore.plans.monitoring_sql import SERIES_PROFILES
from changescore.sources.tables import read_table
from tests.builders import add_parquet_file, sample
from tests.compare import assert_same_rows, get_physical_plan, collect_rows, query_rows

TASK_ROWS = 400


@pytest.fixture
def samples(spark, tmp_path):
    """Return many short series and a long one with duplicates, conflicts and staleness markers."""
    short_series = [
        sample("m", 200 * step, step, node=str(node))
        for node in range(200)
        for step in range(20)
    ]
    long_series = [sample("m", 100 * step, step % 7 or None) for step in range(1000)]
    duplicates = [sample("m", 100, i % 2) for i in range(1000)]
    add_parquet_file(
        tmp_path, "metric_samples", [*short_series, *long_series, *duplicates]
    )
    return read_table(spark, str(tmp_path), "metric_samples")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("changescore.metrics.series._MOST_TASK_ROWS", TASK_ROWS)


def get_max_task_total(df, amount_expr):
    task_amounts_df = df.select(
        spark_partition_id().alias("task"), expr(f"{amount_expr} AS amount")
    )
    return max(
        total for _, total in task_amounts_df.groupBy("task").sum("amount").collect()
    )


def test_catalog_shuffles_before_hash_aggregation_to_bound_memory(samples):
    plan_nodes = re.findall(
        r"\d\) (Exchange|HashAggregate)",
        get_physical_plan(reports.profile_series(samples)),
    )
    assert plan_nodes[: plan_nodes.index("HashAggregate")] == ["Exchange", "Exchange"]


def test_catalog_matches_reference_query_with_small_tasks(
    samples, small_tasks, tmp_path
):
    series = SeriesSet.of(samples)
    assert (
        get_max_task_total(aggregate_by_timestamp(series.points, series.names), "1")
        < 2 * TASK_ROWS
    )
    assert_same_rows(
        collect_rows(reports.profile_series(samples)),
        query_rows(SERIES_PROFILES, tmp_path),
    )


def test_rollup_counts_each_sample_once_with_small_tasks(samples, small_tasks):
    rollup_df = reports.rollup(SeriesSet.of(samples).points)
    assert get_max_task_total(rollup_df, "samples") < 2 * TASK_ROWS
    assert rollup_df.agg(F.sum("samples")).first()[0] == 200 * 20 + 1000 - len(
        range(0, 1000, 7)
    )
