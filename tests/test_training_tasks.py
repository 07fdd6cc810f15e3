"""Training partitions stay small under duplicate-row skew, and no duplicates are dropped."""

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from changescore.model.forest import get_training_task_count, build_training_vectors
from changescore.model.shares import LevelShares
from tests.builders import make_customer, make_df

TASK_ROWS = 400


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("changescore.model.forest._MOST_TASK_ROWS", TASK_ROWS)


def make_customers_df(spark, copies):
    """Build a DataFrame of distinct customers plus two null-ID rows repeated `copies` times each."""
    distinct_rows = [
        make_customer(str(customer_id), totalcharges=customer_id)
        for customer_id in range(900)
    ]
    repeated_rows = [
        make_customer(None, gender=None, churn="Yes"),
        make_customer(None, tenure=1),
    ]
    return make_df(spark, distinct_rows + repeated_rows * copies, "churn_train")


def collect_by_task(vectors_df):
    """Collect features and labels grouped by Spark partition, preserving row order."""
    rows_by_partition = {}
    for row in vectors_df.withColumn("task", spark_partition_id()).collect():
        rows_by_partition.setdefault(row.task, []).append((*row.features, row.churn))
    return list(rows_by_partition.values())


def test_heavily_duplicated_rows_are_spread_across_small_partitions(spark):
    customers_df = make_customers_df(spark, copies=1501)
    encoding = LevelShares.learn(customers_df)
    partitions = collect_by_task(build_training_vectors(customers_df, encoding))
    assert max(map(len, partitions)) < 1.25 * TASK_ROWS
    assert sorted(sum(partitions, [])) == sorted(
        sum(collect_by_task(encoding.with_vectors(customers_df)), [])
    )
    assert (
        collect_by_task(build_training_vectors(customers_df.repartition(5), encoding))
        == partitions
    )


def test_few_duplicates_leave_hash_partitioning_unchanged(spark):
    customers_df = make_customers_df(spark, copies=100)
    encoding = LevelShares.learn(customers_df)
    encoded_df = encoding.with_vectors(
        customers_df.withColumn("content", xxhash64(*customers_df.columns))
    )
    partitioned_df = encoded_df.repartition(
        get_training_task_count(encoding.row_count), "content"
    )
    expected = collect_by_task(partitioned_df.sortWithinPartitions("content"))
    assert collect_by_task(build_training_vectors(customers_df, encoding)) == expected
