"""Small batches read few rows, regardless of how much history the job has stored."""

from random import Random

import pytest

from changescore.model.forest import DEFAULT_FOREST
from changescore.plans import alerting, logs, scoring
from tests.builders import (
    add_parquet_file,
    make_customer,
    make_log_line,
    payload,
    sample,
    make_threshold_rule,
)

HISTORY_ROWS = 40_000


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows read from files and caches."""
    sc = spark.sparkContext

    def count_input_records(action):
        tracker = sc.statusTracker()
        scala_sc = sc._jsc.sc()
        first_job_id = scala_sc.dagScheduler().numTotalJobs()
        action()
        scala_sc.listenerBus().waitUntilEmpty()
        jobs = filter(
            None,
            map(
                tracker.getJobInfo,
                range(first_job_id, scala_sc.dagScheduler().numTotalJobs()),
            ),
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records


def make_samples(seconds):
    return [
        sample("m", second, 1, node=str(node))
        for second in seconds
        for node in range(HISTORY_ROWS // 20)
    ]


def test_new_log_lines_skip_history_lookup(spark, tmp_path, rows_read):
    job_args = (spark, str(tmp_path), f"{tmp_path}/out")
    lines = [
        (offset % 10, offset, "host", "agent", "/a.log", make_log_line(""))
        for offset in range(HISTORY_ROWS)
    ]
    add_parquet_file(tmp_path, "container_logs", lines[:-10])
    logs.ship_logs_to_index(*job_args)
    add_parquet_file(tmp_path, "container_logs", lines[-10:])
    assert rows_read(lambda: logs.ship_logs_to_index(*job_args)) < 100


def test_late_sample_reads_only_affected_series(spark, tmp_path, rows_read):
    job_args = (spark, str(tmp_path), f"{tmp_path}/out")
    add_parquet_file(tmp_path, "alert_rules", [make_threshold_rule("m", 5)])
    add_parquet_file(tmp_path, "metric_samples", make_samples(range(0, 600, 30)))
    alerting.stream_threshold_alerts(*job_args)
    add_parquet_file(tmp_path, "metric_samples", [sample("unread", 1, 9)])
    assert (
        rows_read(lambda: alerting.stream_threshold_alerts(*job_args))
        < HISTORY_ROWS / 10
    )
    add_parquet_file(tmp_path, "metric_samples", [sample("m", 30, 9, node="3")])
    assert (
        rows_read(lambda: alerting.stream_threshold_alerts(*job_args))
        < HISTORY_ROWS / 2
    )
    states = alerting.stream_threshold_alerts(*job_args).orderBy("eval_ts").collect()
    assert [(row.label_text, row.state) for row in states] == [
        ("node=3", "firing"),
        ("node=3", "resolved"),
    ]


def test_evaluating_all_rules_scans_samples_at_most_three_times(
    spark, tmp_path, rows_read
):
    changes_rule = make_threshold_rule("offset", 0) | {
        "alert": "Moves",
        "shape": "changes",
        "window_s": 600,
    }
    add_parquet_file(
        tmp_path, "alert_rules", [make_threshold_rule("m", 5), changes_rule]
    )
    add_parquet_file(
        tmp_path,
        "metric_samples",
        [*make_samples(range(0, 600, 30)), sample("offset", 0, 1), sample("m", 0, 9)],
    )
    assert (
        rows_read(lambda: alerting.evaluate_alert_rules(spark, str(tmp_path)))
        < 3.1 * HISTORY_ROWS
    )


def test_training_scans_input_once_per_tree_level(spark, tmp_path, rows_read):
    rng = Random(0)
    rows = [
        make_customer(
            str(key), tenure=key % 70, totalcharges=key, churn=rng.choice(["Yes", "No"])
        )
        for key in range(2000)
    ]
    add_parquet_file(tmp_path, "churn_train", rows)
    num_scans = rows_read(
        lambda: scoring.feature_importance(spark, str(tmp_path))
    ) / len(rows)
    assert num_scans <= DEFAULT_FOREST.max_depth + 2
