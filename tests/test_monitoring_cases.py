"""Boundary cases for charts, counters and log reassembly, with hand-computed expected results."""

from itertools import accumulate
from math import nan

import pytest

from changescore.metrics import charts
from changescore.plans import logs, monitoring
from tests.builders import (
    START,
    add_parquet_file,
    make_log_line,
    sample,
    make_threshold_rule,
)
from tests.compare import collect_tuples_in_seconds


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes metric samples to Parquet and returns the data directory."""
    return lambda *samples: str(
        add_parquet_file(tmp_path, "metric_samples", samples).parent
    )


def make_log_file_rows(file_id, pod, lines):
    path = f"/var/log/containers/{pod}_space_box-{'0' * 64}.log"
    offsets = accumulate((len(line.encode()) + 1 for line in lines), initial=0)
    return [
        (file_id, offset, "host", "agent", path, line)
        for offset, line in zip(offsets, lines)
    ]


def test_counter_delta_is_assigned_to_window_of_later_sample(spark, stored):
    readings = [
        (0, 10),
        (299, 12),
        (299, 40),
        (300, 100),
        (310, nan),
        (2000, 30),
        (2001, 30),
    ]
    data_dir = stored(
        *(sample("hits_total", *reading) for reading in readings), sample("hits", 5, 1)
    )
    increases_df = monitoring.counter_increase(spark, data_dir)
    assert collect_tuples_in_seconds(
        increases_df, "window_start", "increase", "resets", "per_second"
    ) == [
        (0, 30, 0, 0.1),
        (300, 60, 0, 0.2),
        (1800, 30, 1, 0.1),
    ]


def test_catalog_distinguishes_label_sets_with_identical_text(spark, stored):
    data_dir = stored(
        sample("m", 0, 1, a="1,b=2\\"), sample("m", 0, 1, b="2\\", a="1", c="")
    )
    assert collect_tuples_in_seconds(
        monitoring.series_catalog(spark, data_dir), "label_key", "label_text"
    ) == [
        (r"a=1,b=2\\", "a=1,b=2\\"),
        (r"a=1\,b\=2\\", "a=1,b=2\\"),
    ]


def test_free_percent_requires_both_metrics_and_fallback_requires_one(spark, stored):
    broker_labels, other_labels = (
        {"persistentvolumeclaim": name} for name in ("data-a-kafka-0", "Data-a-kafka-0")
    )
    data_dir = stored(
        *(
            sample(charts.VOLUME_AVAILABLE, *reading, **broker_labels)
            for reading in [(0, 0), (1, 5), (90, None)]
        ),
        *(
            sample(charts.VOLUME_CAPACITY, *reading, **broker_labels)
            for reading in [(30, 20), (31, 0)]
        ),
        *(
            sample(metric, 90, 7, **other_labels)
            for metric in (charts.VOLUME_AVAILABLE, charts.VOLUME_CAPACITY)
        ),
    )
    free_percent_df = monitoring.volume_free_percent(spark, data_dir)
    assert collect_tuples_in_seconds(free_percent_df, "eval_ts", "free_percent") == [
        (30, 25),
        (60, None),
    ]
    fallback_df = monitoring.volume_bytes_fallback(spark, data_dir)
    assert collect_tuples_in_seconds(fallback_df, "eval_ts", "metric", "reading") == [
        *(
            (second, charts.VOLUME_AVAILABLE, value)
            for second, value in [(0, 0), (30, 5), (60, 5), (90, 7)]
        ),
        (90, charts.VOLUME_CAPACITY, 0),
    ]


def test_lag_ties_break_lexicographically_and_zero_total_lag_has_null_share(
    spark, stored
):
    data_dir = stored(
        sample(charts.CONSUMER_LAG, 0, 0, topic="t"),
        sample(charts.CONSUMER_LAG, 30, 2, topic="t"),
        *(
            sample(charts.CONSUMER_LAG, 30, 3, consumergroup="g", partition=partition)
            for partition in ("9", "10")
        ),
    )
    assert collect_tuples_in_seconds(
        monitoring.consumer_lag_by_group(spark, data_dir)
    ) == [
        (0, "", "t", 1, 0, 0, "", None),
        (30, "", "t", 1, 2, 2, "", 0.25),
        (30, "g", "", 2, 6, 3, "10", 0.75),
    ]


def test_offset_change_counts_only_when_both_samples_are_in_window(spark, stored):
    data_dir = stored(
        *(
            sample(charts.PARTITION_OFFSET, *reading)
            for reading in [(0, 5), (30, 4), (40, None)]
        ),
        *(
            sample(charts.PARTITION_OFFSET, second, 1, topic="__consumer_offsets")
            for second in (570, 630)
        ),
    )
    counts = collect_tuples_in_seconds(
        monitoring.partition_offset_changes(spark, data_dir)
    )
    assert [row[1:] for row in counts] == [
        (0, 1, 0, True),
        *((second, 2, 1, False) for second in [*range(30, 331, 30), 570]),
        (600, 1, 0, True),
    ]


def test_container_is_overdue_at_90_seconds_and_restart_counts_use_distinct_series(
    spark, stored
):
    def make_seen_sample(seconds, last_seen_s, container_id):
        value = None if last_seen_s is None else START.timestamp() + last_seen_s
        return sample(
            charts.CONTAINER_SEEN, seconds, value, container="box", id=container_id
        )

    data_dir = stored(
        make_seen_sample(0, -60, "old"),
        make_seen_sample(30, -59.5, "new"),
        make_seen_sample(60, None, "old"),
        make_seen_sample(60, None, "none"),
    )
    assert collect_tuples_in_seconds(
        monitoring.containers_not_seen(spark, data_dir)
    ) == [
        ("container=box,id=new", 60, 119.5, 0),
        ("container=box,id=old", 30, 90, 1),
    ]
    assert collect_tuples_in_seconds(
        monitoring.container_restart_counts(spark, data_dir)
    ) == [
        ("", "", "box", 30, 2, 2),
        ("", "", "box", 60, 2, 1),
    ]


def test_log_reassembly_stops_at_newline_stream_change_or_missing_line(spark, tmp_path):
    fragments = [
        ("é", 1),
        ("b\n\n", 2),
        ("cut", 3),
        ("error", 4, "stderr"),
        ("lost", 5, "stderr"),
        ("end\n", 6, "stderr"),
    ]
    lines = make_log_file_rows(
        1, "pod", [make_log_line(*fragment) for fragment in fragments]
    )
    add_parquet_file(tmp_path, "container_logs", [*lines[:4], lines[5], lines[0]])
    messages_df = logs.join_split_log_lines(spark, str(tmp_path))
    assert collect_tuples_in_seconds(
        messages_df, "entry_ts", "pieces", "is_complete", "message"
    ) == [
        (1, 2, True, "éb\n"),
        (3, 1, False, "cut"),
        (4, 1, False, "error"),
        (6, 1, True, "end"),
    ]


def test_incident_includes_logs_from_five_minutes_before_start_to_last_breach(
    spark, stored, tmp_path
):
    readings = [(600, 9), (630, 9), (660, 0)]
    data_dir = stored(
        *(
            sample("m", *reading, kubernetes_pod_name=pod)
            for reading in readings
            for pod in "ab"
        )
    )
    add_parquet_file(tmp_path, "alert_rules", [make_threshold_rule("m", 5)])
    entries = [
        ("early", 299.999, "stderr"),
        ("in", 300),
        ("first", 630, "stderr"),
        ("tie", 630, "stderr"),
        ("late", 630.001),
    ]
    lines = [make_log_line(*entry) for entry in entries]
    add_parquet_file(
        tmp_path,
        "container_logs",
        make_log_file_rows(1, "a", lines) * 2 + make_log_file_rows(2, "other", lines),
    )
    incidents_df = logs.logs_during_alerts(spark, data_dir).drop("alert", "label_text")
    assert collect_tuples_in_seconds(incidents_df) == [
        (600, "a", 3, 2, "first"),
        (600, "b", 0, 0, None),
    ]
