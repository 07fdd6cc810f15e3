"""Tests for alert states on small inputs with hand-computed expected results."""

from math import nan

import pytest

from changescore.metrics import alerts
from changescore.metrics.rules import AlertRule, Matcher, RuleSet, Selector
from changescore.metrics.timeline import DEFAULT_CLOCK, Clock, Timeline
from changescore.plans.alerting_sql import DIGESTS
from tests.builders import make_df, sample, seconds_since_start
from tests.compare import collect_tuples

HIGH_THRESHOLD_RULE = AlertRule(
    "High", "threshold", Selector("m"), threshold=5, for_s=40
)


def make_heartbeats(*seconds):
    """Build samples that match no rule but show that monitoring was running."""
    return [sample("other", time_s, 1) for time_s in seconds]


def collect_alert_states(spark, rule, samples, clock=DEFAULT_CLOCK):
    """Evaluate the rule and return its states as (seconds, state, value) tuples."""
    rules = RuleSet([rule])
    timeline = Timeline.of(make_df(spark, samples, "metric_samples"), clock)
    states_df = alerts.format_alert_states(
        alerts.compute_alert_states(timeline, rules), rules, clock
    )
    rows = collect_tuples(states_df, "eval_ts", "state", "alert_value")
    return [
        (seconds_since_start(eval_ts), state, value) for eval_ts, state, value in rows
    ]


def test_alert_fires_only_if_breach_lasts_for_pending_duration(spark):
    readings = {0: 6, 30: 7, 60: 8, 90: 5, 120: 9, 150: 0}
    duplicates = [sample("m", 30, 1), sample("m", 60, nan)]
    assert collect_alert_states(
        spark,
        HIGH_THRESHOLD_RULE,
        [sample("m", *point) for point in readings.items()] + duplicates,
    ) == [
        (0, "pending", 6),
        (30, "pending", 7),
        (60, "firing", 8),
        (90, "resolved", None),
        (120, "pending", 9),
    ]


@pytest.mark.parametrize(
    ("later_rows", "ending"),
    [
        (make_heartbeats(30, 200), [(40, "firing", 6), (60, "resolved", None)]),
        (make_heartbeats(200), [(40, "firing", 6)]),
        ([sample("m", 40, None), *make_heartbeats(200)], []),
    ],
    ids=[
        "the series falls silent",
        "monitoring falls silent",
        "the series is marked stale",
    ],
)
def test_alert_states_when_single_sample_expires(spark, later_rows, ending):
    states = collect_alert_states(
        spark,
        HIGH_THRESHOLD_RULE,
        [sample("m", 0, 6), *later_rows],
        Clock(20, lookback_s=60),
    )
    assert states == [(0, "pending", 6), (20, "pending", 6), *ending]


def test_change_counts_only_while_both_samples_are_in_window(spark):
    rule = AlertRule("Moving", "changes", Selector("m"), window_s=60)
    samples = [sample("m", 0, 1), sample("m", 30, 2), *make_heartbeats(90)]
    assert collect_alert_states(spark, rule, samples) == [
        (30, "firing", 1),
        (60, "resolved", None),
    ]


def test_turnover_counts_distinct_series(spark):
    selector = Selector("m")
    rule = AlertRule(
        "Restarts", "turnover", selector, selector, window_s=300, threshold=2
    )
    samples = [
        sample("m", seconds, 1, id=name) for name in "abc" for seconds in (0, 10)
    ]
    stale_markers = [sample("m", 20, None, id=name) for name in "ab"]
    assert collect_alert_states(
        spark, rule, samples + stale_markers + make_heartbeats(30)
    ) == [(30, "firing", 3)]


def test_regex_matcher_requires_full_label_match(spark):
    rule = AlertRule("Gone", "absent", Selector("m", (Matcher("pod", "=~", "a|b"),)))
    samples = [sample("m", 0, 1, pod="ab"), sample("m", 30, 1, pod="b")]
    assert collect_alert_states(spark, rule, samples) == [
        (0, "firing", 1),
        (30, "resolved", None),
    ]


def test_templates_round_half_away_from_zero_and_render_labels_verbatim(spark):
    summary = "{{ $labels.note }}{{ $labels.unset }}={{ $value }}"
    rule = AlertRule(
        "Any", "threshold", Selector("m"), comparison="!=", summary=summary
    )
    rules = RuleSet([rule])
    readings = {"a": 0.125, "b": -0.125, "c": -0.001, "d": 1e15, "{{ $value }}": 2}
    samples = [sample("m", 0, value, note=note) for note, value in readings.items()]
    states_df = alerts.compute_alert_states(
        Timeline.of(make_df(spark, samples, "metric_samples")), rules
    )
    assert collect_tuples(
        alerts.build_digests(states_df, rules, DEFAULT_CLOCK), "title"
    ) == [("a=0.13\nb=-0.13\nc=0.00\nd=1000000000000000.00\n{{ $value }}=2.00\n",)]


@pytest.mark.parametrize(
    "fields",
    [{"shape": "unknown"}, {"shape": "ratio"}, {"shape": "sum", "comparison": "<>"}],
)
def test_rejects_invalid_rule(fields):
    with pytest.raises(ValueError, match="Broken"):
        AlertRule("Broken", selector=Selector("m"), **fields)
