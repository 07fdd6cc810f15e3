"""Evaluate alert rules to produce hits, runs of consecutive hits, states and notifications.

All rules share one scan of the samples for series metadata and one for data points. Within this
module, label sets are stored as their `label_key` in the `labels` column, and time as tick numbers.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)

from changescore.functions.labels import label_key, label_text, parse_label_key
from changescore.metrics.rules import RuleSet, render_template
from changescore.metrics.series import SERIES_ID
from changescore.metrics.ticks import compute_sliding_counts, compute_tick_states
from changescore.metrics.timeline import Clock, Timeline
from changescore.operators.bounded import prefilter_by_keys
from changescore.workspace import materialize

STATE_KEY = ("tick", "alert", "labels")
RECEIVER = "slack"

_THRESHOLD_MET_SQL = """
    CASE comparison
        WHEN '>' THEN value > threshold AND NOT isnan(value)
        WHEN '>=' THEN value >= threshold AND NOT isnan(value)
        WHEN '<' THEN value < threshold
        WHEN '<=' THEN value <= threshold
        WHEN '==' THEN value = threshold
        WHEN '!=' THEN value != threshold
    END
"""
# Expects `value` to be the minimum reading. If the threshold is outside the min/max range,
# every reading gives the same comparison result, so checking one is enough.
_MAY_HIT_SQL = f"""
    shape != 'threshold' OR coalesce(threshold BETWEEN lowest AND highest OR {_THRESHOLD_MET_SQL}, true)
"""
_HIT_LABELS_SQL = """
    CASE
        WHEN shape IN ('threshold', 'ratio', 'changes') THEN label_map
        WHEN shape = 'sum' AND by_label != '' THEN map(by_label, label_map[by_label])
        ELSE from_json(fixed_labels, 'map<string,string>')
    END
"""
_HIT_VALUE_SQL = """
    CASE shape
        WHEN 'ratio' THEN try_divide(total * 100, other_total)
        WHEN 'absent' THEN if(total IS NULL, 1D, NULL)
        WHEN 'turnover' THEN if(others > 0 AND seen > threshold * others, double(seen), NULL)
        ELSE total
    END
"""


def find_hits(timeline: Timeline, rules: RuleSet) -> DataFrame:
    """Evaluate all rules and return the tick, alert, labels and value of each hit."""
    roles = materialize(_assign_series_roles(timeline, rules), "alert-roles")
    points = prefilter_by_keys(
        timeline.series.where(rules.reads_metric()).points, roles.select(*SERIES_ID)
    )
    change_rules = rules.of_shape("changes").rules
    if change_rules:
        points = materialize(points, "alert-points")
    hits = [
        _find_instant_hits(
            points, timeline, RuleSet(set(rules.rules) - set(change_rules)), roles
        )
    ]
    for window_s in sorted({rule.window_s for rule in change_rules}):
        window_rules = RuleSet(
            rule for rule in change_rules if rule.window_s == window_s
        )
        hits.append(_find_change_hits(points, timeline, window_rules, roles))
    return reduce(DataFrame.unionByName, hits)


def find_affected_alerts(
    timeline: Timeline, rules: RuleSet, series_ids: DataFrame
) -> DataFrame:
    """Return each (alert, labels) pair that depends on `series_ids`, with all its input series."""
    roles = _assign_series_roles(timeline, rules).select("alert", "labels", *SERIES_ID)
    affected_alerts = roles.join(series_ids, list(SERIES_ID), "semi").select(
        "alert", "labels"
    )
    return roles.join(affected_alerts, ["alert", "labels"], "semi")


def compute_alert_states(
    timeline: Timeline, rules: RuleSet, previous_states: DataFrame | None = None
) -> DataFrame:
    """Return each hit with its `state` (pending or firing) and its run's first tick (`since`).

    A run that fired also emits a resolved row with its last value on the following tick. `is_news`
    flags that row and the run's first firing row. To resume an earlier evaluation, pass the states
    from the tick just before the timeline starts as `previous_states`.

    Each (alert, labels) pair has at most one hit per tick regardless of sample volume, so a window
    partition holds at most 2,880 rows per day at the default step.
    """
    hits = find_hits(timeline, rules).withColumn("since", col("tick"))
    if previous_states is not None:
        hits = hits.unionByName(
            previous_states.where("state != 'resolved'").select(hits.columns)
        )
    alert_window = Window.partitionBy("labels", "alert").orderBy("tick")
    with_adjacent_ticks = hits.withColumns(
        {
            "earlier": lag("tick").over(alert_window),
            "later": lead("tick").over(alert_window),
        }
    )
    runs = (
        with_adjacent_ticks.withColumn(
            "since", expr("max(if(earlier = tick - 1, NULL, since))").over(alert_window)
        )
        .join(rules.settings(hits.sparkSession), "alert")
        .withColumn("fires_at", expr(f"since + ceil(for_s / {timeline.clock.step_s})"))
    )
    is_last_firing = "tick >= fires_at AND NOT later <=> tick + 1"
    states = runs.selectExpr(
        "*",
        f"explode(if({is_last_firing}, array(false, true), array(false))) AS is_over",
    ).selectExpr(
        "tick + int(is_over) AS tick",
        "alert",
        "labels",
        "value",
        "since",
        "if(is_over, 'resolved', if(tick >= fires_at, 'firing', 'pending')) AS state",
        "is_over OR tick = fires_at AS is_news",
    )
    return timeline.keep_ticks(states)


def format_alert_states(states: DataFrame, rules: RuleSet, clock: Clock) -> DataFrame:
    """Format `compute_alert_states` output for display, with label text, timestamps and severity."""
    return _with_rule_metadata(states, rules).select(
        "alert",
        "label_text",
        clock.time_of("tick").alias("eval_ts"),
        "severity",
        "state",
        expr("if(state = 'resolved', NULL, value) AS alert_value"),
        clock.time_of("since").alias("active_since"),
    )


def get_fired_runs(states: DataFrame) -> DataFrame:
    """Return one row per run that fired, with its lifecycle ticks and value statistics."""
    runs = states.groupBy("labels", "alert", "since").agg(
        expr("min(tick) FILTER (WHERE state = 'firing') AS fired"),
        expr("max(tick) FILTER (WHERE state != 'resolved') AS last_hit"),
        expr("max(tick) FILTER (WHERE state = 'resolved') AS resolved"),
        expr("min_by(value, tick) FILTER (WHERE state = 'firing') AS value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return runs.where("fired IS NOT NULL")


def build_episodes(states: DataFrame, rules: RuleSet, clock: Clock) -> DataFrame:
    """Return one row per incident, with its message rendered as of the time the alert fired."""
    return _with_rule_metadata(get_fired_runs(states), rules).select(
        "alert",
        "label_text",
        clock.time_of("since").alias("active_since"),
        "severity",
        clock.time_of("fired").alias("fired_at"),
        clock.time_of("last_hit").alias("last_hit_at"),
        clock.time_of("resolved").alias("resolved_at"),
        "min_value",
        "max_value",
        render_template("summary").alias("summary"),
        render_template("description").alias("description"),
    )


def build_digests(
    states: DataFrame, rules: RuleSet, clock: Clock, receiver: str = RECEIVER
) -> DataFrame:
    """Build one notification for each tick at which an alert starts firing or resolves.

    Each notification lists all firing and newly resolved alerts. `states` is read twice, so it
    should be materialized or cached. Each aggregation group collects only one notification's lines.
    """
    transition_ticks = states.where("is_news").select("tick").distinct()
    digest_alerts = _with_rule_metadata(
        states.where("state != 'pending'").join(transition_ticks, "tick", "semi"), rules
    )
    line = struct(
        "alert",
        "label_text",
        render_template("summary").alias("summary"),
        render_template("description").alias("description"),
    )
    messages = digest_alerts.groupBy("tick").agg(
        expr("count_if(state = 'firing') AS firing"),
        expr("count_if(state = 'resolved') AS resolved"),
        sort_array(collect_list(line)).alias("lines"),
    )
    return messages.select(
        clock.time_of("tick").alias("eval_ts"),
        lit(receiver).alias("receiver"),
        "firing",
        "resolved",
        expr("array_join(lines.summary, chr(10)) || chr(10) AS title"),
        expr("array_join(lines.description, chr(10)) || chr(10) AS body"),
    )


def rule_coverage(timeline: Timeline, rules: RuleSet) -> DataFrame:
    """Count the selected series, hits, runs and fired runs for each rule."""
    hits = compute_alert_states(timeline, rules).where("state != 'resolved'")
    coverage_dfs = (
        rules.settings(hits.sparkSession).select("alert"),
        _select_rule_series(timeline, rules).select("alert", "is_own"),
        hits.selectExpr("alert", "tick = since AS opens_run", "is_news"),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), coverage_dfs
    )
    return combined.groupBy("alert").agg(
        count_if("is_own").alias("selected_series"),
        count("opens_run").alias("hits"),
        count_if("opens_run").alias("runs"),
        count_if("is_news").alias("fired_runs"),
    )


def _with_rule_metadata(df: DataFrame, rules: RuleSet) -> DataFrame:
    joined = df.join(rules.settings(df.sparkSession), "alert")
    return joined.withColumn("label_map", parse_label_key("labels")).withColumn(
        "label_text", label_text()
    )


def _select_rule_series(timeline: Timeline, rules: RuleSet) -> DataFrame:
    return rules.selected(timeline.series.where(rules.reads_metric()).names)


def _assign_series_roles(timeline: Timeline, rules: RuleSet) -> DataFrame:
    """Map series to their roles in each rule, pruning those that cannot trigger a threshold rule."""
    candidates = (
        _select_rule_series(timeline, rules)
        .selectExpr("*", "lowest AS value")
        .where(_MAY_HIT_SQL)
    )
    labelled = candidates.withColumn("label_map", expr(_HIT_LABELS_SQL))
    rule_cols = ("alert", "shape", "is_own", "window_s", "comparison", "threshold")
    return labelled.select(*SERIES_ID, label_key().alias("labels"), *rule_cols)


def _find_instant_hits(
    points: DataFrame, timeline: Timeline, rules: RuleSet, roles: DataFrame
) -> DataFrame:
    """Evaluate sums, ratios, counts and absences in one aggregation by rule, labels and tick."""
    roles = roles.where("shape != 'changes'")
    points = points.where(rules.reads_metric())
    settings = rules.settings(points.sparkSession)
    rule_inputs = (
        compute_tick_states(points, timeline, rules.longest_window_s)
        .join(roles, list(SERIES_ID))
        .where(f"shape != 'threshold' OR {_THRESHOLD_MET_SQL}")
        .selectExpr(
            "tick", "alert", "labels", "is_own", "value", "age_s < window_s AS is_seen"
        )
    )
    if absence_alerts := [rule.alert for rule in rules.of_shape("absent").rules]:
        placeholders = (
            timeline.ticks.withColumn("alert", explode(lit(absence_alerts)))
            .join(settings, "alert")
            .selectExpr("tick", "alert", "fixed_labels AS labels")
        )
        rule_inputs = rule_inputs.unionByName(placeholders, allowMissingColumns=True)
    aggregated = rule_inputs.groupBy("tick", "alert", "labels").agg(
        expr("sum(value) FILTER (WHERE is_own) AS total"),
        expr("count_if(is_own AND is_seen) AS seen"),
        expr("sum(value) FILTER (WHERE NOT is_own) AS other_total"),
        expr("count(value) FILTER (WHERE NOT is_own) AS others"),
    )
    hits = (
        aggregated.join(settings, "alert")
        .withColumn("value", expr(_HIT_VALUE_SQL))
        .where(
            f"if(shape IN ('absent', 'turnover'), value IS NOT NULL, {_THRESHOLD_MET_SQL})"
        )
        .select("tick", "alert", "labels", "value")
    )
    window_exceeds_lookback = rules.longest_window_s > timeline.clock.lookback_s
    return timeline.keep_ticks(hits) if window_exceeds_lookback else hits


def _find_change_hits(
    points: DataFrame, timeline: Timeline, rules: RuleSet, roles: DataFrame
) -> DataFrame:
    roles = roles.where(f"shape = 'changes' AND window_s = {rules.longest_window_s}")
    return (
        compute_sliding_counts(
            points.where(rules.reads_metric()), timeline, rules.longest_window_s
        )
        .join(roles, list(SERIES_ID))
        .withColumn("value", expr("double(changes)"))
        .where(_THRESHOLD_MET_SQL)
        .select("tick", "alert", "labels", "value")
    )
