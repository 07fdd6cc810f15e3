"""DuckDB reference queries for the jobs in `alerting`."""

from changescore.plans.inputs_sql import TICKS, label_text


def _selector_sql(prefix: str) -> str:
    """Build SQL that joins each alert to the series matching its primary or `other_` selector."""
    matcher_predicate = """
        CASE matcher.op
            WHEN '=' THEN coalesce(labels[matcher.label_name], '') = matcher.operand
            WHEN '!=' THEN coalesce(labels[matcher.label_name], '') <> matcher.operand
            ELSE regexp_full_match(coalesce(labels[matcher.label_name], ''), matcher.operand)
                = (matcher.op = '=~')
        END"""
    return f"""
        SELECT alert, shape, by_label, window_s * 1000000::BIGINT AS span, series.metric, label_text
        FROM alert_rules JOIN series ON series.metric = alert_rules.{prefix}metric
        WHERE NOT list_contains([{matcher_predicate} FOR matcher IN {prefix}matchers], false)"""


def _render_template_sql(template: str) -> str:
    return rf"""array_to_string([
        CASE
            WHEN piece = '{{{{ $value }}}}' THEN value::VARCHAR::DECIMAL(38, 2)::VARCHAR
            WHEN starts_with(piece, '{{{{ $labels.') THEN coalesce(labels[piece[12:-4]], '')
            ELSE piece
        END
        FOR piece IN regexp_extract_all({template}, '(?s){{{{ \$(value|labels\.\w+) }}}}|.')
    ], '')"""


RUNS = f"""{TICKS},
series AS (SELECT metric, label_text, any_value(labels) AS labels FROM instants GROUP BY ALL),
own AS MATERIALIZED ({_selector_sql("")}),
other AS MATERIALIZED ({_selector_sql("other_")}),
own_values AS (SELECT * FROM own JOIN tick_values USING (metric, label_text)),
other_values AS (SELECT * FROM other JOIN tick_values USING (metric, label_text)),
windowed AS MATERIALIZED (
    SELECT * FROM own JOIN samples USING (metric, label_text) WHERE span > 0
), windows AS (
    SELECT alert, shape, label_text, any_value(labels) AS labels, tick,
        count(*) FILTER (reading <> prior_reading AND prior_micros > tick - span) AS changes
    FROM windowed JOIN ticks ON micros <= tick AND micros + span > tick
    GROUP BY alert, shape, label_text, tick
), compared AS (
    SELECT alert, map_entries(labels) AS pairs, tick, value
    FROM own_values WHERE shape = 'threshold'
    UNION ALL
    SELECT alert, map_entries(mine.labels), tick, mine.value * 100 / theirs.value
    FROM own_values mine JOIN other_values theirs USING (alert, label_text, tick)
    WHERE mine.shape = 'ratio' AND theirs.value <> 0
    UNION ALL
    SELECT alert, [pair FOR pair IN map_entries(labels) IF pair.key = by_label], tick, sum(value)
    FROM own_values WHERE shape = 'sum' GROUP BY ALL
    UNION ALL
    SELECT alert, map_entries(labels), tick, changes FROM windows WHERE shape = 'changes'
), hits AS (
    SELECT alert, pairs, tick, value FROM compared JOIN alert_rules USING (alert)
    WHERE CASE comparison WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold
        WHEN '==' THEN value = threshold WHEN '!=' THEN value <> threshold END
    UNION ALL
    SELECT alert,
        [{{'key': matcher.label_name, 'value': matcher.operand}}
            FOR matcher IN matchers IF matcher.op = '=' AND matcher.operand <> ''], tick, 1
    FROM (SELECT *, unnest((SELECT list(tick) FROM ticks)) AS tick FROM alert_rules)
    ANTI JOIN own_values USING (alert, tick) WHERE shape = 'absent'
    UNION ALL
    SELECT alert, [], tick, seen
    FROM (SELECT alert, tick, count(*) AS seen FROM windows GROUP BY ALL)
    JOIN (SELECT alert, tick, count(*) AS alive FROM other_values GROUP BY ALL) USING (alert, tick)
    JOIN alert_rules USING (alert) WHERE shape = 'turnover' AND seen > threshold * alive
), numbered AS (
    SELECT *, tick // 30000000 - row_number() OVER (PARTITION BY alert, pairs ORDER BY tick) AS run
    FROM hits
), run_hits AS MATERIALIZED (
    SELECT alert, shape, severity, summary, description, tick, value,
        {label_text("pairs")} AS label_text, map_from_entries(pairs) AS labels,
        min(tick) OVER whole AS since, max(tick) OVER whole AS last_hit,
        min(value) OVER whole AS min_value, max(value) OVER whole AS max_value,
        tick - since >= for_s * 1000000::BIGINT AS is_firing,
        is_firing AND (tick = since OR tick - 30000000 - since < for_s * 1000000::BIGINT) AS fires
    FROM numbered JOIN alert_rules USING (alert) WINDOW whole AS (PARTITION BY alert, pairs, run)
), states AS (
    SELECT *, make_timestamp(tick) AS eval_ts, make_timestamp(since) AS active_since,
        if(is_firing, 'firing', 'pending') AS state, value AS alert_value, fires AS is_news
    FROM run_hits
    UNION ALL
    SELECT *, make_timestamp(tick + 30000000), make_timestamp(since), 'resolved', NULL, true
    FROM run_hits WHERE is_firing AND tick = last_hit AND tick + 30000000 IN (FROM ticks)
)"""

ALERT_STATES = f"""
WITH {RUNS}
SELECT alert, label_text, eval_ts, severity, state, alert_value, active_since FROM states
"""

INCIDENTS = f"""
WITH {RUNS}
SELECT alert, label_text, active_since, severity, eval_ts AS fired_at,
    make_timestamp(last_hit) AS last_hit_at,
    (SELECT make_timestamp(ticks.tick) FROM ticks WHERE ticks.tick = last_hit + 30000000)
        AS resolved_at,
    min_value, max_value, {_render_template_sql("summary")} AS summary,
    {_render_template_sql("description")} AS description
FROM states WHERE is_news AND state = 'firing'
"""

RULE_ACTIVITY = f"""
WITH {RUNS}
SELECT alert, (SELECT count(*) FROM own WHERE own.alert = alert_rules.alert) AS selected_series,
    count(tick) AS hits, count(*) FILTER (tick = since) AS runs,
    count(*) FILTER (fires) AS fired_runs
FROM alert_rules LEFT JOIN run_hits USING (alert) GROUP BY alert
"""

DIGESTS = f"""
WITH {RUNS}
SELECT eval_ts, 'slack' AS receiver, count(*) FILTER (state = 'firing') AS firing,
    count(*) FILTER (state = 'resolved') AS resolved,
    string_agg({_render_template_sql("summary")} || chr(10), '' ORDER BY alert, label_text) AS title,
    string_agg({_render_template_sql("description")} || chr(10), '' ORDER BY alert, label_text) AS body
FROM states WHERE state <> 'pending' GROUP BY eval_ts HAVING bool_or(is_news)
"""

THRESHOLD_TRANSITIONS = f"""
WITH {RUNS}
SELECT alert, label_text, eval_ts, state, active_since, alert_value
FROM states WHERE is_news AND shape = 'threshold'
"""

ABSENCE_TRANSITIONS = f"""
WITH {RUNS}
SELECT alert, eval_ts, state, severity, active_since FROM states WHERE is_news AND shape = 'absent'
"""
