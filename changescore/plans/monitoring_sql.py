"""DuckDB SQL reference queries for the `monitoring` jobs."""

from changescore.plans.inputs_sql import (
    SAMPLES,
    TICKS,
    label_pairs_sql,
    label_text,
    to_utc_sql,
)


def _meta_label_sql(name: str) -> str:
    return f"nullif(label_map['__meta_kubernetes_{name}'], '')"


def _published(prefix: str, kept: str = "", **fixed: str) -> str:
    """Build SQL that selects discovery labels by prefix, strips `prefix` and overlays `fixed`."""
    prefix = f"__meta_kubernetes_{prefix}"
    discovered_pairs = f"""[{{'key': pair.key[{len(prefix) + 1}:], 'value': pair.value}}
        FOR pair IN map_entries(label_map)
        IF starts_with(pair.key, '{prefix}{kept}') AND pair.key <> '{prefix}{kept}'
            AND NOT list_contains({list(fixed)}, pair.key[{len(prefix) + 1}:])]"""
    fixed_pairs = ", ".join(
        f"{{'key': '{name}', 'value': {value}}}" for name, value in fixed.items()
    )
    return f"[pair FOR pair IN list_concat({discovered_pairs}, [{fixed_pairs}]) IF pair.value <> '']"


def _stored_samples_sql(relation: str) -> str:
    return f"""
        SELECT target_id, metric, {label_text("pairs")} AS label_text, {to_utc_sql("read_ts")} AS read_ts,
            max(reading) FILTER (NOT isnan(reading)) AS reading
        FROM {relation} GROUP BY ALL"""


_BEANS = r"""
beans AS (
    SELECT raw_name AS bean, count(*) AS readings FROM raw_readings WHERE is_bean GROUP BY ALL
), matches AS MATERIALIZED (
    SELECT *, min(rule_no) OVER (PARTITION BY bean) AS winner, '^(?:' || bean_regex || ')$' AS whole
    FROM beans JOIN naming_rules ON regexp_full_match(bean, bean_regex)
), filled AS (
    SELECT bean, rule_no, metric_type,
        regexp_replace(bean, whole, replace(name_template, '$', '\')) AS name,
        [{'key': regexp_replace(bean, whole, replace(template.label_name, '$', '\')),
          'value': regexp_replace(bean, whole, replace(template.label_value, '$', '\'))}
            FOR template IN label_templates] AS given
    FROM matches WHERE rule_no = winner
), named AS (
    SELECT bean, rule_no, lower(regexp_replace(name, '[^A-Za-z0-9_:]', '_', 'g')) AS metric,
        metric_type,
        [pair FOR pair, place IN given IF pair.value <> ''
            AND NOT list_contains([later.key FOR later IN given[place + 1:]], pair.key)] AS pairs
    FROM filled
)"""

_NON_BEAN_READINGS = f"""
    SELECT target_id, read_ts, reading, raw_name AS metric, {label_pairs_sql("label_map")} AS own
    FROM raw_readings WHERE NOT is_bean"""

# Resolve label conflicts one at a time, prepending `exported_` until the name is unique.
_TARGET_LABEL_PRECEDENCE = """
settling AS (
    SELECT target_id, read_ts, reading, metric,
        attached || [pair FOR pair IN own IF map_from_entries(attached)[pair.key] IS NULL] AS pairs,
        list_sort([{'size': length(pair.key), 'key': pair.key, 'value': pair.value}
            FOR pair IN own IF map_from_entries(attached)[pair.key] IS NOT NULL]) AS waiting,
        1 AS prefixes
    FROM readings JOIN targets USING (target_id)
    UNION ALL
    SELECT target_id, read_ts, reading, metric,
        if(is_free, list_append(pairs, {'key': name, 'value': waiting[1].value}), pairs),
        if(is_free, waiting[2:], waiting), if(is_free, 1, prefixes + 1)
    FROM (
        SELECT *, repeat('exported_', prefixes) || waiting[1].key AS name,
            map_from_entries(pairs)[name] IS NULL AS is_free
        FROM settling WHERE len(waiting) > 0)
), settled AS (
    SELECT * FROM settling WHERE len(waiting) = 0
)"""

MONITORED_PODS = f"""
WITH pods AS (
    SELECT *, {_meta_label_sql("pod_label_strimzi_io_kind")} AS kind,
        {_meta_label_sql("pod_label_app_kubernetes_io_name")} AS app,
        {_meta_label_sql("pod_container_port_name")} AS port
    FROM scrape_targets WHERE scrape_job = 'pods' AND {_meta_label_sql("namespace")} = 'streams'
)
SELECT
    CASE
        WHEN kind = 'cluster-operator' AND port = 'http' THEN 'cluster-operator-metrics'
        WHEN app = 'entity-operator' AND port = 'healthcheck' THEN 'entity-operator-metrics'
        WHEN kind = 'KafkaBridge' AND port = 'rest-api' THEN 'bridge-metrics'
        WHEN kind IN ('Kafka', 'KafkaConnect', 'KafkaMirrorMaker', 'KafkaMirrorMaker2')
            AND port = 'tcp-prometheus' THEN 'kafka-resources-metrics'
    END AS monitor,
    target_id, {_meta_label_sql("pod_name")} AS pod_name, nullif(label_map['__address__'], '') AS address,
    '/metrics' AS metrics_path
FROM pods WHERE monitor IS NOT NULL
"""

_NODE_LABELS = {
    "node_name": _meta_label_sql("node_name"),
    "node_ip": _meta_label_sql("node_address_InternalIP"),
}
_CONTAINER_TARGET_LABELS = _published(
    "node_label_",
    **_NODE_LABELS,
    instance=_meta_label_sql("node_name"),
    job="'kubernetes-cadvisor'",
)
_KUBELET_TARGET_LABELS = _published(
    "node_label_",
    instance=_meta_label_sql("node_name"),
    job="'kubernetes-nodes-kubelet'",
)
_POD_TARGET_LABELS = _published(
    "pod_label_",
    "strimzi_io_",
    namespace=_meta_label_sql("namespace"),
    kubernetes_pod_name=_meta_label_sql("pod_name"),
    node_name=_meta_label_sql("pod_node_name"),
    node_ip=_meta_label_sql("pod_host_ip"),
    instance="label_map['__address__']",
)

NODE_ADDRESSES = f"""
WITH nodes AS (
    SELECT *, if(scrape_job = 'cadvisor', {_published("node_label_", **_NODE_LABELS)},
        {_published("node_label_")}) AS pairs
    FROM scrape_targets WHERE scrape_job IN ('cadvisor', 'kubelet')
)
SELECT target_id, scrape_job, 'kubernetes.default.svc:443' AS address,
    concat('/api/v1/nodes/' || {_meta_label_sql("node_name")} || '/proxy', '/metrics',
        if(scrape_job = 'cadvisor', '/cadvisor', '')) AS metrics_path,
    {label_text("pairs")} AS label_text
FROM nodes
"""

BEAN_NAMES = f"""
WITH {_BEANS}
SELECT bean, readings, rule_no, metric, metric_type,
    if(rule_no IS NULL, NULL, {label_text("pairs")}) AS label_text
FROM beans LEFT JOIN named USING (bean)
"""

RULE_COVERAGE = f"""
WITH {_BEANS}
SELECT rule_no, count(bean) AS beans_matched, count(*) FILTER (winner = rule_no) AS beans_won,
    coalesce(sum(readings) FILTER (winner = rule_no), 0)::BIGINT AS readings_won,
    min(winner) FILTER (winner < rule_no) AS shadowed_by
FROM naming_rules LEFT JOIN matches USING (rule_no) GROUP BY rule_no
"""

POD_SAMPLES = f"""
WITH RECURSIVE {_BEANS}, readings AS (
    {_NON_BEAN_READINGS}
    UNION ALL
    SELECT target_id, read_ts, reading, metric, pairs
    FROM raw_readings JOIN named ON is_bean AND raw_name = bean
), targets AS (
    SELECT target_id, {_POD_TARGET_LABELS} AS attached
    FROM scrape_targets JOIN ({MONITORED_PODS}) USING (target_id)
    WHERE monitor = 'kafka-resources-metrics'
), {_TARGET_LABEL_PRECEDENCE}
{_stored_samples_sql("settled")}
"""

KUBELET_SAMPLES = f"""
WITH RECURSIVE readings AS ({_NON_BEAN_READINGS}), targets AS (
    SELECT target_id, {_KUBELET_TARGET_LABELS} AS attached FROM scrape_targets WHERE scrape_job = 'kubelet'
), {_TARGET_LABEL_PRECEDENCE}
{_stored_samples_sql("settled")}
"""

CONTAINER_SAMPLES = f"""
WITH readings AS ({_NON_BEAN_READINGS}), targets AS (
    SELECT target_id, {_CONTAINER_TARGET_LABELS} AS attached
    FROM scrape_targets WHERE scrape_job = 'cadvisor'
), merged AS (
    SELECT *, map_concat(map_from_entries(attached), map_from_entries(own)) AS labels,
        if(labels['container'] = 'POD' AND starts_with(metric, 'container_network'),
            'network', labels['container']) AS container
    FROM readings JOIN targets USING (target_id)
), kept AS (
    SELECT *, map_entries(map_concat(labels, MAP {{'container': container}})) AS pairs FROM merged
    WHERE container <> 'POD' AND metric NOT IN (
        'container_network_tcp_usage_total', 'container_network_udp_usage_total',
        'container_tasks_state', 'container_memory_failures_total')
)
{_stored_samples_sql("kept")}
"""

SERIES_PROFILES = rf"""
WITH {SAMPLES}, keyed AS (
    SELECT *, coalesce(array_to_string([
        regexp_replace(pair.key, '[\\,=]', '\\\0', 'g') || '='
            || regexp_replace(pair.value, '[\\,=]', '\\\0', 'g')
        FOR pair IN map_entries(labels)], ','), '') AS label_key
    FROM instants
), steps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY metric, label_key ORDER BY micros) AS gap
    FROM keyed WHERE reading IS NOT NULL
), gaps AS (
    SELECT metric, label_key, make_timestamp(min(micros)) AS first_ts,
        make_timestamp(max(micros)) AS last_ts, max(gap) // 1000 AS longest_gap_ms
    FROM steps GROUP BY ALL
), counts AS (
    SELECT metric, label_key, label_text, count(reading) AS samples,
        count(*) - count(reading) AS stale_markers, sum(row_count - 1)::BIGINT AS extra_rows,
        count(*) FILTER (readings > 1) AS conflicts
    FROM keyed GROUP BY ALL
)
SELECT * FROM counts LEFT JOIN gaps USING (metric, label_key)
"""

COUNTER_INCREASES = f"""
WITH {SAMPLES}
SELECT metric, label_text, window_start,
    sum(if(reading < prior_reading, reading, reading - prior_reading)) AS increase,
    count(*) FILTER (reading < prior_reading) AS resets, increase / 300 AS per_second
FROM samples WHERE ends_with(metric, '_total') AND prior_reading IS NOT NULL
GROUP BY metric, label_text, window_start
"""

TARGET_AVAILABILITY = f"""
WITH scrapes AS (
    SELECT target_id, sample_ts, max(reading) = 0 AS has_failed
    FROM metric_samples WHERE metric = 'up' AND NOT isnan(reading) GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY sample_ts)
        - row_number() OVER (PARTITION BY target_id, has_failed ORDER BY sample_ts) AS streak
    FROM scrapes
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY target_id, has_failed, streak) AS length FROM numbered
)
SELECT target_id, {_meta_label_sql("pod_name")} AS pod_name, {_meta_label_sql("pod_node_name")} AS node_name,
    count(*) AS scrapes, count(*) FILTER (has_failed) AS failed,
    count(*) FILTER (NOT has_failed) / count(*) AS availability,
    max(if(has_failed, length, 0)) AS longest_failure
FROM streaks LEFT JOIN scrape_targets USING (target_id) GROUP BY ALL
"""

_VOLUMES = f"""{TICKS},
available AS (SELECT * FROM tick_values WHERE metric = 'kubelet_volume_stats_available_bytes'),
capacity AS (SELECT * FROM tick_values WHERE metric = 'kubelet_volume_stats_capacity_bytes')"""

FREE_SPACE = f"""
WITH {_VOLUMES}
SELECT label_text, eval_ts, available.value AS available_bytes, capacity.value AS capacity_bytes,
    available_bytes * 100 / nullif(capacity_bytes, 0) AS free_percent
FROM available JOIN capacity USING (label_text, eval_ts)
WHERE regexp_full_match(
    available.labels['persistentvolumeclaim'], 'data(-[0-9]+)?-(.+)-kafka-[0-9]+')
"""

AVAILABLE_OR_CAPACITY = f"""
WITH {_VOLUMES}
SELECT label_text, eval_ts, metric, value AS reading FROM available
UNION ALL
SELECT label_text, eval_ts, metric, value
FROM capacity ANTI JOIN available USING (label_text, eval_ts)
"""

CONSUMER_LAG = f"""
WITH {TICKS}, lags AS (
    SELECT eval_ts, coalesce(labels['consumergroup'], '') AS consumergroup,
        coalesce(labels['topic'], '') AS topic, count(*) AS series_count, sum(value) AS total_lag,
        max(value) AS max_lag,
        first(coalesce(labels['partition'], '')
            ORDER BY value DESC, labels['partition'] NULLS FIRST) AS worst_partition
    FROM tick_values WHERE metric = 'kafka_consumergroup_lag' GROUP BY ALL
)
SELECT *, total_lag / nullif(sum(total_lag) OVER (PARTITION BY eval_ts), 0) AS fleet_share FROM lags
"""

OFFSET_CHANGES = f"""
WITH {TICKS}
SELECT label_text, make_timestamp(tick) AS eval_ts, count(*) AS samples,
    count(*) FILTER (reading <> prior_reading AND prior_micros > tick - 600000000) AS changes,
    changes = 0 AS is_idle
FROM samples JOIN ticks ON micros <= tick AND micros > tick - 600000000
WHERE metric = 'kafka_topic_partition_current_offset'
    AND labels['topic'] IS DISTINCT FROM '__consumer_offsets'
GROUP BY label_text, tick
"""

OVERDUE_CONTAINERS = f"""
WITH {TICKS}
SELECT label_text, eval_ts, tick / 1000000 - value AS age_s,
    count(*) FILTER (value > tick / 1000000 - 90) OVER (PARTITION BY tick, labels['container'])
        AS fresh_peers
FROM tick_values WHERE metric = 'container_last_seen' QUALIFY value <= tick / 1000000 - 90
"""

RESTARTED_CONTAINERS = f"""
WITH {TICKS}
SELECT coalesce(labels['namespace'], '') AS namespace, coalesce(labels['pod'], '') AS pod,
    coalesce(labels['container'], '') AS container, make_timestamp(tick) AS eval_ts,
    count(*) AS incarnations, count(value) AS running
FROM looked_back WHERE metric = 'container_last_seen' AND samples > 0
GROUP BY ALL HAVING incarnations >= 2
"""

LATEST_SAMPLES_SQL = f"""
WITH {SAMPLES}
SELECT metric, label_text, make_timestamp(max(micros) FILTER (reading IS NOT NULL)) AS sample_ts,
    arg_max(reading, micros) AS reading, arg_max_null(reading, micros) IS NULL AS has_ended
FROM instants GROUP BY metric, label_text HAVING count(instants.reading) > 0
"""

FIVE_MINUTE_ROLLUP_SQL = f"""
WITH {SAMPLES}
SELECT metric, label_text, window_start, count(*) AS samples, min(reading) AS min_reading,
    max(reading) AS max_reading, avg(reading) AS mean_reading,
    arg_max(reading, micros) AS last_reading
FROM samples GROUP BY ALL
"""

# Exact reference results for the approximate cardinality and percentile jobs.
LABEL_CARDINALITIES_SQL = f"""
WITH {SAMPLES}
SELECT metric, pair.key AS label_name, count(*) AS row_count,
    count(DISTINCT pair.value) AS value_count, count(DISTINCT pairs) AS series_count
FROM (SELECT *, unnest(pairs) AS pair FROM stored) GROUP BY ALL
"""

SORTED_LATENCIES_SQL = f"""
WITH {SAMPLES}
SELECT metric, window_start, list_sort(list(reading)) AS readings
FROM samples WHERE contains(metric, 'latency') GROUP BY ALL
"""
