"""DuckDB reference queries for the `logs` jobs."""

from changescore.plans.alerting_sql import RUNS
from changescore.plans.inputs_sql import ENTRIES

LOG_DOCUMENTS = f"""
WITH {ENTRIES}
SELECT file_id, byte_offset, strftime(entry_ts, '.ds-filebeat-8.5.3-%Y.%m.%d-000001') AS index_name,
    entry_ts, host_name, agent_id, file_path, log_stream, 'container' AS input_type, message
FROM entries
"""

# Partitions are omitted because they may be assigned in any order.
LOG_MESSAGES = f"""
WITH {ENTRIES}
SELECT file_id, byte_offset, agent_id,
    to_json({{
        '@timestamp': strftime(entry_ts, '%Y-%m-%dT%H:%M:%S.%gZ'),
        'host': {{'name': host_name}},
        'log': {{'offset': byte_offset, 'file': {{'path': file_path}}}},
        'stream': log_stream,
        'message': message,
        'input': {{'type': 'container'}},
        'agent': {{'id': agent_id}}
    }})::VARCHAR AS record_value
FROM entries
"""

LOG_VOLUME = f"""
WITH {ENTRIES}
SELECT namespace, pod, container, time_bucket(INTERVAL 5 MINUTE, entry_ts) AS window_start,
    count(*) AS entries, count(*) FILTER (log_stream = 'stderr') AS stderr_entries,
    sum(strlen(message))::BIGINT AS message_bytes
FROM entries GROUP BY ALL
"""

REASSEMBLED_MESSAGES = rf"""
WITH RECURSIVE {ENTRIES}, chains AS (
    SELECT file_id, byte_offset, entry_ts, log_stream, 1::BIGINT AS pieces, line_end, log,
        ends_with(log, chr(10)) AS is_complete
    FROM entries
    UNION ALL
    SELECT file_id, chains.byte_offset, chains.entry_ts, log_stream, pieces + 1, entries.line_end,
        chains.log || entries.log, ends_with(entries.log, chr(10))
    FROM chains JOIN entries USING (file_id, log_stream)
    WHERE NOT is_complete AND entries.byte_offset = chains.line_end
)
SELECT file_id, byte_offset, entry_ts, log_stream, pieces, is_complete,
    regexp_replace(log, '\n\z', '') AS message
FROM chains
QUALIFY pieces = max(pieces) OVER (PARTITION BY file_id, byte_offset)
    AND pieces = max(pieces) OVER (PARTITION BY file_id, line_end)
"""

MISSING_RANGES = f"""
WITH {ENTRIES}
SELECT file_id, line_end AS gap_start,
    lead(byte_offset) OVER (PARTITION BY file_id ORDER BY byte_offset) - line_end AS missing_bytes,
    host_name, file_path
FROM log_lines QUALIFY missing_bytes > 0
"""

TIMEOUT_HITS = f"""
WITH {ENTRIES}
SELECT (row_number() OVER (ORDER BY entry_ts DESC, file_id, byte_offset))::INTEGER AS hit_no,
    file_id, byte_offset, entry_ts, host_name, message,
    least(count(*) OVER (), 10000) AS total_hits,
    if(count(*) OVER () > 10000, 'gte', 'eq') AS relation
FROM entries
WHERE list_contains(
    [lower(word) FOR word IN regexp_extract_all(message, '[A-Za-z0-9_]+')], 'timeout')
QUALIFY hit_no <= 10
"""

INCIDENT_LOGS = f"""
WITH {RUNS}, {ENTRIES}, incidents AS (
    SELECT *, labels['kubernetes_pod_name'] AS pod FROM states
    WHERE shape = 'threshold' AND is_news AND state = 'firing' AND pod IS NOT NULL
)
SELECT alert, label_text, active_since, incidents.pod, count(entry_ts) AS entries,
    count(*) FILTER (log_stream = 'stderr') AS stderr_entries,
    first(message ORDER BY entry_ts, file_id, byte_offset) FILTER (log_stream = 'stderr')
        AS first_error
FROM incidents LEFT JOIN entries
    ON entries.pod = incidents.pod AND epoch_us(entry_ts) BETWEEN since - 300000000 AND last_hit
GROUP BY ALL
"""
