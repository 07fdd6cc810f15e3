"""DuckDB reference queries for the jobs in `change_audits`."""

from changescore.plans.inputs_sql import (
    CUSTOMER_CHANGES,
    DOCUMENTS,
    RECORDS,
    diff_columns_sql,
)

BAD_RECORDS = f"""
WITH {RECORDS}
SELECT topic, partition_no, record_offset, record_ts, reason,
    octet_length(record_value) AS value_bytes
FROM parsed WHERE reason IS NOT NULL
"""

DECLARED_FIELDS = f"""
WITH RECURSIVE {RECORDS}, schemas AS MATERIALIZED (
    SELECT topic, doc -> 'schema' AS described, count(*) AS records,
        min(record_ts) AS first_seen, max(record_ts) AS last_seen
    FROM parsed WHERE is_wrapped AND json_type(doc, 'schema') = 'OBJECT' GROUP BY ALL
), members AS (
    SELECT *, []::VARCHAR[] AS parents, unnest(described -> '$.fields[*]') AS member FROM schemas
    UNION ALL
    SELECT * EXCLUDE (parents, member), list_append(parents, member ->> 'field'),
        unnest(member -> '$.fields[*]')
    FROM members WHERE (member ->> 'type') = 'struct'
)
SELECT topic, array_to_string(list_append(parents, member ->> 'field'), '.') AS field_path,
    CASE
        WHEN ends_with(member ->> 'name', '.Date') THEN 'date'
        WHEN (member ->> 'type') = 'int32' THEN 'int'
        WHEN (member ->> 'type') = 'int64' THEN 'bigint'
        ELSE member ->> 'type'
    END AS spark_type,
    coalesce((member ->> 'optional') = 'true', false) AS is_nullable,
    sum(records)::BIGINT AS records, min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM members WHERE (member ->> 'type') <> 'struct' GROUP BY ALL
"""

SCHEMA_VIOLATIONS = f"""
WITH {RECORDS}, members AS (
    SELECT *, unnest(doc -> '$.schema.fields[*]') AS member
    FROM parsed WHERE is_wrapped AND after IS NOT NULL
), declared AS (
    SELECT topic, partition_no, record_offset, after, unnest(member -> '$.fields[*]') AS field
    FROM members WHERE (member ->> 'field') = 'after'
), checked AS (
    SELECT *, field ->> 'field' AS field_name, field ->> 'type' AS type,
        nullif((after -> field_name)::VARCHAR, 'null') AS found_json,
        json_type(after, field_name) AS found_type
    FROM declared
)
SELECT topic, partition_no, record_offset, field_name,
    CASE
        WHEN found_json IS NULL THEN if((field -> 'optional')::VARCHAR = 'true', NULL, 'missing')
        WHEN type IN ('int32', 'int64') AND NOT regexp_full_match(found_json, '-?[0-9]+')
            OR type IN ('float', 'double') AND found_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR type = 'string' AND found_type <> 'VARCHAR'
            OR type = 'boolean' AND found_type <> 'BOOLEAN' THEN 'wrong_type'
        WHEN type = 'int32' AND TRY_CAST(found_json AS INTEGER) IS NULL
            OR type = 'int64' AND TRY_CAST(found_json AS BIGINT) IS NULL THEN 'out_of_range'
    END AS problem,
    found_json
FROM checked WHERE problem IS NOT NULL
"""

OFFSET_GAPS = """
WITH offsets AS (
    SELECT topic, partition_no, record_offset, count(*) AS copies,
        record_offset - lag(record_offset) OVER (
            PARTITION BY topic, partition_no ORDER BY record_offset) - 1 AS gap
    FROM change_records GROUP BY topic, partition_no, record_offset
)
SELECT topic, partition_no, count(*) AS records, sum(copies - 1)::BIGINT AS copied_rows,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps, coalesce(sum(gap), 0)::BIGINT AS missing,
    coalesce(max(gap), 0) AS longest_gap
FROM offsets GROUP BY ALL
"""

OUT_OF_ORDER_CHANGES = f"""
WITH {RECORDS}
SELECT topic, partition_no, record_offset, row_key, lsn,
    epoch_ms(max(commit_ts) OVER forerunners) - epoch_ms(commit_ts) AS behind_ms,
    max(lsn) OVER (PARTITION BY topic, partition_no, row_key ORDER BY record_offset) > lsn
        AS superseded
FROM changes
WINDOW forerunners AS (PARTITION BY topic, partition_no ORDER BY record_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY max(lsn) OVER forerunners > lsn
"""

BEFORE_IMAGE_MISMATCHES = f"""
WITH {CUSTOMER_CHANGES}, steps AS (
    SELECT *, lag(lsn) OVER log AS prior_lsn,
        if(lag(op) OVER log IS NULL, dumped, lag(new) OVER log) AS built
    FROM customer_changes LEFT JOIN dump USING (row_key)
    WINDOW log AS (PARTITION BY row_key ORDER BY log_order)
)
SELECT row_key AS customerid, lsn, op,
    CASE
        WHEN op = 'c' AND built IS NOT NULL THEN 'already_exists'
        WHEN op IN ('u', 'd') AND built IS NULL THEN 'no_prior_row'
        WHEN op IN ('u', 'd') AND old IS NOT NULL AND old IS DISTINCT FROM built
            THEN 'before_differs'
    END AS problem,
    prior_lsn,
    if(problem = 'before_differs', {diff_columns_sql("old", "built")}, NULL) AS differing
FROM steps WHERE problem IS NOT NULL
"""

MISSED_DELETES = f"""
WITH {CUSTOMER_CHANGES}, steps AS (
    SELECT *, unnest((SELECT list(DISTINCT lsn) FROM customer_changes WHERE op = 'r'))
        AS snapshot_lsn
    FROM (SELECT row_key, op, lsn, log_order FROM customer_changes
        UNION ALL BY NAME SELECT row_key, 'dump' AS op FROM dump)
)
SELECT snapshot_lsn, row_key AS customerid, max(lsn) FILTER (lsn < snapshot_lsn) AS last_lsn,
    count(*) FILTER (lsn > snapshot_lsn) > 0 AS changed_later
FROM steps GROUP BY snapshot_lsn, row_key
HAVING last(op ORDER BY log_order NULLS FIRST) FILTER (op = 'dump' OR lsn < snapshot_lsn) <> 'd'
    AND count(*) FILTER (op = 'r' AND lsn = snapshot_lsn) = 0
"""

REPLICA_DISCREPANCIES = f"""
WITH {CUSTOMER_CHANGES}
SELECT row_key AS customerid,
    if(held IS NULL, 'missing', if(live IS NULL, 'extra', 'different')) AS finding,
    if(finding = 'different', {diff_columns_sql("held", "live")}, NULL) AS differing, lsn AS last_lsn
FROM replica
FULL JOIN (SELECT customerid AS row_key, churn_live AS live FROM churn_live) USING (row_key)
WHERE held IS DISTINCT FROM live
"""

TRANSACTION_SUMMARIES = f"""
WITH {RECORDS}
SELECT tx_id, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(DISTINCT topic) AS topics,
    count(DISTINCT (topic, row_key)) AS touched_rows, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
    max(commit_ts) AS commit_ts,
    max(epoch_us(record_ts) // 1000) - min(epoch_us(record_ts) // 1000) AS arrival_spread_ms
FROM changes WHERE op <> 'r' AND tx_id IS NOT NULL GROUP BY tx_id
"""

FREQUENT_KEYS = f"""
WITH {RECORDS}
SELECT topic, row_key, count(*) AS est_records,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_records
FROM delivered GROUP BY topic, row_key QUALIFY est_records * 100 >= topic_records
"""

FIRST_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT index_name, (row_number() OVER (own ORDER BY doc_id))::INTEGER AS hit_no, doc_id, op,
    least(count(*) OVER own, 10000) AS total_hits,
    if(count(*) OVER own > 10000, 'gte', 'eq') AS relation
FROM indexed WINDOW own AS (PARTITION BY index_name) QUALIFY hit_no <= 10
"""

# Exact baselines for the two jobs that use approximate aggregation.
SORTED_DELAYS = f"""
WITH {RECORDS}
SELECT topic, commit_ts::DATE AS commit_day,
    list_sort(list(epoch_us(record_ts) // 1000 - epoch_ms(commit_ts))) AS delays
FROM changes WHERE op <> 'r' GROUP BY ALL
"""

CHANGED_KEY_COUNTS = f"""
WITH {RECORDS}, keys AS (
    SELECT DISTINCT topic, commit_ts::DATE AS commit_day, row_key FROM delivered WHERE op <> 'r'
)
SELECT DISTINCT topic, commit_day, count(*) OVER (PARTITION BY topic, commit_day) AS keys_day,
    count(DISTINCT row_key) OVER (PARTITION BY topic ORDER BY commit_day
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS keys_week
FROM keys
"""
