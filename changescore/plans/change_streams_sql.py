"""DuckDB reference queries for the final output of the `change_streams` jobs."""

from changescore.plans.inputs_sql import (
    CUSTOMER_CHANGES,
    CUSTOMER_HISTORY,
    DOCUMENTS,
    IDENTITY_HISTORY,
    RECORDS,
)
from changescore.schemas import CUSTOMERS

IDENTITY_HISTORY_ROWS = f"WITH {IDENTITY_HISTORY} SELECT * FROM history"

CUSTOMER_HISTORY_ROWS = f"WITH {CUSTOMER_HISTORY} SELECT * FROM history"

_CUSTOMER_STRUCT_FIELDS = ", ".join(f"{name} := {name}" for name in CUSTOMERS.columns)

STORED_HISTORIES = f"""
SELECT 'person_churn_history_captured' AS table_name,
    to_json(struct_pack({_CUSTOMER_STRUCT_FIELDS}))::VARCHAR AS row_json,
    previous_data, operation, ts_ms, recorded_ts,
    recorded_ts IS NOT NULL AND operation <> 'd' AS is_scored
FROM (FROM ({CUSTOMER_HISTORY_ROWS}) UNION ALL BY NAME SELECT *, 'r' AS operation FROM churn_base)
UNION ALL
SELECT 'person_identity_captured',
    to_json(struct_pack(
        id, login_date := login_date - DATE '1970-01-01', first_name, last_name, address, active
    ))::VARCHAR,
    previous_data, operation, ts_ms, recorded_ts, false
FROM (
    FROM ({IDENTITY_HISTORY_ROWS}) UNION ALL BY NAME SELECT *, 'r' AS operation FROM identity_base
)
"""

CHANGE_DOCUMENTS = f"WITH {DOCUMENTS} SELECT index_name, doc_id, document FROM indexed"

DISTINCT_CHANGES = f"""
WITH {RECORDS}
SELECT topic, row_key, op, lsn, commit_ts, if(op = 'd', before, after)::VARCHAR AS image_json
FROM changes
"""

DELETES_WITH_TOMBSTONES = f"""
WITH {RECORDS}
SELECT topic, partition_no, record_offset, row_key,
    (SELECT min(stone.record_offset) FROM records stone
     WHERE stone.record_value IS NULL AND stone.topic = own.topic
        AND stone.partition_no = own.partition_no AND stone.record_key = own.record_key
        AND stone.record_offset > own.record_offset
        AND stone.record_ts BETWEEN own.record_ts AND own.record_ts + INTERVAL 10 MINUTE
    ) AS tombstone_offset
FROM delivered own WHERE op = 'd'
"""

HOURLY_CHANGES = f"""
WITH {RECORDS}
SELECT topic, date_trunc('hour', commit_ts) AS hour_start,
    count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads
FROM changes GROUP BY ALL
"""

CUSTOMER_REPLICA = (
    f"WITH {CUSTOMER_CHANGES} SELECT held.*, lsn FROM replica WHERE held IS NOT NULL"
)

CONTRACT_TOTALS = f"""
SELECT contract, internetservice, count(*) AS customers, count(*) FILTER (churn = 'Yes') AS churned,
    coalesce(sum(monthlycharges), 0)::BIGINT AS monthly_sum
FROM ({CUSTOMER_REPLICA}) GROUP BY ALL
"""
