"""DuckDB reference queries for the jobs in `capture`."""

from changescore.plans.inputs_sql import (
    CSV_ROWS,
    CUSTOMER_ROW,
    IDENTITY_HISTORY,
    RECORDS,
)
from changescore.schemas import CUSTOMERS

TYPED_CSV_LINES = f"WITH {CSV_ROWS} SELECT * FROM csv_rows"

_TOO_LONG = " ".join(
    f"WHEN length({field.name}) > {field.max_length} THEN '{field.name}'"
    for field in CUSTOMERS.fields
    if field.max_length
)

INSERT_VERDICTS = f"""
WITH {CSV_ROWS}, checked AS (
    SELECT file_name, line_no, customerid,
        CASE WHEN customerid IS NULL THEN NULL {_TOO_LONG} END AS long_column
    FROM csv_rows WHERE well_formed AND starts_with(file_name, 'test/')
)
SELECT file_name, line_no, customerid,
    CASE
        WHEN customerid IS NULL THEN 'no_key'
        WHEN long_column IS NOT NULL THEN 'too_long'
        WHEN customerid IN (SELECT customerid FROM churn_base) THEN 'exists'
        WHEN row_number() OVER (
            PARTITION BY customerid, long_column ORDER BY file_name, line_no) > 1 THEN 'repeat'
        ELSE 'inserted'
    END AS verdict,
    long_column
FROM checked
"""

SNAPSHOT_MESSAGES = f"""
SELECT 'crm.public.person_churn_history' AS topic,
    to_json(struct_pack(customerid))::VARCHAR AS record_key, 'r' AS op,
    NULL::VARCHAR AS before_json, to_json({CUSTOMER_ROW})::VARCHAR AS after_json
FROM churn_live
UNION ALL
SELECT 'crm.public.person_identity', to_json(struct_pack(id))::VARCHAR, 'r', NULL,
    to_json(struct_pack(
        id, login_date := login_date - DATE '1970-01-01', first_name, last_name, address, active
    ))::VARCHAR
FROM identity_base
"""

DUMP_DIFFERENCES = f"""
SELECT customerid, if(before_json IS NULL, 'c', if(after_json IS NULL, 'd', 'u')) AS op,
    before_json, after_json
FROM (SELECT customerid, to_json({CUSTOMER_ROW})::VARCHAR AS before_json FROM churn_base)
FULL JOIN (SELECT customerid, to_json({CUSTOMER_ROW})::VARCHAR AS after_json FROM churn_live)
    USING (customerid)
WHERE before_json IS DISTINCT FROM after_json
"""

MESSAGES_ACROSS_RESTARTS = f"""
SELECT unnest([1, 3]) AS round_no, * FROM ({SNAPSHOT_MESSAGES.replace("churn_live", "churn_base")})
UNION ALL
SELECT 2, 'crm.public.person_churn_history', to_json(struct_pack(customerid))::VARCHAR,
    op, before_json, after_json
FROM ({DUMP_DIFFERENCES})
"""

ROUTED_CHANGES = f"""
WITH {RECORDS}
SELECT topic, partition_no, record_offset,
    'replica.' || (payload ->> '$.source.schema') || '.' || (payload ->> '$.source.table')
        AS target_topic,
    row_key, payload::VARCHAR AS bare_value
FROM delivered
WHERE target_topic IN ('replica.public.person_identity', 'replica.public.person_churn_history')
"""

IDENTITY_MESSAGES = f"""
WITH {IDENTITY_HISTORY}, members(place, type, field) AS (
    VALUES (1, 'int64', 'id'), (2, 'int32', 'login_date'), (3, 'string', 'first_name'),
        (4, 'string', 'last_name'), (5, 'string', 'address'), (6, 'boolean', 'active'),
        (7, 'string', 'previous_data'), (8, 'string', 'operation'), (9, 'int64', 'ts_ms'),
        (10, 'string', 'recorded_ts')
)
SELECT partition_no, record_offset,
    (SELECT to_json(struct_pack(
        type := 'struct',
        fields := list(struct_pack(type, optional := field <> 'id', field) ORDER BY place),
        optional := false,
        name := 'person_identity_captured.Envelope'
    ))::VARCHAR FROM members) AS schema_json,
    json_merge_patch('{{}}', to_json(struct_pack(
        id, login_date := login_date - DATE '1970-01-01', first_name, last_name, address, active,
        previous_data, operation, ts_ms,
        recorded_ts := strftime(recorded_ts, '%Y-%m-%d %H:%M:%S.%g')
    )))::VARCHAR AS payload_json
FROM history
"""
