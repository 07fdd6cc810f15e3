"""DuckDB reference queries for the `change_log` jobs."""

from changescore.plans.inputs_sql import (
    CUSTOMER_CHANGES,
    CUSTOMER_HISTORY,
    IDENTITY_COLUMNS,
    RECORDS,
)
from changescore.schemas import CUSTOMERS, IDENTITIES

LATEST_CUSTOMERS = f"""
WITH {CUSTOMER_CHANGES} SELECT new.*, lsn, commit_ts FROM last_changes WHERE op <> 'd'
"""

CUSTOMERS_AT_WEEK_STARTS = f"""
WITH {CUSTOMER_CHANGES}, candidates AS (
    SELECT *, unnest(range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-26', INTERVAL 7 DAY)) AS as_of
    FROM (SELECT * FROM customer_changes UNION ALL BY NAME SELECT row_key, dumped AS new FROM dump)
), states AS (
    SELECT * FROM candidates WHERE lsn IS NULL OR commit_ts < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, row_key ORDER BY log_order DESC NULLS LAST) = 1
)
SELECT as_of, new.*, lsn FROM states WHERE op IS DISTINCT FROM 'd'
"""

CUSTOMER_VERSIONS = f"""
WITH {CUSTOMER_CHANGES}, borders AS (
    SELECT * FROM customer_changes
    QUALIFY op = 'd' OR new IS DISTINCT FROM lag(new) OVER (PARTITION BY row_key ORDER BY log_order)
), periods AS (
    SELECT *, lead(commit_ts) OVER (PARTITION BY row_key ORDER BY log_order) AS valid_to
    FROM borders
)
SELECT new.*, row_number() OVER (PARTITION BY row_key ORDER BY log_order) AS version_no,
    commit_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE op <> 'd'
"""

NET_CHANGES = f"""
WITH {CUSTOMER_CHANGES}, days AS (
    SELECT commit_ts::DATE AS commit_day, row_key, first(op ORDER BY log_order) AS first_op,
        last(op ORDER BY log_order) AS last_op, last(new ORDER BY log_order) AS final,
        count(*) AS changes, max(lsn) AS last_lsn
    FROM customer_changes WHERE op <> 'r' GROUP BY ALL
)
SELECT commit_day, row_key AS customerid, final.* EXCLUDE (customerid),
    CASE WHEN first_op = 'c' THEN 'c' WHEN last_op = 'd' THEN 'd' ELSE 'u' END AS net_op,
    changes, last_lsn
FROM days WHERE NOT (first_op = 'c' AND last_op = 'd')
"""

CHANGED_FIELDS = f"WITH {CUSTOMER_CHANGES} " + " UNION ALL ".join(
    f"""SELECT row_key AS customerid, lsn, '{name}' AS column_name, commit_ts,
            old.{name}::VARCHAR AS old_value, new.{name}::VARCHAR AS new_value
        FROM customer_changes
        WHERE op = 'u' AND old IS NOT NULL AND old.{name} IS DISTINCT FROM new.{name}"""
    for name in CUSTOMERS.columns
)

CHURN_FLIPS = f"""
WITH {CUSTOMER_CHANGES}
SELECT commit_ts::DATE AS commit_day, old.contract AS contract,
    count(*) FILTER (new.churn = 'Yes') AS departures,
    count(*) FILTER (new.churn = 'No') AS comebacks,
    coalesce(sum(old.monthlycharges) FILTER (new.churn = 'Yes'), 0)::BIGINT AS monthly_lost,
    coalesce(sum(new.monthlycharges) FILTER (new.churn = 'No'), 0)::BIGINT AS monthly_regained
FROM customer_changes
WHERE op = 'u' AND old.churn IN ('Yes', 'No') AND new.churn IN ('Yes', 'No')
    AND old.churn <> new.churn
GROUP BY ALL
"""

KEY_CHAINS = f"""
WITH RECURSIVE {CUSTOMER_CHANGES}, moves AS MATERIALIZED (
    SELECT lsn, max(row_key) FILTER (op = 'd') AS old_id, max(row_key) FILTER (op = 'c') AS new_id
    FROM customer_changes GROUP BY lsn
    HAVING count(*) FILTER (op = 'd') = 1 AND count(*) FILTER (op = 'c') = 1 AND old_id <> new_id
), links AS MATERIALIZED (
    SELECT *, (SELECT min(later.lsn) FROM customer_changes later
        WHERE op = 'd' AND row_key = new_id AND later.lsn > moves.lsn) AS next_delete
    FROM moves
), walks AS (
    SELECT lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, next_delete FROM links
    UNION ALL
    SELECT walks.lsn, walks.old_id, walks.new_id, links.new_id, hops + 1, links.next_delete
    FROM walks JOIN links ON links.lsn = walks.next_delete
)
SELECT lsn, old_id, new_id, final_id, hops, next_delete IS NOT NULL AS is_deleted FROM walks
QUALIFY hops = max(hops) OVER (PARTITION BY lsn)
"""

IDENTITY_REPLICA = f"""
WITH {RECORDS}, last_changes AS (
    SELECT *, TRY_CAST(row_key AS BIGINT) AS id, if(op = 'd', NULL, after) AS image
    FROM changes WHERE topic = '{IDENTITIES.topic}'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY log_order DESC) = 1
)
SELECT id, {IDENTITY_COLUMNS}, op = 'd' AS is_deleted, lsn FROM last_changes
UNION ALL
SELECT *, false, NULL FROM identity_base ANTI JOIN last_changes USING (id)
"""

HISTORY_TOTALS = f"""
WITH {CUSTOMER_HISTORY}
SELECT recorded_ts::DATE AS recorded_day, operation, count(*) AS history_rows,
    count(DISTINCT customerID) AS customers, count(previous_data) AS with_previous,
    coalesce(sum(MonthlyCharges), 0)::BIGINT AS monthly_sum, max(ts_ms) AS last_ts_ms
FROM history GROUP BY ALL
"""
