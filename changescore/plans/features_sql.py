"""DuckDB reference queries for the `features` jobs."""

from collections.abc import Sequence

from changescore.model.attributes import (
    ATTRIBUTES,
    CATEGORIES,
    INDEX_ENCODED,
    LABEL,
    ONE_HOT,
)
from changescore.plans.inputs_sql import CSV_ROWS, CUSTOMER_COLUMNS, CUSTOMER_HISTORY


def _unpivot_levels_sql(table: str, columns: Sequence[str] = CATEGORIES) -> str:
    string_casts = ", ".join(f"{name}::VARCHAR" for name in columns)
    return f"""(SELECT *, unnest({list(columns)}) AS column_name, unnest([{string_casts}]) AS level_text
        FROM {table})"""


def _code_table_sql(
    table: str, columns: Sequence[str] = CATEGORIES, per: str = ""
) -> str:
    return f"""
        SELECT {per} column_name, level_text, count(*) AS row_count,
            (row_number() OVER (
                PARTITION BY {per} column_name ORDER BY count(*) DESC, level_text
            ) - 1)::INTEGER AS code
        FROM {_unpivot_levels_sql(table, columns)} WHERE level_text IS NOT NULL
        GROUP BY {per} column_name, level_text"""


def _level_count_sql(column: str) -> str:
    return f"(SELECT count(*) FROM codes WHERE column_name = '{column}')"


def _code_lookup_sql(column: str) -> str:
    lookup_sql = f"SELECT code FROM codes WHERE column_name = '{column}' AND level_text = {column}::VARCHAR"
    return f"coalesce(({lookup_sql}), {_level_count_sql(column)})"


_UPSERTED_ROWS = (
    f"{CUSTOMER_HISTORY}, written AS (SELECT * FROM history WHERE operation <> 'd')"
)
_PADDING = f"""{CSV_ROWS}, padding AS (
    SELECT {CUSTOMER_COLUMNS} FROM csv_rows WHERE well_formed AND file_name = 'padding.csv')"""

CHURN_CUBE = """
SELECT concat_ws(',', if(grouping(contract) = 0, 'contract', NULL),
        if(grouping(internetservice) = 0, 'internetservice', NULL),
        if(grouping(paymentmethod) = 0, 'paymentmethod', NULL)) AS grouped_by,
    contract, internetservice, paymentmethod, count(*) AS customers,
    count(*) FILTER (churn IN ('Yes', 'No')) AS labelled,
    count(*) FILTER (churn = 'Yes') AS churned,
    churned / nullif(labelled, 0) AS churn_rate, avg(monthlycharges) AS mean_monthly
FROM churn_live GROUP BY CUBE (contract, internetservice, paymentmethod) HAVING customers > 0
"""

LEVEL_CODES = _code_table_sql("churn_train", [*CATEGORIES, LABEL])

FEATURE_VECTORS = f"""
WITH codes AS MATERIALIZED ({_code_table_sql("churn_train")}), coded AS (
    SELECT *, {", ".join(f"{_code_lookup_sql(name)} AS {name}_code" for name in CATEGORIES)},
        {", ".join(f"range({_level_count_sql(name)} + 1) AS {name}_slots" for name in ONE_HOT)}
    FROM churn_live
)
SELECT customerid,
    ([{", ".join(f"{name}_code" for name in INDEX_ENCODED)}]
        || [(slot = paymentmethod_code)::BIGINT FOR slot IN paymentmethod_slots]
        || [(slot = contract_code)::BIGINT FOR slot IN contract_slots]
        || [coalesce(monthlycharges, 0), coalesce(totalcharges, 0)])::DOUBLE[] AS features,
    CASE churn WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS churn_index
FROM coded
"""

PADDED_CHANGES = f"""
WITH {_UPSERTED_ROWS}, {_PADDING}
SELECT * FROM padding UNION ALL BY NAME SELECT * EXCLUDE (partition_no, record_offset) FROM written
"""

CODE_DRIFT = f"""
WITH {_UPSERTED_ROWS}, {_PADDING}, batches AS (
    SELECT {CUSTOMER_COLUMNS}, recorded_ts::DATE AS batch_day FROM written
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT recorded_ts::DATE) FROM written)) FROM padding
)
SELECT batch_day, column_name, level_text, daily.code AS batch_code, trained.code AS train_code,
    batch_code IS DISTINCT FROM train_code AS drifted
FROM ({_code_table_sql("batches", per="batch_day,")}) daily
LEFT JOIN ({_code_table_sql("churn_train")}) trained USING (column_name, level_text)
"""

UNSEEN_LEVELS = f"""
WITH {_UPSERTED_ROWS}
SELECT column_name, level_text, count(*) AS records, min(recorded_ts) AS first_seen,
    max(recorded_ts) AS last_seen
FROM {_unpivot_levels_sql("written")} ANTI JOIN {_unpivot_levels_sql("churn_train")} USING (column_name, level_text)
WHERE level_text IS NOT NULL GROUP BY ALL
"""

STABILITY_INDEXES = f"""
WITH customers AS (
    SELECT *, false AS is_live FROM churn_train UNION ALL SELECT *, true FROM churn_live
), counts AS (
    SELECT column_name, level_text, count(*) FILTER (NOT is_live) AS old,
        count(*) FILTER (is_live) AS new
    FROM {_unpivot_levels_sql("customers")} GROUP BY ALL
), shares AS (
    SELECT *, (old + 0.5) / (sum(old) OVER own + 0.5 * count(*) OVER own) AS p,
        (new + 0.5) / (sum(new) OVER own + 0.5 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS levels, count(*) FILTER (old = 0) AS new_levels,
    sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY ALL
"""

GINI_GAINS = f"""
WITH labelled AS (SELECT * FROM churn_train WHERE churn IN ('Yes', 'No')), counts AS (
    SELECT column_name, level_text AS split_value, count(*) AS rows,
        count(*) FILTER (churn = 'Yes') AS churned
    FROM {_unpivot_levels_sql("labelled", ATTRIBUTES)} WHERE level_text IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT column_name, split_value, (sum(rows) OVER side)::BIGINT AS left_rows,
        (sum(churned) OVER side)::BIGINT AS left_churned,
        (SELECT count(*) FROM labelled) AS n,
        (SELECT count(*) FROM labelled WHERE churn = 'Yes') AS yes
    FROM counts
    WINDOW side AS (
        PARTITION BY column_name, if(ends_with(column_name, 'charges'), '', split_value)
        ORDER BY TRY_CAST(split_value AS INTEGER))
)
SELECT column_name, split_value, left_rows, left_churned,
    if(left_rows = n, 0, 2 * left_rows / n * (1 - left_rows / n)
        * (left_churned / left_rows - (yes - left_churned) / (n - left_rows)) ** 2) AS gain
FROM sides
"""

# The exact values from which the approximate split thresholds are chosen.
SORTED_CHARGES = """
SELECT column_name, list_sort(list(amount)) AS amounts
FROM churn_train UNPIVOT (amount FOR column_name IN (monthlycharges, totalcharges))
GROUP BY column_name
"""
