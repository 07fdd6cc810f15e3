"""Shared DuckDB CTEs and SQL expressions over the input tables.

The `*_sql` modules are reference implementations of the jobs, written for clarity rather than
scale. The tests compare job output against them.
"""

from changescore.schemas import CUSTOMERS, IDENTITIES

CUSTOMER_COLUMNS = ", ".join(CUSTOMERS.columns)
CUSTOMER_ROW = f"struct_pack({CUSTOMER_COLUMNS})"


def to_utc_sql(timestamp: str) -> str:
    """Build SQL to convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def to_int_sql(text: str) -> str:
    """Build SQL to truncate a decimal string toward zero; null if invalid or outside int32."""
    return rf"""CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(split_part({text}, '.', 1) AS INTEGER) END"""


def customer_struct_sql(image: str) -> str:
    """Build SQL to parse a JSON row image into a struct of typed customer columns."""
    fields = []
    for field in CUSTOMERS.fields:
        value = f"({image} ->> '{field.name}')"
        if field.type == "int":
            value = f"""CASE WHEN json_type({image}, '{field.name}') = 'DOUBLE'
                THEN TRY_CAST(trunc({value}::DOUBLE) AS INTEGER) ELSE {to_int_sql(value)} END"""
        fields.append(f"{field.name} := {value}")
    return f"CASE WHEN {image} IS NOT NULL THEN struct_pack({', '.join(fields)}) END"


def diff_columns_sql(left: str, right: str) -> str:
    """Build SQL for a comma-separated list of columns that differ between two customer structs."""
    diff_exprs = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in CUSTOMERS.columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def label_pairs_sql(labels: str) -> str:
    """Build SQL to extract a map's non-empty labels as a sorted list of key-value pairs."""
    return f"list_sort([pair FOR pair IN coalesce(map_entries({labels}), []) IF pair.value <> ''])"


def label_text(pairs: str) -> str:
    """Build SQL to format labels as comma-separated name=value pairs, sorted by name."""
    formatted_pairs = f"[pair.key || '=' || pair.value FOR pair IN list_sort({pairs})]"
    return f"coalesce(array_to_string({formatted_pairs}, ','), '')"


def _json_bigint_sql(path: str) -> str:
    return f"""CASE WHEN json_type(payload, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(payload ->> '{path}' AS BIGINT) END"""


def _csv_column_sql(place: int) -> str:
    field = CUSTOMERS.fields[place]
    text = f"CASE WHEN well_formed THEN nullif(fields[{place + 1}], '') END"
    return f"{to_int_sql(text) if field.type == 'int' else text} AS {field.name}"


RECORDS = f"""
records AS (
    SELECT DISTINCT topic, partition_no, record_offset, {to_utc_sql("record_ts")} AS record_ts,
        record_key, record_value, TRY(decode(record_value)) AS text
    FROM change_records
), valid AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) THEN text END::JSON AS doc FROM records
), opened AS MATERIALIZED (
    SELECT *, json_exists(doc, '$.payload') AS is_wrapped,
        CASE WHEN is_wrapped THEN doc -> 'payload' ELSE json(doc) END AS payload
    FROM valid
), parsed AS MATERIALIZED (
    SELECT *, payload ->> 'op' AS op,
        {_json_bigint_sql("$.source.lsn")} AS lsn,
        epoch_ms({_json_bigint_sql("$.source.ts_ms")}) AS commit_ts,
        {_json_bigint_sql("$.source.txId")} AS tx_id,
        {_json_bigint_sql("$.ts_ms")} AS ts_ms,
        CASE WHEN json_type(payload, 'before') = 'OBJECT' THEN payload -> 'before' END AS before,
        CASE WHEN json_type(payload, 'after') = 'OBJECT' THEN payload -> 'after' END AS after,
        if(op = 'd', before, after) ->> if(topic = '{CUSTOMERS.topic}', 'customerid', 'id')
            AS row_key,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
            WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
            WHEN lsn IS NULL OR commit_ts IS NULL THEN 'no_position'
            WHEN row_key IS NULL THEN 'no_key'
        END AS reason
    FROM opened WHERE record_value IS NOT NULL
), delivered AS (
    SELECT * FROM parsed WHERE reason IS NULL
), changes AS (
    SELECT *, (lsn, partition_no, record_offset) AS log_order FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY topic, row_key, op, lsn ORDER BY partition_no, record_offset) = 1
)"""

CUSTOMER_CHANGES = f"""{RECORDS},
customer_changes AS MATERIALIZED (
    SELECT row_key, op, lsn, log_order, commit_ts, {customer_struct_sql("before")} AS old,
        CASE WHEN op <> 'd' THEN {customer_struct_sql("after")} END AS new
    FROM changes WHERE topic = '{CUSTOMERS.topic}'
), last_changes AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY log_order DESC) = 1
), dump AS (
    SELECT customerid AS row_key, {CUSTOMER_ROW} AS dumped FROM churn_base
), replica AS (
    SELECT row_key, lsn, if(op IS NULL, dumped, new) AS held
    FROM dump FULL JOIN last_changes USING (row_key)
)"""

CUSTOMER_HISTORY = f"""{RECORDS},
history AS (
    SELECT partition_no, record_offset, row_key AS customerID,
        {", ".join(f"new.{field.name} AS {field.title}" for field in CUSTOMERS.fields[1:])},
        before::VARCHAR AS previous_data, op AS operation, ts_ms, record_ts AS recorded_ts
    FROM (SELECT *, {customer_struct_sql("if(op = 'd', NULL, after)")} AS new FROM delivered)
    WHERE topic = '{CUSTOMERS.topic}'
)"""

IDENTITY_COLUMNS = f"""
    DATE '1970-01-01' + {to_int_sql("(image ->> 'login_date')")} AS login_date,
    image ->> 'first_name' AS first_name, image ->> 'last_name' AS last_name,
    image ->> 'address' AS address,
    CASE image ->> 'active' WHEN 'true' THEN true WHEN 'false' THEN false END AS active"""

IDENTITY_HISTORY = f"""{RECORDS},
history AS (
    SELECT partition_no, record_offset, TRY_CAST(row_key AS BIGINT) AS id, {IDENTITY_COLUMNS},
        before::VARCHAR AS previous_data, op AS operation, ts_ms, record_ts AS recorded_ts
    FROM (SELECT *, if(op = 'd', NULL, after) AS image FROM delivered)
    WHERE topic = '{IDENTITIES.topic}'
)"""

DOCUMENTS = f"""{RECORDS},
indexed AS (
    SELECT lower(topic) AS index_name, concat_ws('+', topic, partition_no, record_offset) AS doc_id,
        payload::VARCHAR AS document, op
    FROM parsed
    WHERE topic IN ('{CUSTOMERS.topic}', '{IDENTITIES.topic}')
        AND json_type(doc, 'schema') = 'OBJECT' AND json_type(doc, 'payload') = 'OBJECT'
)"""

CSV_ROWS = rf"""
csv_lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r\z', '') || ',' AS line
    FROM churn_csv WHERE line_no > 1 AND line <> ',' AND NOT starts_with(line_text, 'customerID,')
), csv_fields AS (
    SELECT *,
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
        regexp_full_match(line, '(("([^"]|"")*"|[^,"][^,]*|),){{21}}') AS well_formed
    FROM csv_lines
), csv_rows AS (
    SELECT file_name, line_no, well_formed,
        {", ".join(map(_csv_column_sql, range(len(CUSTOMERS.fields))))}
    FROM csv_fields
)"""

SAMPLES = f"""
stored AS MATERIALIZED (
    SELECT target_id, metric, {label_pairs_sql("label_map")} AS pairs, epoch_us(sample_ts) AS micros,
        CASE WHEN NOT isnan(reading) THEN reading END AS reading
    FROM metric_samples
), instants AS MATERIALIZED (
    SELECT metric, {label_text("pairs")} AS label_text, map_from_entries(pairs) AS labels, micros,
        max(reading) AS reading, count(*) AS row_count, count(DISTINCT reading) AS readings,
        make_timestamp(micros // 300000000 * 300000000) AS window_start
    FROM stored GROUP BY metric, pairs, micros
), samples AS (
    SELECT *, lag(reading) OVER series AS prior_reading, lag(micros) OVER series AS prior_micros
    FROM instants WHERE reading IS NOT NULL
    WINDOW series AS (PARTITION BY metric, label_text ORDER BY micros)
)"""

TICKS = f"""{SAMPLES},
nearby AS (
    SELECT *, unnest(range(micros // 30000000, micros // 30000000 + 11)) * 30000000 AS tick
    FROM instants
), looked_back AS MATERIALIZED (
    SELECT metric, label_text, any_value(labels) AS labels, tick,
        arg_max_null(reading, micros) AS value, count(reading) AS samples
    FROM nearby
    WHERE micros <= tick AND micros > tick - 300000000 AND tick <= (SELECT max(micros) FROM stored)
    GROUP BY metric, label_text, tick
), ticks AS (
    SELECT DISTINCT tick FROM looked_back
), tick_values AS (
    SELECT *, make_timestamp(tick) AS eval_ts FROM looked_back WHERE value IS NOT NULL
)"""

ENTRIES = r"""
log_lines AS MATERIALIZED (
    SELECT DISTINCT *, byte_offset + strlen(raw_line) + 1 AS line_end,
        CASE WHEN json_valid(raw_line) THEN raw_line END::JSON AS doc
    FROM container_logs
), timed_lines AS MATERIALIZED (
    SELECT *, doc ->> 'log' AS log, doc ->> 'stream' AS log_stream,
        regexp_replace(log, '\n\z', '') AS message,
        date_trunc('millisecond', TRY_CAST(left(rtrim(doc ->> 'time', 'Z'), 23) AS TIMESTAMP))
            AS entry_ts,
        regexp_extract(
            file_path, '^/var/log/containers/([^_/]+)_([^_/]+)_([^_/]+)-[0-9a-fA-F]{64}\.log\z',
            ['pod', 'namespace', 'container']) AS path
    FROM log_lines
    WHERE json_type(doc, 'log') = 'VARCHAR' AND json_type(doc, 'stream') = 'VARCHAR'
        AND regexp_full_match(doc ->> 'time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z')
), entries AS (
    SELECT *, nullif(path.pod, '') AS pod, nullif(path.namespace, '') AS namespace,
        nullif(path.container, '') AS container
    FROM timed_lines WHERE entry_ts IS NOT NULL
)"""
