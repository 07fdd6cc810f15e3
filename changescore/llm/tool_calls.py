"""Convert chat logs with tool calls into canonical JSON transcripts, using only Spark SQL.

A log has one row per message: conv_id, turn, role, text and, where applicable, `tool_calls` (see
`CALLS_TYPE`) or, for role `tool`, the `tool_call_id` it responds to. Results are logged in arrival
order, and a message may list its calls in any order. A model must see each call after its
dependencies, and each result after its call.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from changescore.functions.rows import text_sql
from changescore.llm.corpus import materialize
from changescore.llm.json_schemas import violations_sql
from changescore.llm.sql_text import let_sql
from changescore.operators.ordered import range_partitioned_scan, sum_before
from changescore.operators.projection import with_pushdown_barrier

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL_JOIN_KEYS = ["conv_id", "call_id"]
# Event sort key: message, then topological level (`wave`), calls before results, and list position.
_EVENT_ORDER = ["turn", "message", "wave", "phase", "listed"]
_UNSCHEDULED_WAVE = 2**31 - 1


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return a row per message, call and result: conv_id, position (0-based), kind, json, problems.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments. Each message is followed
    by its calls, grouped by topological level: the calls whose dependencies are met, then their
    results. JSON is canonical: no whitespace, keys sorted at every depth, and no trailing zeros in
    numbers.

    Invalid events are kept and flagged in `problems`. For calls: `missing_id`, `repeated_id` (the
    id resolves to its first call), `unanswered`, `unmet_dependency` (the dependency is missing or
    in a later message), `circular_dependency` (these calls sort last), `unknown_tool`,
    `invalid_json` (the arguments are kept as a string) and any schema violations. For results:
    `no_such_call` and `repeated_result`; both keep their position in the log.

    Null arguments become an empty object, and other nulls become JSON nulls. Rows with a null
    conv_id are dropped, and identical rows are deduplicated. Messages with a null turn sort last,
    and ties are broken by content hash. The two tool columns are optional, other columns are
    ignored, and empty input produces empty output. No step collects a conversation into one task.
    """
    log_df = materialize(_deduplicate_messages(messages), "messages")
    calls_df = _extract_calls(log_df)
    results_df = log_df.where("role = 'tool'").withColumnRenamed(
        "tool_call_id", "call_id"
    )
    links_df = materialize(_match_calls_to_results(calls_df, results_df), "links")
    events_df = (
        _message_events(log_df.where("role IS DISTINCT FROM 'tool'"))
        .unionByName(_call_events(calls_df, links_df, tool_schemas))
        .unionByName(_result_events(results_df, links_df))
    )
    position = sum_before(lit(1))
    numbered_df = range_partitioned_scan(
        materialize(events_df, "events"), ["conv_id"], _EVENT_ORDER, position=position
    )
    return numbered_df.select("conv_id", "position", "kind", "json", "problems")


def build_transcripts(events: DataFrame, part_events: int = 1000) -> DataFrame:
    """Aggregate each conversation's linked events into JSON arrays of up to `part_events` events.

    Returns conv_id, part (0-based), n_events, n_calls, problems (distinct and sorted) and json.
    """
    grouped = events.groupBy("conv_id", expr(f"position div {part_events} AS part"))
    sorted_json_sql = "sort_array(collect_list(struct(position, json))).json"
    return grouped.agg(
        count("*").alias("n_events"),
        expr("count_if(kind = 'tool_call') AS n_calls"),
        expr("sort_array(array_distinct(flatten(collect_list(problems)))) AS problems"),
        expr(f"concat('[', array_join({sorted_json_sql}, ','), ']') AS json"),
    )


def _deduplicate_messages(df: DataFrame) -> DataFrame:
    required = {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    }
    optional = {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}
    missing_columns = {name: lit(None) for name in optional if name not in df.columns}
    columns = (
        col(name).cast(dtype).alias(name)
        for name, dtype in (required | optional).items()
    )
    log_df = (
        df.withColumns(missing_columns)
        .select(*columns)
        .where("conv_id IS NOT NULL")
        .distinct()
    )
    content_hash = xxhash64(to_json(struct("*")))
    return log_df.withColumns(
        {"message": content_hash, "turn": coalesce("turn", lit(2**63 - 1))}
    )


def _extract_calls(log_df: DataFrame) -> DataFrame:
    levels_df = with_pushdown_barrier(
        log_df.where("size(tool_calls) > 0").drop("text"),
        wave=_topological_levels_sql(),
    )
    exploded_df = levels_df.selectExpr(
        "*", "posexplode(arrays_zip(tool_calls, wave)) AS (listed, one)"
    )
    return exploded_df.selectExpr(
        "conv_id",
        "turn",
        "message",
        f"coalesce(one.wave, {_UNSCHEDULED_WAVE}) AS wave",
        "0 AS phase",
        "listed",
        "one.tool_calls.id AS call_id",
        *(f"one.tool_calls.{field}" for field in ("name", "arguments", "depends_on")),
    )


def _topological_levels_sql() -> str:
    """Build SQL for each call's level in its message (Kahn's algorithm); null if a cycle blocks it."""
    dependencies_sql = """transform(tool_calls, own -> filter(
        transform(coalesce(own.depends_on, array()), id -> int(array_position(ids, id)) - 1),
        place -> place >= 0
    ))"""
    state_template = "named_struct('waves', {}, 'next', {})"
    updated_levels_sql = """zip_with(needs, state.waves, (wanted, wave) -> coalesce(
        wave, if(forall(wanted, place -> state.waves[place] IS NOT NULL), state.next, NULL)
    ))"""
    levels_sql = f"""aggregate(
        needs,
        {state_template.format("transform(needs, _ -> int(NULL))", 0)},
        (state, _) -> if(
            state.next = 0 OR array_contains(state.waves, state.next - 1),
            {state_template.format(updated_levels_sql, "state.next + 1")},
            state
        )
    ).waves"""
    return let_sql(
        "ids", "tool_calls.id", let_sql("needs", dependencies_sql, levels_sql)
    )


def _match_calls_to_results(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join the first call and first result per call id. Keys are unique, so a hash join is safe."""
    first_call = F.min(struct("turn", "message", "listed", "wave", "name")).alias(
        "call"
    )
    first_result = F.min(struct("turn", "message")).alias("result")
    first_calls_df = (
        calls_df.where("call_id IS NOT NULL").groupBy(*_CALL_JOIN_KEYS).agg(first_call)
    )
    first_results_df = (
        results_df.where("call_id IS NOT NULL")
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(first_result)
    )
    return first_calls_df.join(
        first_results_df.hint("shuffle_hash"), _CALL_JOIN_KEYS, "full"
    )


def _message_events(messages_df: DataFrame) -> DataFrame:
    keyed_df = messages_df.selectExpr("*", "-1 AS wave", "0 AS phase", "0 AS listed")
    return _build_events(
        keyed_df,
        "message",
        {"content": "text", "role": "role"},
        "array()::array<string>",
    )


def _call_events(
    calls_df: DataFrame, links_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    dependencies_df = calls_df.selectExpr(
        "conv_id", *_EVENT_ORDER, "explode(depends_on) AS call_id"
    )
    missing_df = dependencies_df.join(links_df, _CALL_JOIN_KEYS, "left").where(
        "call IS NULL OR (call.turn, call.message) > (turn, message)"
    )
    unmet_df = missing_df.selectExpr(
        "conv_id", *_EVENT_ORDER, "true AS is_unmet"
    ).distinct()
    linked_df = calls_df.join(links_df, _CALL_JOIN_KEYS, "left").join(
        unmet_df, ["conv_id", *_EVENT_ORDER], "left"
    )
    parsed_df = with_pushdown_barrier(
        linked_df, parsed="try_parse_json(coalesce(arguments, '{}'))"
    )
    tool_names_sql = f"array({', '.join(map(text_sql, tool_schemas))})::array<string>"
    is_first_call = "(call.turn, call.message, call.listed) = (turn, message, listed)"
    problems_sql = _problems_sql(
        missing_id="call_id IS NULL",
        repeated_id=f"call IS NOT NULL AND NOT {is_first_call}",
        unanswered="result IS NULL",
        unmet_dependency="is_unmet",
        circular_dependency=f"wave = {_UNSCHEDULED_WAVE}",
        unknown_tool=f"name IS NULL OR NOT array_contains({tool_names_sql}, name)",
        invalid_json="parsed IS NULL",
    )
    when_clauses = (
        f"WHEN name = {text_sql(name)} THEN {violations_sql('parsed', schema)}"
        for name, schema in tool_schemas.items()
    )
    validation_sql = f"CASE WHEN parsed IS NULL THEN array() {' '.join(when_clauses)} ELSE array() END"
    fields = {
        "arguments": "coalesce(parsed, arguments::variant)",
        "depends_on": "sort_array(array_distinct(coalesce(depends_on, array())))",
        "id": "call_id",
        "name": "name",
    }
    return _build_events(
        parsed_df, "tool_call", fields, f"concat({problems_sql}, {validation_sql})"
    )


def _result_events(results_df: DataFrame, links_df: DataFrame) -> DataFrame:
    is_first_result = "(result.turn, result.message) = (turn, message)"
    fallback_sort_keys = {
        "turn": "turn",
        "message": "message",
        "wave": "-1",
        "listed": "0",
    }
    problems_sql = _problems_sql(
        no_such_call="call IS NULL",
        repeated_result=f"call IS NOT NULL AND NOT {is_first_result}",
    )
    linked_df = results_df.join(links_df, _CALL_JOIN_KEYS, "left").withColumn(
        "problems", expr(problems_sql)
    )
    sort_keys = {
        name: expr(f"if(size(problems) = 0, call.{name}, {fallback})")
        for name, fallback in fallback_sort_keys.items()
    }
    keyed_df = linked_df.withColumns(sort_keys | {"phase": lit(1)})
    fields = {"content": "text", "id": "call_id", "name": "call.name"}
    return _build_events(keyed_df, "tool_result", fields, "problems")


def _build_events(
    df: DataFrame, kind: str, fields: Mapping[str, str], problems_sql: str
) -> DataFrame:
    fields = {**fields, "type": f"'{kind}'"}
    struct_args = ", ".join(f"'{name}', {fields[name]}" for name in sorted(fields))
    json_sql = f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')) AS json"
    return df.selectExpr(
        "conv_id",
        *_EVENT_ORDER,
        f"'{kind}' AS kind",
        json_sql,
        f"{problems_sql} AS problems",
    )


def _problems_sql(**conditions: str) -> str:
    checks = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(checks)}))"
