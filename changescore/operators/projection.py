"""Projections that evaluate expensive expressions only once per row."""

import secrets

from pyspark.sql import DataFrame

from changescore.functions.json_text import parse_sql

_SENTINEL_FIELD = "_end_of_parsed_text"
# Random, so that input data cannot spoof the end-of-input sentinel.
_SENTINEL_VALUE = secrets.token_hex(16)


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, blocking predicate pushdown through them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a document once per condition. It cannot push such a filter below a generator.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in expressions]
    projected_df = df.selectExpr(
        *passthrough_cols, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )
    return projected_df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(expressions)})))"
    )


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields_ddl: str
) -> DataFrame:
    """Parse the given fields of the JSON object in `json_col` into the struct `output_col`.

    The struct is null unless the input is exactly one valid object. This is stricter than
    `from_json`, which ignores trailing content and recovers from some syntax errors. A field of
    the wrong type becomes null without affecting the others; only such inputs are parsed again.
    """
    strict_parse_sql = f"""
        CASE
            WHEN {_is_fully_parsed("_enclosed")} THEN get(_enclosed.items, 0)
            WHEN {_is_fully_parsed(_parse_with_sentinel(json_col))} THEN {parse_sql(json_col, _schema_with_sentinel(fields_ddl))}
        END
    """
    wrapped_df = df.selectExpr(
        "*", f"{_parse_with_sentinel(json_col, fields_ddl)} AS _enclosed"
    )
    return with_pushdown_barrier(wrapped_df, **{output_col: strict_parse_sql}).drop(
        "_enclosed"
    )


def _parse_with_sentinel(json_col: str, *fields_ddl: str) -> str:
    """Build SQL that parses the JSON as the first element of an array, followed by the sentinel."""
    wrapped_sql = f"""concat('{{"items":[', {json_col}, ',{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]}}')"""
    return parse_sql(
        wrapped_sql,
        f"items array<struct<{_schema_with_sentinel(*fields_ddl)}>>, _damaged string",
    )


def _schema_with_sentinel(*fields_ddl: str) -> str:
    return ", ".join([*fields_ddl, f"{_SENTINEL_FIELD} string"])


def _is_fully_parsed(parsed_sql: str) -> str:
    return f"{parsed_sql}._damaged IS NULL AND get({parsed_sql}.items, 1).{_SENTINEL_FIELD} = '{_SENTINEL_VALUE}'"
