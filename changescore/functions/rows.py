"""Helpers for casting and comparing source table rows.

These helpers expand to one expression per table column, so they build SQL strings. This takes one
JVM call instead of several hundred.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def text_sql(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    # Spark applies variable substitution to `${name}`, even inside quotes.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", r"$\u007B")
    return f"'{escaped}'"


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression `expr`, returning null for invalid values.

    Integers are digits with an optional minus sign and fraction, truncated toward zero: `50.5` is
    50, while `n/a`, ` 7` and out-of-range values are null. Dates are days since 1970-01-01.
    """
    if data_type == "string":
        return expr
    if data_type == "date":
        return f"date_from_unix_date({try_cast_sql(expr, 'int')})"
    if data_type == "boolean":
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type in ("int", "bigint"):
        expr = rf"nullif(regexp_extract({expr}, r'\A(-?[0-9]+)(\.[0-9]+)?\z', 1), '')"
    return f"try_cast({expr} AS {data_type})"


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    names = (
        f"if({left}.`{name}` <=> {right}.`{name}`, NULL, '{name}')" for name in columns
    )
    return F.expr(f"concat_ws(',', {', '.join(names)})")


def count_differences(left: str, right: str, columns: Sequence[str]) -> Column:
    """Count how many of the given fields differ between two structs (null-safe)."""
    return F.expr(
        " + ".join(f"int(NOT {left}.`{name}` <=> {right}.`{name}`)" for name in columns)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
