"""Insert rows from files into a source table, enforcing its database constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from changescore.schemas import SourceTable
from changescore.sinks.tables import BatchTable
from changescore.workspace import materialize

_INSERT_STATUS = """
    CASE
        WHEN is_taken THEN 'exists'
        WHEN struct(file_name, line_no) = first_line THEN 'inserted'
        ELSE 'repeat'
    END
"""


def insert_rows(
    target: BatchTable, rejects: BatchTable, input_rows: DataFrame, table: SourceTable
) -> DataFrame:
    """Append valid rows to `target` and invalid rows to `rejects`, and return all rows.

    Input rows have file_name, line_no and the table's columns. `verdict` is the first status that
    applies: `no_key`, `too_long` (`long_column` names the first offending column), `exists`,
    `repeat` (duplicate key of an earlier line) or `inserted`. A rerun reports previously inserted
    keys as `exists`.
    """
    validated = materialize(
        _validate_inserts(input_rows, target.read(), table), "verdicts"
    )
    rejects.append(validated.where("verdict != 'inserted'"))
    target.append(validated.where("verdict = 'inserted'").select(table.columns))
    return validated


def _validate_inserts(
    input_rows: DataFrame, existing: DataFrame, table: SourceTable
) -> DataFrame:
    key = table.key.name
    length_checks = " ".join(
        f"WHEN length(`{field.name}`) > {field.max_length} THEN '{field.name}'"
        for field in table.fields
        if field.max_length
    )
    checked = input_rows.selectExpr(
        "*",
        f"CASE WHEN `{key}` IS NULL THEN string(NULL) {length_checks} END AS long_column",
    )
    checked = materialize(checked, "lines")
    is_valid = expr(f"`{key}` IS NOT NULL AND long_column IS NULL")
    invalid_rows = checked.where(~is_valid).withColumn(
        "verdict", expr("if(long_column IS NULL, 'no_key', 'too_long')")
    )
    valid_rows = checked.where(is_valid)
    key_lookup = (
        valid_rows.groupBy(key)
        .agg(F.min(struct("file_name", "line_no")).alias("first_line"))
        .join(existing.select(key, lit(True).alias("is_taken")), key, "left")
    )
    # Materialize the lookup into a plain join input so that Spark can split skewed keys.
    classified = valid_rows.join(materialize(key_lookup, "claims"), key).withColumn(
        "verdict", expr(_INSERT_STATUS)
    )
    return invalid_rows.unionByName(classified.drop("first_line", "is_taken"))
