"""Encode customer attributes as feature vectors using frequency-ranked codes and one-hot encoding.

A categorical column's k known levels get codes 0 to k - 1. Null and unseen levels share code k, so
every customer can be encoded.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from changescore.functions.json_text import nested_literal
from changescore.model.attributes import (
    CATEGORIES,
    CHARGES,
    INDEX_ENCODED,
    ONE_HOT,
    levels,
)
from changescore.operators.ordered import range_partitioned_scan, sum_before
from changescore.workspace import materialize

MAX_INLINE_LEVELS = 1000


def count_levels(
    customers: DataFrame, columns: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count rows per non-null level of each column, optionally also grouped by `group_cols`."""
    df = levels(customers, columns, *group_cols).where("level_text IS NOT NULL")
    return df.groupBy(*group_cols, "column_name", "level_text").agg(
        count("*").alias("row_count")
    )


def assign_codes(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Assign zero-based codes to each column's levels by descending count, breaking ties by text.

    A column containing free text can have as many levels as rows, so codes are assigned with a
    range-partitioned scan.
    """
    ranked_df = materialize(
        counts.withColumn("rarity", -col("row_count")), "level-counts"
    )
    key_cols = [*group_cols, "column_name"]
    order_cols = ["rarity", "level_text"]
    codes = range_partitioned_scan(
        ranked_df, key_cols, order_cols, code=sum_before(lit(1))
    )
    return codes.selectExpr(*counts.columns, "int(code) AS code")


def build_category_codes(
    customers: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Build the code table: column_name, level_text, row_count and code."""
    return assign_codes(count_levels(customers, columns))


@dataclass(frozen=True)
class Encoding:
    """Each column's most frequent levels in code order, small enough to inline in a query plan."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def from_codes(cls, codes: Iterable[Row], max_levels: int) -> "Encoding":
        """Build an encoding from code table rows, keeping each column's top `max_levels` levels."""
        known_levels = {name: [] for name in CATEGORIES}
        for row in sorted(codes, key=lambda row: row.code):
            if row.column_name in known_levels and row.code < max_levels:
                known_levels[row.column_name].append(row.level_text)
        return cls(known_levels)

    def with_codes(self, customers: DataFrame) -> DataFrame:
        """Add `_code_<name>` for each categorical column."""
        vocab = nested_literal(
            [self.levels[name] for name in CATEGORIES], "array<array<string>>"
        )
        # array_position returns 0 for an unseen level, which the pmod expression maps to code k.
        code_exprs = (
            f"pmod(coalesce(array_position(_levels[{i}], string({name})), 0) - 1, "
            f"{len(self.levels[name]) + 1}) AS _code_{name}"
            for i, name in enumerate(CATEGORIES)
        )
        return customers.withColumn("_levels", vocab).selectExpr(
            "* EXCEPT (_levels)", *code_exprs
        )


def encode_with_table(
    customers: DataFrame, codes: DataFrame, inline_levels: int = MAX_INLINE_LEVELS
) -> DataFrame:
    """Add `features` using a stored code table of any size.

    Columns with up to `inline_levels` levels use a literal lookup; the others use a join.
    """
    counts = (
        codes.where(col("column_name").isin(*CATEGORIES)).groupBy("column_name").count()
    )
    cardinalities = dict.fromkeys(CATEGORIES, 0) | dict(counts.collect())
    inline_codes = codes.where(col("code") < inline_levels).collect()
    encoded_df = Encoding.from_codes(inline_codes, inline_levels).with_codes(customers)
    for name in (name for name, size in cardinalities.items() if size > inline_levels):
        lookup_df = codes.where(col("column_name") == name).selectExpr(
            "level_text AS _level", "code AS _code"
        )
        encoded_df = (
            encoded_df.join(lookup_df, F.expr(f"string({name}) = _level"), "left")
            .withColumn(f"_code_{name}", coalesce("_code", lit(cardinalities[name])))
            .drop("_level", "_code")
        )
    return _assemble_features(encoded_df, cardinalities)


def _assemble_features(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    features = concat(
        _double_array(f"_code_{name}" for name in INDEX_ENCODED),
        *(_one_hot(f"int(_code_{name})", cardinalities[name]) for name in ONE_HOT),
        _double_array(f"coalesce({name}, 0)" for name in CHARGES),
    )
    return df.withColumn("features", features).drop(
        *(f"_code_{name}" for name in CATEGORIES)
    )


def _double_array(exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")


def _one_hot(code: str, max_code: int) -> Column:
    return F.expr(f"array_insert(array_repeat(0D, {max_code}), {code} + 1, 1D)")
