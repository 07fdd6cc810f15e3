"""Target encoding: each categorical level is replaced with its churn rate in the training data.

A tree can split a numeric feature of any cardinality with a fixed number of bins, and in binary
classification the optimal categorical split follows this same ordering. Every level can therefore
keep its own value.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from changescore.functions.json_text import nested_literal
from changescore.model.attributes import CATEGORIES, CHARGES, LABEL, levels
from changescore.operators.picking import top_n_per_key
from changescore.workspace import materialize

FEATURES = CATEGORIES + CHARGES
TABLE_SCHEMA = "column_name string, level_text string, row_count bigint, churned bigint"
MAX_INLINE_LEVELS = 500

# Smoothing weight of the prior, in rows. Shrinks rare levels towards the overall churn rate.
_PRIOR_ROWS = 10


@dataclass(frozen=True)
class LevelShares:
    """Target encoder backed by a stored `table` of level and label counts in `TABLE_SCHEMA`.

    Null and unseen levels get the `overall` churn rate, so every customer can be encoded.
    Low-cardinality columns are `inlined` in the query plan and the rest are joined; both paths
    produce the same values.
    """

    table: DataFrame
    row_count: int
    overall: float
    inlined: Mapping[str, Mapping[str, float]]

    @classmethod
    def learn(cls, df: DataFrame) -> "LevelShares":
        """Fit the encoder on labelled rows, counting the levels of all columns in one pass."""
        return cls.of(materialize(_count_levels(df), "level-shares"))

    @classmethod
    def learn_without_each(
        cls, df: DataFrame, fold_col: str, num_folds: int
    ) -> list["LevelShares"]:
        """Fit an out-of-fold encoder for each fold in `fold_col`, in one pass over the data."""
        counts = materialize(_count_levels(df, fold_col), "level-shares")
        aggs = [F.sum(name).alias(name) for name in ("row_count", "churned")]
        splits = (
            counts.where(col(fold_col) != held_out) for held_out in range(num_folds)
        )
        return [
            cls.of(split.groupBy("column_name", "level_text").agg(*aggs))
            for split in splits
        ]

    @classmethod
    def of(
        cls, table: DataFrame, inline_levels: int = MAX_INLINE_LEVELS
    ) -> "LevelShares":
        """Build an encoder from a stored table of level counts."""
        top_df = top_n_per_key(
            table, ["column_name"], ["level_text"], inline_levels + 2, "place"
        )
        by_column = {name: [] for name in [*CATEGORIES, LABEL]}
        for level in top_df.collect():
            by_column[level.column_name].append(level)
        labels = by_column.pop(LABEL)
        row_count = sum(label.row_count for label in labels)
        if not row_count:
            raise ValueError("no row is labelled Yes or No")
        overall_rate = sum(label.churned for label in labels) / row_count
        inlined = {
            name: {
                row.level_text: _smoothed_churn_rate(
                    row.churned, row.row_count, overall_rate
                )
                for row in rows
            }
            for name, rows in by_column.items()
            if len(rows) <= inline_levels
        }
        return cls(table, row_count, overall_rate, inlined)

    def with_vectors(self, customers: DataFrame) -> DataFrame:
        """Add `features`, an MLlib vector in `FEATURES` order. Supports streaming DataFrames."""
        rate_maps = nested_literal(
            list(self.inlined.values()), "array<map<string, double>>"
        )
        df = customers.withColumn("_shares", rate_maps)
        rate_exprs = {
            name: f"_shares[{i}][string({name})]" for i, name in enumerate(self.inlined)
        }
        for name in (name for name in CATEGORIES if name not in self.inlined):
            rate_exprs[name] = f"_share_{name}"
            lookup_df = self.table.where(col("column_name") == name).select(
                col("level_text").alias("_level"),
                _smoothed_churn_rate(
                    col("churned"), col("row_count"), self.overall
                ).alias(rate_exprs[name]),
            )
            df = df.join(lookup_df, expr(f"string({name}) = _level"), "left").drop(
                "_level"
            )
        feature_exprs = [
            *(
                f"coalesce({rate_exprs[name]}, {self.overall!r}D)"
                for name in CATEGORIES
            ),
            *(f"double(coalesce({name}, 0))" for name in CHARGES),
        ]
        vector = array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
        temp_cols = ["_shares", *(f"_share_{name}" for name in CATEGORIES)]
        return df.withColumn("features", vector).drop(*temp_cols)


def _count_levels(df: DataFrame, *group_cols: str) -> DataFrame:
    levels_df = levels(df, [*CATEGORIES, LABEL], LABEL, *group_cols).where(
        "level_text IS NOT NULL"
    )
    return levels_df.groupBy(*group_cols, "column_name", "level_text").agg(
        count("*").alias("row_count"), expr(f"count_if({LABEL} = 'Yes') AS churned")
    )


def _smoothed_churn_rate(churned, row_count, overall_rate: float):
    return (churned + _PRIOR_ROWS * overall_rate) / (row_count + _PRIOR_ROWS)
