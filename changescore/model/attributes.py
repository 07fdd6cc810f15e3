"""Customer feature columns and the churn label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from changescore.schemas import CUSTOMERS

LABEL = "churn"

# Feature vector order: index-encoded columns, then one-hot columns, then numeric columns.
INDEX_ENCODED = (
    "internetservice",
    "onlinebackup",
    "multiplelines",
    "streamingtv",
    "partner",
    "dependents",
    "streamingmovies",
    "deviceprotection",
    "tenure",
    "gender",
    "paperlessbilling",
    "onlinesecurity",
    "seniorcitizen",
    "techsupport",
    "phoneservice",
)
ONE_HOT = ("paymentmethod", "contract")
CHARGES = ("monthlycharges", "totalcharges")

CATEGORIES = INDEX_ENCODED + ONE_HOT
ATTRIBUTES = tuple(name for name in CUSTOMERS.columns if name in CATEGORIES + CHARGES)


def filter_labelled(customers: DataFrame) -> DataFrame:
    """Filter to rows whose label is exactly Yes or No."""
    return customers.where(f"{LABEL} IN ('Yes', 'No')")


def label_index() -> Column:
    """Encode No as 0 and Yes as 1 regardless of class frequency, and anything else as null."""
    return expr(f"CASE {LABEL} WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END")


def levels(customers: DataFrame, columns: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot to one row of column_name and nullable level_text per customer and column.

    Grouping these rows profiles all columns in a single pass.
    """
    pairs = ", ".join(
        f"struct('{name}' AS column_name, string({name}) AS level_text)"
        for name in columns
    )
    return customers.selectExpr(*keep_cols, f"inline(array({pairs}))")
