"""Running SQL in DuckDB and comparing its rows with a DataFrame's."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean

import duckdb
from pyspark.sql import DataFrame

from changescore.schemas import TABLE_SCHEMAS
from tests.builders import seconds_since_start


def query_rows(sql: str, data_dir: str | Path) -> list[dict]:
    """The rows of a query over those input tables that the folder has."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(frame: DataFrame) -> list[dict]:
    """A DataFrame's rows, with timestamps as a UTC clock shows them."""
    return [
        {
            name: _normalize_timestamp(value)
            for name, value in row.asDict(recursive=True).items()
        }
        for row in frame.collect()
    ]


def collect_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """The given columns, or all, as sorted tuples."""
    rows = collect_rows(frame.select(*columns) if columns else frame)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first_key)


def collect_tuples_in_seconds(frame: DataFrame, *columns: str) -> list[tuple]:
    """`tuples_of` with each timestamp as the seconds that `builders.at` takes."""
    return [
        tuple(
            seconds_since_start(value) if isinstance(value, datetime) else value
            for value in row
        )
        for row in collect_tuples(frame, *columns)
    ]


def get_physical_plan(frame: DataFrame) -> str:
    """A DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Equal columns and equal rows in any order, allowing for floating-point noise."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for got, wanted in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=False
    ):
        differing = {
            name: wanted[name] for name in got if not _is_close(got[name], wanted[name])
        }
        assert not differing, f"expected {differing} in {got}"
    assert len(actual) == len(expected)


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    """The rows with just these columns."""
    return [{name: row[name] for name in columns} for row in rows]


def compute_roc_auc(rows: list[dict], score: str, label: str = "churn") -> float:
    """The chance that a Yes row outscores a No row, by comparing all pairs; ties count half."""
    yes, no = (
        [row[score] for row in rows if row[label] == side] for side in ("Yes", "No")
    )
    return fmean((high > low) + (high == low) / 2 for high in yes for low in no)


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _nulls_first_key(values) -> list:
    return [(value is not None, value) for value in values]


def _order(row: dict) -> tuple:
    exact = (
        None if isinstance(value, float) else repr(value) for value in row.values()
    )
    return _nulls_first_key(exact), [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
