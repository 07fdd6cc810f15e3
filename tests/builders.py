"""Test data builders. All customers, messages and logs are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changescore.schemas import CUSTOMERS, TABLE_SCHEMAS, SourceTable

START = datetime(2024, 3, 1, tzinfo=UTC)

DEFAULT_CUSTOMER = dict.fromkeys(CUSTOMERS.columns, "No") | {
    "gender": "Female",
    "seniorcitizen": 0,
    "tenure": 12,
    "internetservice": "DSL",
    "contract": "One year",
    "paymentmethod": "Mailed check",
    "monthlycharges": 50,
    "totalcharges": 600,
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def seconds_since_start(timestamp: datetime) -> float:
    """Invert `timestamp_at` for a naive UTC timestamp, as returned by `collect_rows`."""
    return (timestamp.replace(tzinfo=UTC) - START).total_seconds()


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[dict | tuple]) -> Path:
    """Append a Parquet file to an input table in `data_dir` and return the table directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write then rename, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(rows, table), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return table_dir


def to_json(value: object) -> str:
    """Serialize a value as compact JSON."""
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_customer(key: str | None, **overrides) -> dict:
    """Build a customer row from the defaults and the given column overrides."""
    return DEFAULT_CUSTOMER | {"customerid": key} | overrides


def payload(
    op: str,
    lsn: int,
    before: dict | None = None,
    after: dict | None = None,
    commit_s: float = 0,
    table: SourceTable = CUSTOMERS,
    tx_id: int | None = None,
) -> dict:
    """Build the payload of a CDC event captured 73 ms after its commit."""
    commit_ms = round(timestamp_at(commit_s).timestamp() * 1000)
    source = {"ts_ms": commit_ms, "schema": table.namespace, "table": table.name}
    source |= {"txId": tx_id, "lsn": lsn}
    return {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": commit_ms + 73,
    }


def make_record(
    offset: int,
    value: dict | str | None,
    partition: int = 0,
    arrival_s: float = 0,
    key: str | None = None,
    topic: str = CUSTOMERS.topic,
) -> dict:
    """Build a broker record from a dict (compact JSON), a string (as is) or None (tombstone)."""
    text = to_json(value) if isinstance(value, dict) else value
    return {
        "record_key": None if key is None else key.encode(),
        "record_value": None if text is None else text.encode(),
        "topic": topic,
        "partition_no": partition,
        "record_offset": offset,
        "record_ts": timestamp_at(arrival_s),
        "ts_type": 0,
    }


def sample(
    metric: str, seconds: float, reading: float | None, **labels: str | None
) -> dict:
    """Build a metric_samples row."""
    return {
        "target_id": 1,
        "metric": metric,
        "label_map": labels,
        "reading": reading,
        "sample_ts": timestamp_at(seconds),
    }


def make_threshold_rule(metric: str, threshold: float) -> dict:
    """Build an alert_rules row that fires as soon as any series of `metric` exceeds `threshold`."""
    defaults = dict.fromkeys(
        ["other_metric", "by_label", "severity", "summary", "description"], ""
    )
    defaults |= {"matchers": [], "other_matchers": [], "window_s": 0, "for_s": 0}
    rule_fields = {"alert": "High", "shape": "threshold", "metric": metric}
    return defaults | rule_fields | {"comparison": ">", "threshold": threshold}


def make_log_line(log: object, seconds: float = 0, stream: object = "stdout") -> str:
    """Build a log line in the container runtime's JSON format."""
    return to_json(
        {
            "log": log,
            "stream": stream,
            "time": f"{timestamp_at(seconds):%Y-%m-%dT%H:%M:%S.%fZ}",
        }
    )


def _to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
