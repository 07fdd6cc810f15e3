"""Generate CDC messages from table dumps and route them to downstream topics."""

import time
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, struct, when
from pyspark.sql.types import StructField, StructType

from changescore import __version__
from changescore.changes.embedded_schema import describe, wire_row, wrap
from changescore.changes.envelope import (
    RECORD_ID,
    parse_change_events,
    deduplicate_records,
    with_payload,
)
from changescore.functions.json_text import nested_literal, row_json
from changescore.schemas import CAPTURED_TABLES, SourceTable
from changescore.session import run_concurrently
from changescore.sinks.topics import FolderTopic, Messages
from changescore.sources.tables import fingerprint_inputs

INCLUDED_TABLES = tuple(table.qualified_name for table in CAPTURED_TABLES)

# Schemas of the payload's source and transaction blocks.
_SOURCE = (
    "struct<version string, connector string, name string, ts_ms bigint, snapshot string, "
    "db string, sequence string, schema string, `table` string, txId bigint, lsn bigint, "
    "xmin bigint>"
)
_TRANSACTION = "struct<id string, total_order bigint, data_collection_order bigint>"


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def build_snapshot_messages(
    dump: DataFrame, table: SourceTable, captured_ms: int | None = None
) -> Messages:
    """Build one snapshot read message (`op` r) for each row in a dump."""
    image = wire_row(dump.schema)
    read_events = dump.select(
        table.key.name,
        lit("r").alias("op"),
        when(lit(False), image).alias("before"),
        image.alias("after"),
    )
    return _build_messages(
        read_events, dump.schema, table, captured_ms, is_snapshot=True
    )


def build_change_messages(
    old_dump: DataFrame,
    new_dump: DataFrame,
    table: SourceTable,
    captured_ms: int | None = None,
) -> Messages:
    """Diff two dumps and build the resulting insert, update and delete messages.

    Updates and deletes include the full before image, and each delete is followed by a tombstone.
    """
    key = table.key.name
    image = wire_row(new_dump.schema)
    changes = (
        old_dump.select(key, image.alias("before"))
        .join(new_dump.select(key, image.alias("after")), key, "full")
        .where("NOT before <=> after")
        .withColumn("op", expr("if(before IS NULL, 'c', if(after IS NULL, 'd', 'u'))"))
    )
    return _build_messages(
        changes, new_dump.schema, table, captured_ms, is_snapshot=False
    )


def resolve_included_tables(
    include: Collection[str], server: str = SourceTable.server
) -> list[SourceTable]:
    """Resolve an include list of `schema.table` names to known tables on the given server."""
    tables_by_name = {table.name: table for table in CAPTURED_TABLES}
    name_parts = (
        qualified_name.rpartition(".") for qualified_name in dict.fromkeys(include)
    )
    tables = [
        replace(tables_by_name[name], namespace=namespace, server=server)
        for namespace, _, name in name_parts
        if namespace and name in tables_by_name
    ]
    if not tables:
        raise ValueError(f"none of {include} is a known table")
    return tables


def publish_snapshots(
    spark: SparkSession, dumps: Mapping[SourceTable, DataFrame], topics_dir: str
) -> DataFrame:
    """Publish each table's dump to its topic, unless the same files were already published.

    Returns the topic records for these dumps.
    """
    captured_ms = now_ms()

    def publish(table: SourceTable) -> DataFrame:
        topic = FolderTopic(spark, topics_dir, table.topic)
        tag = f"snapshot.{fingerprint_inputs(dumps[table])}"
        topic.publish(build_snapshot_messages(dumps[table], table, captured_ms), tag)
        return topic.read(tag)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(publish, table) for table in dumps)),
    )


def route_changes(
    records: DataFrame, server: str, include: Collection[str] = INCLUDED_TABLES
) -> DataFrame:
    """Return unwrapped change payloads for included tables, with target topics on `server`.

    Routing uses the table named in the payload, regardless of the source topic.
    """
    # Strip the schema first so that only the much smaller payload is parsed twice.
    stripped = with_payload(records).selectExpr(
        "* EXCEPT (record_value, payload)",
        """binary('{"payload":' || payload || '}') AS record_value""",
        "payload AS bare_value",
    )
    included = parse_change_events(stripped).where(
        col("source_table").isin(list(include))
    )
    routed = included.select(
        *reversed(RECORD_ID),
        concat(lit(f"{server}."), "source_table").alias("target_topic"),
        "row_key",
        "bare_value",
        "record_key",
    )
    return deduplicate_records(routed)


def _build_messages(
    changes: DataFrame,
    row_schema: StructType,
    table: SourceTable,
    captured_ms: int | None,
    is_snapshot: bool,
) -> Messages:
    captured_ms = now_ms() if captured_ms is None else captured_ms
    payload = struct(
        "before",
        "after",
        _source(table, captured_ms, is_snapshot).alias("source"),
        "op",
        lit(captured_ms).cast("bigint").alias("ts_ms"),
        lit(None).cast(_TRANSACTION).alias("transaction"),
    )
    metadata_fields = changes.select(payload).schema[0].dataType.fields[2:]
    image_fields = [StructField(name, row_schema) for name in ("before", "after")]
    schema = describe(
        StructType(image_fields + metadata_fields),
        f"{table.topic}.Envelope",
        required={table.key.name, "source", "op"},
    )
    is_tombstone = expr("explode(if(op = 'd', array(false, true), array(false)))")
    return Messages(
        changes.withColumn("is_tombstone", is_tombstone),
        identity=[table.key.name, "is_tombstone"],
        key=row_json(struct(table.key.name)),
        value=when(~col("is_tombstone"), wrap(schema, row_json(payload))),
    )


def _source(table: SourceTable, captured_ms: int, is_snapshot: bool) -> Column:
    """Build the source block. Dumps have no LSN, so the capture time is used to order them."""
    source = {
        "version": __version__,
        "connector": "changescore",
        "name": table.server,
        "ts_ms": captured_ms,
        "snapshot": str(is_snapshot).lower(),
        "db": table.server,
        "schema": table.namespace,
        "table": table.name,
        "lsn": captured_ms,
    }
    return nested_literal(source, _SOURCE)
