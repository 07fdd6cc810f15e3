"""Store web pages as WARC records in ZIP packages and read them in place by byte range.

A package follows the WACZ layout: WARC files under `archive/`, stored without ZIP compression to
allow random access, CDXJ indexes under `indexes/`, and a `datapackage.json`. Reading takes two
steps. First, one task per package parses its directory and indexes into a DataFrame of byte ranges,
which callers can filter. The ranges are then fetched with a task count based on their total size.
Packages are never extracted.
"""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, count, pairwise
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from changescore.llm import files, warc_records
from changescore.llm.corpus import (
    deduplicate_by_id,
    estimate_partition_count,
    configure_session,
    materialize,
    with_group_aggregates,
)
from changescore.llm.warc_records import Record
from changescore.llm.zip_directory import (
    STORED,
    ZipMember,
    list_members,
    iter_member_chunks,
)

RANGE_SCHEMA = "package string, member string, offset bigint, size bigint, url string"
RECORD_SCHEMA = """
    record_type string, record_id string, refers_to_record string, page_id bigint, url string,
    date string, payload_digest string, payload binary
"""
_RANGE_TYPE = pa.struct(
    {
        "package": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_TYPE = pa.struct(
    dict.fromkeys(Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_URL_PARTS = re.compile(r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)([^#]*)")
_MAX_PACKAGE_RECORDS = 200_000
_TASK_BYTES = 64 << 20
_RANGE_BATCH_ROWS = 10_000


def write_packages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    date: datetime | None = None,
    package_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Archive pages (page_id, url, html) in a new folder and return record counts per `package`.

    The payload is the UTF-8 encoded html. Identical payloads of at least `revisit_bytes` are
    deduplicated: the page with the smallest page_id becomes a response and the rest become
    revisits. Shorter payloads are always responses. Records are timestamped with `date`, which
    defaults to now. The result is also saved in `manifest/` and excludes packages written by failed
    task attempts.

    A null html becomes an empty payload, and a null url is read back as null. Spaces and control
    characters in a url are percent-encoded. Rows with a null page_id are dropped, and only the
    greatest row per page_id is written. Other columns are ignored. Empty input writes no packages.
    """
    spark = configure_session(pages.sparkSession)
    uri = files.resolve_uri(spark, folder)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = deduplicate_by_id(pages, "page_id")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(timestamp, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for package_index, first in zip(count(), records):
            name = files.task_file_name(package_index, ".wacz")
            with files.create_file(f"{uri}/packages/{name}") as file:
                record_count = _write_package(
                    file, chain([first], records), package_bytes, level
                )
            yield pa.record_batch({"name": [name], "records": [record_count]})

    annotated = pages.join(_find_revisits(pages, revisit_bytes), "page_id", "left")
    annotated.mapInArrow(write_partition, "name string, records bigint").write.parquet(
        f"{folder}/manifest"
    )
    return list_written_packages(spark, folder)


def list_written_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return package URIs and record counts from the manifest written by `write_packages`."""
    prefix = lit(f"{files.resolve_uri(spark, folder)}/packages/")
    manifest = spark.read.schema("name string, records bigint").parquet(
        f"{folder}/manifest"
    )
    return manifest.select(concat(prefix, "name").alias("package"), "records")


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the package URIs matching a glob, for reading archives created by other tools."""
    return spark.read.load(pattern, "binaryFile").selectExpr(
        "_metadata.file_path AS package"
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the record byte ranges (package, member, offset, size, url) for each `package` URI.

    Unindexed WARC members are scanned for record boundaries, and their ranges have a null url.
    Corrupt packages raise an error, as do ZIP-compressed WARC members, which are not seekable.
    """
    spark = configure_session(packages.sparkSession)

    def locate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["package"].tolist())
        for ranges in batched(
            chain.from_iterable(map(_iter_record_ranges, uris)), _RANGE_BATCH_ROWS
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(ranges, _RANGE_TYPE))

    uris = packages.select("package").dropna()
    partitioned = uris.repartition(
        spark.sparkContext.defaultParallelism, "package"
    ).distinct()
    return materialize(
        partitioned.mapInArrow(locate_ranges, RANGE_SCHEMA), "record-ranges"
    )


def read_records(ranges: DataFrame) -> DataFrame:
    """Fetch and parse the records at the given byte ranges; see `RECORD_SCHEMA`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in files.split_batch_by_size(
                batch, batch["size"].to_numpy() * 4
            ):
                raw_records = files.read_ranges(zip(*sub_batch.to_pydict().values()))
                records = pa.array(
                    map(warc_records.parse_record, raw_records), _RECORD_TYPE
                )
                yield pa.RecordBatch.from_struct_array(records)

    ranges = ranges.select("package", "offset", "size")
    num_partitions = estimate_partition_count(
        ranges.sparkSession, ranges.agg(F.sum("size")).first()[0] or 0, _TASK_BYTES
    )
    partitioned = ranges.repartition(
        num_partitions, "package", expr(f"offset div {_TASK_BYTES // 16}")
    )
    return partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's `payload*` columns from its response and add that page_id as `refers_to`.

    These columns are null if the response is missing from `records`. The input is scanned three
    times, so drop unneeded columns and materialize it first.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    revisits = (
        records.where(is_revisit)
        .drop(*payload_columns)
        .join(originals, "refers_to_record", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Map each duplicate page to its original, shuffling content hashes rather than payloads."""
    eligible = pages.where(F.length("payload") >= revisit_bytes)
    hashes = materialize(
        eligible.selectExpr("page_id", "unhex(sha2(payload, 256)) AS content"), "hashes"
    )
    with_original_id = with_group_aggregates(
        hashes, ["content"], original_id=F.min("page_id")
    )
    return with_original_id.where("page_id > original_id").drop("content")


def _build_record(
    date: str, page_id: int, url: str | None, payload: bytes, original_id: int | None
) -> Record:
    digest = warc_records.payload_digest(payload)

    def make_record_id(page: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page} {digest}')}>"

    refers_to = None if original_id is None else make_record_id(original_id)
    record_type = "revisit" if refers_to else "response"
    return Record(
        record_type,
        make_record_id(page_id),
        refers_to,
        page_id,
        url,
        date,
        digest,
        payload,
    )


def _write_package(
    file: pa.NativeFile, records: Iterable[Record], package_bytes: int, level: int
) -> int:
    """Write records until the size or record limit is reached and return the number written."""
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(file, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as member:
            for record in records:
                data = gzip.compress(warc_records.format_record(record), level, mtime=0)
                index_lines.append(_format_index_line(record, offset, len(data)))
                checksum.update(data)
                offset += member.write(data)
                if offset >= package_bytes or len(index_lines) == _MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, level)
        resources = [
            _resource_descriptor(_ARCHIVE, offset, checksum.hexdigest()),
            _resource_descriptor(_INDEX, len(index), hashlib.sha256(index).hexdigest()),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor, indent=2))
    return len(index_lines)


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    return {
        "name": basename(path),
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _format_index_line(record: Record, offset: int, length: int) -> str:
    url = warc_records.target_uri(record.url)
    host, path = _URL_PARTS.match(url.lower()).groups()
    surt_key = f"{','.join(reversed(host.split('.')))}){path or '/'}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if record.refers_to_record else "text/html",
        "status": 200,
        "digest": f"sha1:{record.payload_digest}",
        "offset": offset,
        "length": length,
        "filename": basename(_ARCHIVE),
    }
    return f"{surt_key} {re.sub('[^0-9]', '', record.date)} {json.dumps(entry)}\n"


def _iter_record_ranges(uri: str) -> Iterator[tuple]:
    with files.open_file(uri) as file:
        members = list(list_members(file))
        warcs = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        if compressed := [member.name for member in warcs if member.method != STORED]:
            raise ValueError(
                f"{uri} has compressed {compressed[0]}, which cannot be read by range"
            )
        warcs_by_name = {
            name: warc for warc in warcs for name in (basename(warc.name), warc.name)
        }
        unindexed = dict.fromkeys(warcs)
        for index in members:
            for entry in _iter_index_entries(file, index):
                member = warcs_by_name.get(entry["filename"])
                offset, size = int(entry["offset"]), int(entry["length"])
                if member is None or not 0 <= offset < offset + size <= member.size:
                    raise ValueError(
                        f"{index.name} in {uri} points outside the archive: {entry}"
                    )
                unindexed.pop(member, None)
                yield uri, member.name, member.offset + offset, size, entry.get("url")
        for member in unindexed:
            chunks = iter_member_chunks(file, member)
            end_offsets = warc_records.iter_record_end_offsets(
                chunks, member.name.endswith(".gz")
            )
            for start, end in pairwise(chain([0], end_offsets)):
                yield uri, member.name, member.offset + start, end - start, None


def _iter_index_entries(file: pa.NativeFile, member: ZipMember) -> Iterator[dict]:
    """Yield the parsed JSON of each CDXJ line, or nothing if the member is not an index."""
    if not member.name.removesuffix(".gz").endswith((".cdxj", ".cdx")):
        return
    chunks = iter_member_chunks(file, member)
    if member.name.endswith(".gz"):
        chunks = (content for content, _ in warc_records.inflate_gzip_members(chunks))
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if b" {" in line and not line.startswith(b"!"):
                yield json.loads(line[line.index(b" {") :])
