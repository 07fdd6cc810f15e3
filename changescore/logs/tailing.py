"""Tail log files across appends and rotations.

Spark's file streaming source reads each file only once, when it first appears. The tailer instead
tracks each file's size and copies appended lines to a *spool*, a staging table that any log job
can stream from. Tasks use Arrow file systems to read only the new bytes.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, regexp_replace, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from changescore.schemas import TABLE_SCHEMAS
from changescore.session import add_package_to_worker_path
from changescore.sinks.state import UpsertTable
from changescore.sinks.tables import BatchTable
from changescore.sources.tables import stream_folder
from changescore.workspace import glob_paths, materialize, own_work_folders

RANGE_BYTES = 32 << 20

_ROTATION_SUFFIX = r"\.[0-9][0-9_-]*\z"
_HEAD_BYTES = 256
_BACKWARD_SCAN_BYTES = 64 << 10
_BATCH_LINES = 10_000
# Last observed state of a file; `copied` is its size at the previous observation.
_FILE_TYPE = pa.struct(
    {
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "head": pa.binary(),
        "generation": pa.int32(),
        "copied": pa.int64(),
    }
)
_PATH_SCHEMA = pa.schema(
    {"uri": pa.string(), "generations": pa.int32(), "files": pa.list_(_FILE_TYPE)}
)
_LINE_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "generation": pa.int32(),
        "offset": pa.int64(),
        "raw_line": pa.string(),
    }
)


class LogTailer:
    """Incrementally copies complete lines from files matching a glob to the spool in `spool_dir`.

    Rotation is recognized by a dot followed by a number or date at the end of the file name. The
    remainder of a rotated file is still read, and the new file at the original path becomes that
    path's next *generation*. Truncating or replacing a file also starts a new generation.

    Only newline-terminated lines are copied. Delivery is at-least-once: after a crash, a line may
    be copied again with the same file_id and byte_offset, which the log jobs deduplicate on.
    """

    def __init__(
        self,
        spark: SparkSession,
        spool_dir: str,
        pattern: str,
        host_name: str,
        agent_id: str,
        range_bytes: int = RANGE_BYTES,
    ) -> None:
        self.spark = add_package_to_worker_path(spark)
        self.pattern = pattern
        self.host_name = host_name
        self.agent_id = agent_id
        self.range_bytes = range_bytes
        self._spool = BatchTable(spark, f"{spool_dir}/lines")
        self._paths = UpsertTable(spark, f"{spool_dir}/paths", ["uri"])

    def poll(self) -> None:
        """Scan the files once, append new lines to the spool and update the tracked file state."""
        with own_work_folders(self.spark):
            listing = self._listing()
            if listing is None:
                return
            changed_paths = self._changed(listing).mapInArrow(
                _identify_files, from_arrow_schema(_PATH_SCHEMA)
            )
            changed_paths = materialize(changed_paths, "log-files")
            pending_files = changed_paths.selectExpr("uri", "inline(files)").where(
                "size > copied"
            )
            added_bytes = pending_files.agg(F.sum(expr("size - copied"))).first()[0]
            if added_bytes:
                self._spool.append(self._added_lines(pending_files, added_bytes))
            if added_bytes or not changed_paths.isEmpty():
                self._paths.upsert(changed_paths)

    def stream(self) -> DataFrame:
        """Return the spool as a streaming DataFrame with the container_logs schema."""
        return stream_folder(
            self.spark,
            f"{self._spool.path}/batch_id=*",
            TABLE_SCHEMAS["container_logs"],
        )

    def files(self) -> DataFrame:
        """Return the file_id, file_path and generation of every file seen so far."""
        empty_df = self.spark.createDataFrame(_PATH_SCHEMA.empty_table())
        paths = self._paths.read() if self._paths.exists() else empty_df
        generations = paths.selectExpr(
            "uri", "explode(sequence(1, generations)) AS generation"
        )
        return self._identified(generations).select(
            "file_id", "file_path", "generation"
        )

    def _listing(self) -> DataFrame | None:
        """List each path's rotated files from oldest to newest, followed by the active file."""
        globs = (self.pattern, f"{self.pattern}.{{[0-9],[0-9]*[0-9]}}")
        globs = [glob for glob in globs if glob_paths(self.spark, glob)]
        if not globs:
            return None
        files = self.spark.read.load(globs, "binaryFile").selectExpr(
            "_metadata.file_path AS name",
            "length AS size",
            "unix_millis(modificationTime) AS modified",
        )
        files = files.withColumn("uri", regexp_replace("name", _ROTATION_SUFFIX, ""))
        sort_key = "struct(name = uri AS is_current, modified, length(name) AS digits, name, size)"
        return files.groupBy("uri").agg(
            expr(f"sort_array(collect_set({sort_key})) AS listed")
        )

    def _changed(self, listing: DataFrame) -> DataFrame:
        if not self._paths.exists():
            return listing
        return listing.join(self._paths.read(), "uri", "left").where(
            "NOT (listed.name <=> files.name AND listed.size <=> files.size "
            "AND listed.modified <=> files.modified)"
        )

    def _added_lines(self, pending_files: DataFrame, added_bytes: int) -> DataFrame:
        start_offsets = (
            f"explode(sequence(copied, size - 1, {self.range_bytes})) AS start"
        )
        ranges = pending_files.selectExpr("*", start_offsets).withColumn(
            "end", least(col("start") + self.range_bytes, "size")
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = 1 + max(
            added_bytes // self.range_bytes, min(parallelism - 1, added_bytes >> 20)
        )
        repartitioned = ranges.repartition(num_partitions, "name", "start")
        return self._identified(
            repartitioned.mapInArrow(_read_lines, from_arrow_schema(_LINE_SCHEMA))
        ).select(
            "file_id",
            col("offset").alias("byte_offset"),
            lit(self.host_name).alias("host_name"),
            lit(self.agent_id).alias("agent_id"),
            "file_path",
            "raw_line",
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        file_id = xxhash64(lit(self.host_name), "uri", "generation")
        file_path = expr("url_decode(replace(parse_url(uri, 'PATH'), '+', '%2B'))")
        return df.withColumns({"file_id": file_id, "file_path": file_path})


def match_files(
    listed_files: Sequence[dict], known_files: Sequence[dict], generations: int
) -> list[dict]:
    """Assign a `generation` and `copied` byte count to each of a path's files, oldest first.

    A file matches a known file if it has the same leading bytes and has not shrunk. If the known
    file was already rotated, either the name or both size and modification time must also match.
    """
    matched, unmatched = [], list(known_files)
    for file in listed_files:
        candidates = (known for known in unmatched if _is_same_file(known, file))
        previous = max(
            candidates, key=lambda known: _is_unmodified(known, file), default=None
        )
        if previous:
            unmatched.remove(previous)
        else:
            generations += 1
            previous = {"generation": generations, "size": 0}
        matched.append(
            file | {"generation": previous["generation"], "copied": previous["size"]}
        )
    return matched


def _is_unmodified(previous: dict, file: dict) -> bool:
    return (previous["size"], previous["modified"]) == (file["size"], file["modified"])


def _is_same_file(previous: dict, file: dict) -> bool:
    may_be_renamed = previous["was_current"] or _is_unmodified(previous, file)
    extends_previous = file["size"] >= previous["size"] and file["head"].startswith(
        previous["head"]
    )
    return extends_previous and (may_be_renamed or file["name"] == previous["name"])


def _identify_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.to_pylist()
        for path in paths:
            for file in path["listed"]:
                with _open(file["name"]) as handle:
                    file["head"] = handle.read(min(_HEAD_BYTES, file["size"]))
            known_files = [
                file | {"was_current": file["name"] == path["uri"]}
                for file in path.get("files") or []
            ]
            generations = path.get("generations") or 0
            path["files"] = match_files(path["listed"], known_files, generations)
            path["generations"] = max(
                generations, *(file["generation"] for file in path["files"])
            )
        yield pa.RecordBatch.from_pylist(paths, _PATH_SCHEMA)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (
        (split["uri"], split["generation"], offset, line.decode(errors="replace"))
        for batch in batches
        for split in batch.to_pylist()
        for offset, line in _read_lines_in_range(
            split["name"], split["head"], split["start"], split["end"]
        )
    )
    for line_batch in batched(lines, _BATCH_LINES):
        yield pa.RecordBatch.from_struct_array(
            pa.array(line_batch, pa.struct(_LINE_SCHEMA))
        )


def _read_lines_in_range(
    uri: str, head: bytes, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each line whose newline is in the byte range [start, end)."""
    with _open(uri) as file:
        if file.size() < end or file.read(len(head)) != head:
            raise OSError(f"{uri} was rotated while it was being read; poll again")
        *lines, _ = file.read_at(end - start, start).split(b"\n")
        while lines and start:
            read_size = min(start, _BACKWARD_SCAN_BYTES)
            _, newline, line_prefix = file.read_at(
                read_size, start - read_size
            ).rpartition(b"\n")
            lines[0], start = line_prefix + lines[0], start - len(line_prefix)
            if newline:
                break
    for line in lines:
        yield start, line
        start += len(line) + 1


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
