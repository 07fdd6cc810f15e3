"""Binary file writes and range reads from tasks, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

_MAX_REQUEST_BYTES = 8 << 20
_MAX_GAP_BYTES = 4 << 10
_WRITE_BUFFER_BYTES = 1 << 20

Range = tuple[str, int, int]


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Resolve a path, which may be relative or lack a scheme, to the URI that Spark would use."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().toASCIIString()


def task_file_name(file_index: int, suffix: str) -> str:
    """Generate a file name that sorts by partition and is unique across task attempts.

    Files left by a failed attempt are harmless, as long as readers get the file names from a table
    that Spark has committed.
    """
    return f"{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read `size` bytes at `offset`, raising ValueError if the range is out of bounds."""
    if offset < 0 or offset + size > file.size():
        raise ValueError(f"the file has no {size} bytes at offset {offset}")
    return file.read_at(size, offset)


def read_ranges(ranges: Iterable[Range]) -> Iterator[memoryview]:
    """Yield the bytes of each (uri, offset, size) in order, merging nearby ranges into one read."""
    for uri, file_ranges in groupby(ranges, itemgetter(0)):
        with open_file(uri) as file:
            for request in _coalesce_ranges(file_ranges):
                start, end = request[0][1], sum(request[-1][1:])
                data = memoryview(read_exactly(file, start, end - start))
                for _, offset, size in request:
                    yield data[offset - start : offset - start + size]


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Split a batch of index entries into slices that each reference a few megabytes of data."""
    start = slice_bytes = 0
    for end, size in enumerate(sizes, 1):
        slice_bytes += size
        if slice_bytes >= _MAX_REQUEST_BYTES or end == len(sizes):
            yield batch.slice(start, end - start)
            start, slice_bytes = end, 0


def _coalesce_ranges(ranges: Iterable[Range]) -> Iterator[list[Range]]:
    request, end = [], 0
    for uri, offset, size in ranges:
        is_near = 0 <= offset - end <= _MAX_GAP_BYTES
        if request and not (
            is_near and offset + size - request[0][1] <= _MAX_REQUEST_BYTES
        ):
            yield request
            request = []
        request.append((uri, offset, size))
        end = offset + size
    yield request
