"""Mostly zero-copy conversions between Arrow batches and flat NumPy arrays inside tasks.

Variable-length rows are stored as one flat array of values plus an array of offsets, called
*bounds*: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def flat_values(
    column: pa.Array | pa.ChunkedArray, dtype="u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a string or binary column, viewing its bytes as `dtype`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        offsets, "<i8" if is_large else "<i4", column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from values and bounds; the inverse of `flat_values`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column from values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def concat_binary(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary `parts` between each pair of consecutive bounds into one value."""
    data, part_bounds = flat_values(parts)
    return binary_column(data, part_bounds[bounds])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `target_bytes`; the last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by `keys`, which must be numeric.

    This is much cheaper than `applyInArrow` for a large number of small groups.
    """
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bounds = run_bounds(*(batch[key].to_numpy() for key in keys)).tolist()
        for start, end in pairwise(bounds[:-1]):
            yield batch.slice(start, end - start)
        pending = [batch.slice(bounds[-2])]
    yield from pending
