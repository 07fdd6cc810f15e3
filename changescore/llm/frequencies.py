"""Compute the corpus-wide frequency of each document's fingerprints.

One row per fingerprint and position would shuffle several times the size of the corpus. Instead,
documents are hash-partitioned into blocks and fingerprints into buckets. Each block sends each
bucket one request row listing its distinct fingerprints in that bucket. The bucket sums the counts
and responds with one byte per fingerprint in request order, so positions are never shuffled. Even a
fingerprint that occurs in every document is sent to its bucket only once per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from changescore.llm.arrays import binary_column, flat_values, run_bounds
from changescore.llm.corpus import estimate_partition_count, count_text_bytes

BLOCK_BYTES = 6 << 20


class Block(Protocol):
    """Interface for processing one block of documents."""

    def fingerprints(self) -> Sequence[np.ndarray]:
        """Return one or more equal-length arrays of 64-bit hashes that together identify each item.

        The first array selects the bucket and contributes only 32 more bits, so about one item in
        4,000 has a hash collision, regardless of corpus size. Each additional array contributes
        all 64 bits.
        """

    def result(self, log_counts: np.ndarray) -> pa.Table:
        """Build the block's output from each item's ceil(log2(count)), where 0 means unique."""


def with_frequencies(
    texts: DataFrame,
    block_factory: Callable[[pa.Table], Block],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Run `block_factory(rows).result` on blocks of about `block_bytes` of (doc_id, text, ...).

    Equal items get the same log count in every block. Each block's count is capped at 255 per item.
    """
    num_partitions = estimate_partition_count(
        texts.sparkSession, count_text_bytes(texts), block_bytes
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        key_groups = _KeyGroups.of(
            _build_bucketed_keys(block_factory(rows).fingerprints(), num_partitions)
        )
        return _build_count_requests(key_groups, rows["block"][0])

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        counts, bounds = flat_values(requests["counts"])
        short_keys, _ = flat_values(requests["short_keys"], "<u4")
        long_keys, _ = flat_values(requests["long_keys"], "<u8")
        key_groups = _KeyGroups.of(
            [short_keys, *long_keys.reshape(len(short_keys), -1).T]
        )
        totals = np.add.reduceat(
            counts[key_groups.order], key_groups.bounds[:-1], dtype=np.int64
        )
        log_counts = key_groups.spread(np.ceil(np.log2(totals)).astype(np.uint8))
        responses = requests.select(["block", "bucket"])
        return responses.append_column("magnitudes", binary_column(log_counts, bounds))

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = block_factory(rows)
        log_counts, _ = flat_values(responses.sort_by("bucket")["magnitudes"])
        return block.result(
            _KeyGroups.of(
                _build_bucketed_keys(block.fingerprints(), num_partitions)
            ).spread(log_counts)
        )

    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_partitions))
    ).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests,
        "block bigint, bucket bigint, short_keys binary, long_keys binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        aggregate_counts, "block bigint, bucket bigint, magnitudes binary"
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        finalize_block, schema
    )


@dataclass(frozen=True)
class _KeyGroups:
    """Items grouped by key, stored as sort indices, group bounds and distinct keys."""

    order: np.ndarray
    bounds: np.ndarray
    keys: list[np.ndarray]

    @classmethod
    def of(cls, keys: Sequence[np.ndarray]) -> Self:
        order = _argsort_keys(keys)
        sorted_keys = [key[order] for key in keys]
        bounds = run_bounds(*sorted_keys)
        return cls(order, bounds, [key[bounds[:-1]] for key in sorted_keys])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Expand per-group values to per-item values, in the original item order."""
        item_values = np.empty(len(self.order), group_values.dtype)
        item_values[self.order] = np.repeat(group_values, np.diff(self.bounds))
        return item_values


def _argsort_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    first, *others = keys
    index_bits = len(first).bit_length()
    if others or int(first.max(initial=0)).bit_length() + index_bits > 64:
        return np.lexsort(keys[::-1])
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = first.astype(np.uint64) << np.uint64(index_bits)
    packed |= np.arange(len(first), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)


def _build_bucketed_keys(
    fingerprints: Sequence[np.ndarray], num_buckets: int
) -> list[np.ndarray]:
    """Replace the upper 32 bits of the first hash with its bucket number."""
    first, *others = fingerprints
    low_mask = np.uint64(0xFFFFFFFF)
    bucket = (first >> np.uint64(32)) * np.uint64(num_buckets) & ~low_mask
    return [bucket | first & low_mask, *others]


def _build_count_requests(key_groups: _KeyGroups, block_id: pa.Scalar) -> pa.Table:
    first, *others = key_groups.keys
    buckets = (first >> np.uint64(32)).view(np.int64)
    bounds = run_bounds(buckets)
    long_keys = np.array(others, "<u8").T.ravel()
    return pa.table(
        {
            "block": pa.repeat(block_id, len(bounds) - 1),
            "bucket": buckets[bounds[:-1]],
            "short_keys": binary_column(first.astype("<u4"), bounds),
            "long_keys": binary_column(long_keys, bounds * len(others)),
            "counts": binary_column(
                np.minimum(np.diff(key_groups.bounds), 255).astype("u1"), bounds
            ),
        }
    )
