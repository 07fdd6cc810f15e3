"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from changescore.llm.arrays import binary_column, coalesce_batches, concat_ranges
from changescore.llm.corpus import select_texts
from changescore.llm.tokenizing import ID_TYPE, TextEncoder

PIECE_SCHEMA = """
    doc_id bigint, piece int, start bigint, length bigint, id_bytes binary,
    sequence_id bigint, offset bigint
"""


class BestFitPacker:
    """Online best-fit bin packer that keeps at most `limit` bins open.

    A bitmask tracks remaining capacity: bit f is set when an open bin has exactly f free slots.
    The best fit for an item is the lowest set bit at or above its length. The lowest set bit
    overall identifies the fullest bin, which is closed when the limit is exceeded.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.opened = 0
        self._open = 0
        self._free_sizes = 0
        self._bins_by_free_size = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._free_sizes >> length:
            free_size = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_size)
        else:
            free_size, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_size > length:
            self._put(bin_id, free_size - length)
        if self._open > self.limit:
            self._take(_lowest_bit(self._free_sizes))
        return bin_id, self.capacity - free_size

    def _put(self, bin_id: int, free_size: int) -> None:
        self._bins_by_free_size[free_size].append(bin_id)
        self._free_sizes |= 1 << free_size
        self._open += 1

    def _take(self, free_size: int) -> int:
        bins = self._bins_by_free_size[free_size]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_size
        self._open -= 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    `end_id` is appended to each document's token ids. Only documents that exceed the capacity are
    split, into full-length pieces and a remainder. Returns one row per piece: doc_id, piece
    (0-based), start (within the document), length, id_bytes, sequence_id and offset (within the
    sequence, which has no gaps).

    Each partition is packed locally, without a shuffle. Pieces are passed to `BestFitPacker`
    longest first, in batches large enough to fill `open_bins` bins, which leaves almost no unused
    capacity. Task retries are deterministic because documents are sorted within each partition.

    A null or empty text produces one piece containing only `end_id`. Every row is packed, even if
    its doc_id is null or duplicated. Pieces of equal length are placed in doc_id order. Other
    columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("the capacity and the number of open bins must be positive")
    texts = select_texts(documents).sortWithinPartitions("doc_id", "text")
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        piece_batches = (
            _split_into_pieces(
                batch["doc_id"], *encoder.value.encode(batch["text"], end_id), capacity
            )
            for batch in batches
        )
        for pieces in coalesce_batches(
            piece_batches, open_bins * capacity * ID_TYPE.itemsize
        ):
            yield from _assign_to_bins(pieces, packer).to_batches()

    partition_base_id = shiftleft(spark_partition_id().cast("bigint"), 32)
    pieces = texts.mapInArrow(pack_partition, PIECE_SCHEMA)
    return pieces.withColumn("sequence_id", partition_base_id + col("sequence_id"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    Returns sequence_id, length, id_bytes, and the pieces' ordered doc_ids and offsets, which are
    used to build attention masks. Each aggregation group is bounded by the sequence length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "id_bytes")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(p.id_bytes, binary(''), (head, part) -> concat(head, part)) AS id_bytes",
        "p.doc_id AS doc_ids",
        "p.offset AS offsets",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(bounds) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_bounds = np.append(bounds[doc_indices] + piece_indices * capacity, bounds[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_bounds),
            "id_bytes": binary_column(token_ids, piece_bounds),
        }
    )


def _assign_to_bins(pieces: pa.Table, packer: BestFitPacker) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    placements = np.empty((len(order), 2), np.int64)
    placements[order] = [packer.place(length) for length in lengths[order].tolist()]
    with_sequence_id = pieces.append_column("sequence_id", pa.array(placements[:, 0]))
    return with_sequence_id.append_column("offset", pa.array(placements[:, 1]))


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
