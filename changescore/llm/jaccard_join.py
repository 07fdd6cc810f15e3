"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: order shingles by ascending corpus frequency. Similar sets must share a shingle
   in their prefixes, so documents whose prefix contains only unique shingles are pruned.
2. Exact deduplication: documents with identical sets are represented by the smallest doc_id.
3. Blocking: group representatives into *tiles* by shared prefix shingle and size band. Large tiles
   are split into a grid of cells.
4. Bitmap filtering: within a cell, compare bitmaps in which each shingle toggles one bit. Their
   Hamming distance is a lower bound on the size of the sets' symmetric difference, which gives an
   upper bound on the overlap.
5. Verification: intersect the sorted shingle arrays of the remaining candidate pairs.

Shingles are compared as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log,
    max_by,
    sequence,
    struct,
)

from changescore.llm.arrays import (
    lengths_to_bounds,
    flat_values,
    coalesce_batches,
    groups,
    concat_ranges,
)
from changescore.llm.components import connected_components
from changescore.llm.corpus import (
    deduplicate_by_id,
    materialize,
    select_texts,
    with_group_aggregates,
)
from changescore.llm.frequencies import BLOCK_BYTES, with_frequencies
from changescore.llm.words import Words, window_hashes, window_starts

_SET_SCHEMA = """
    doc_id bigint, n_shingles bigint,
    digest binary, leading array<bigint>, bitmap binary, shingles binary
"""
_DETAILS_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "leading": pa.list_(pa.int64()),
        "bitmap": pa.binary(),
        "shingles": pa.binary(),
    }
)
_TILE = ["leader", "band"]
_CELL = [*_TILE, "grid_row", "grid_column"]
_COMPARISON_BATCH_WORDS = 1 << 18
_PAIR_BATCH_BYTES = 16 << 10
_QUOTA_GROWTH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and partitioning settings for the similarity join.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, after lowercasing
    A to Z and splitting on ASCII whitespace. A shorter document has one shingle, and a document
    with no words has an empty set, which never matches. Two documents match if their intersection
    is at least `min_percent` percent of their union. `cell_side` and `block_bytes` only affect
    performance.
    """

    shingle_words: int = 5
    min_percent: int = 80
    cell_side: int = 1024
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def links(self, overlap, total_size):
        """Check whether sets with this overlap and summed size match. Also accepts arrays."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles and component_id for each document.

    component_id is the smallest doc_id in the document's connected component. A cluster of n
    near-duplicates has about n squared edges, but n are enough to connect it, so the search is
    iterative. Each document is first checked against its best candidates. Later passes raise the
    candidate quota and check only pairs that are not yet connected, until a pass covers them all.

    Null text is treated as empty, and long text is never truncated. Rows with a null doc_id are
    dropped, and rows with the same doc_id are deduplicated, keeping the greatest text. Other
    columns are ignored. Empty input produces empty output.
    """
    shingle_sets, duplicates, members = _prepare_join_inputs(documents, similarity)
    roots = duplicates.selectExpr("doc_id AS node", "representative_id AS root")
    active_members = members.withColumns({"label": col("doc_id"), "asks": lit(True)})
    quota = 1
    while not active_members.isEmpty():
        is_first_pass = quota == 1
        candidates = materialize(
            _generate_candidate_pairs(active_members, similarity, quota, is_first_pass),
            "candidates",
        )
        edges = _verify_pairs(candidates, shingle_sets, similarity).select(
            "left", "right"
        )
        roots = connected_components(edges.union(roots))
        if not is_first_pass and candidates.where("is_over_quota").isEmpty():
            break
        active_members = _filter_unconnected_tiles(active_members, roots)
        quota = quota * _QUOTA_GROWTH
    return _with_component_label(
        shingle_sets.select("doc_id", "n_shingles"), roots, "component_id"
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has left and right (representative ids, left < right), n_shared and
    similarity. The second has doc_id, n_shingles and representative_id for every document. Nulls
    and duplicate ids are handled as in `find_near_duplicate_groups`.
    """
    shingle_sets, duplicates, members = _prepare_join_inputs(documents, similarity)
    active_members = members.withColumns({"label": col("doc_id"), "asks": lit(True)})
    candidates = materialize(
        _generate_candidate_pairs(active_members, similarity, None, False), "candidates"
    )
    pairs = _verify_pairs(candidates, shingle_sets, similarity)
    roots = duplicates.selectExpr("doc_id AS node", "representative_id AS root")
    return pairs, _with_component_label(
        shingle_sets.select("doc_id", "n_shingles"), roots, "representative_id"
    )


def _prepare_join_inputs(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return the shingle sets, the exact duplicates among them, and the tile members."""
    texts = deduplicate_by_id(select_texts(documents), "doc_id")
    block_factory = partial(_ShingleSetBlock, similarity=similarity)
    shingle_sets = materialize(
        with_frequencies(texts, block_factory, _SET_SCHEMA, similarity.block_bytes),
        "sets",
    )
    candidate_sets = shingle_sets.where("digest IS NOT NULL")
    digest_groups = with_group_aggregates(
        candidate_sets.select("doc_id", "digest"),
        ["digest"],
        representative_id=F.min("doc_id"),
    )
    duplicates = materialize(
        digest_groups.where("doc_id > representative_id").drop("digest"), "copies"
    )
    members = _assign_tiles(
        candidate_sets.join(duplicates, "doc_id", "anti"), similarity.min_percent
    )
    signatures = candidate_sets.select("doc_id", "n_shingles", "bitmap")
    return (
        shingle_sets,
        duplicates,
        materialize(members.join(signatures, "doc_id"), "tiles"),
    )


class _ShingleSetBlock:
    """The shingle sets of a block of documents, each stored as a sorted array."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self.doc_ids = rows["doc_id"]
        self.min_percent = similarity.min_percent
        self.shingles, self.bounds = _shingle_sets(
            rows["text"], similarity.shingle_words
        )

    def fingerprints(self) -> list[np.ndarray]:
        return [self.shingles]

    def result(self, log_counts: np.ndarray) -> pa.Table:
        sizes = np.diff(self.bounds)
        # At most this many of a set's shingles can be missing from a matching set.
        max_missing = sizes * (100 - self.min_percent) // 100
        unique_counts = np.diff(lengths_to_bounds(log_counts == 0)[self.bounds])
        details = [None] * len(sizes)
        for row in np.flatnonzero((unique_counts <= max_missing) & (sizes > 0)):
            row_slice = slice(*self.bounds[row : row + 2])
            shingles = self.shingles[row_slice]
            prefix_indices = np.argsort(log_counts[row_slice], kind="stable")[
                unique_counts[row] : max_missing[row] + 1
            ]
            details[row] = (
                xxhash.xxh3_128_digest(shingles),
                shingles[prefix_indices].view(np.int64),
                _build_bitmap(shingles),
                shingles.tobytes(),
            )
        columns = [self.doc_ids, sizes, *pa.array(details, _DETAILS_TYPE).flatten()]
        return pa.table(columns, ["doc_id", "n_shingles", *_DETAILS_TYPE.names])


def _shingle_sets(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(
        np.where(word_counts > 0, np.maximum(word_counts, length), 0)
    )
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes()
    shingles = window_hashes(padded, length)[window_starts(padded_bounds, length)]
    bounds = lengths_to_bounds(np.maximum(np.diff(padded_bounds) - length + 1, 0))
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], lengths_to_bounds(is_new[:-1])[bounds]


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap with at least two bits per shingle.

    Its length is a power of two, so it can be XOR-folded into a shorter bitmap.
    """
    num_bits = max(64, 2 << len(shingles).bit_length())
    bit_counts = np.bincount(
        (shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits
    )
    return np.packbits(bit_counts % 2 == 1).tobytes()


def _assign_tiles(representatives: DataFrame, min_percent: int) -> DataFrame:
    """Assign representatives to tiles, returning (leader, band, doc_id).

    A set is assigned to every band from its own size to that of its largest possible match. A
    shingle's leader is the smallest doc_id in the band with that prefix shingle. Shingles with the
    same leader form one tile, so near-duplicates are not compared again for each shared shingle.
    """

    def get_size_band(size_expr: str) -> Column:
        return floor(log(expr(size_expr)) / (2 * math.log(100 / min(min_percent, 99))))

    bands = sequence(
        get_size_band("n_shingles"),
        get_size_band(f"n_shingles * 100 div {min_percent}"),
    )
    banded = representatives.select("doc_id", "leading", explode(bands).alias("band"))
    postings = banded.select("doc_id", "band", explode("leading").alias("shingle"))
    shared_postings = with_group_aggregates(
        postings, ["shingle", "band"], "n > 1", leader=F.min("doc_id"), n=count("*")
    )
    return shared_postings.select(*_TILE, "doc_id").distinct()


def _filter_unconnected_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep tiles that span multiple components, marking members outside the largest as probes."""
    labelled = _with_component_label(members.drop("label", "asks"), roots, "label")
    component_sizes = labelled.groupBy(*_TILE, "label").count()
    tile_stats = component_sizes.groupBy(struct(*_TILE).alias("tile")).agg(
        count("*").alias("parts"),
        max_by("label", struct("count", "label")).alias("largest"),
    )
    active_members = labelled.join(
        tile_stats.where("parts > 1").select("tile.*", "largest"), _TILE
    )
    return materialize(
        active_members.withColumn("asks", expr("label != largest")).drop("largest"),
        "tiles",
    )


def _with_component_label(
    df: DataFrame, roots: DataFrame, output_column: str
) -> DataFrame:
    joined_df = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined_df.withColumn(output_column, coalesce("root", "doc_id")).drop("root")


def _generate_candidate_pairs(
    members: DataFrame,
    similarity: SimilarityConfig,
    quota: int | None,
    first_column_only: bool,
) -> DataFrame:
    """Return the pairs (left, right) from different components that pass the bitmap filter.

    In each cell, a probe (a member with `asks` set) keeps at most its `quota` closest candidates,
    plus the one with the smallest id. `is_over_quota` flags probes with more than `quota`
    candidates.
    """

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_batches = (
            _compare_cell(cell, similarity, quota) for cell in groups(batches, _CELL)
        )
        for pairs in coalesce_batches(
            filter(len, candidate_batches), _PAIR_BATCH_BYTES
        ):
            yield from pairs.combine_chunks().to_batches()

    cells = _assign_grid_cells(members, similarity.cell_side, first_column_only)
    sorted_cells = cells.repartition(*_CELL).sortWithinPartitions(*_CELL, "doc_id")
    return sorted_cells.mapInArrow(
        compare_cells, "left bigint, right bigint, is_over_quota boolean"
    )


def _assign_grid_cells(
    members: DataFrame, cell_side: int, first_column_only: bool
) -> DataFrame:
    """Hash-partition each tile's probes across grid rows, and all its members across grid columns.

    With `first_column_only`, the comparison cost is linear in the tile size.
    """
    members_with_grid = with_group_aggregates(
        members,
        _TILE,
        height=ceil(count_if("asks") / cell_side),
        width=ceil(count("*") / cell_side),
    )
    row, column = (
        f"pmod(xxhash64(doc_id), {dimension})" for dimension in ("height", "width")
    )
    last_column = "0L" if first_column_only else "width - 1"
    cell_template = "named_struct('grid_row', {}, 'grid_column', {}, 'is_asker', {})"
    probe_cells = f"transform(sequence(0L, {last_column}), i -> {cell_template.format(row, 'i', 'true')})"
    target_cells = f"transform(sequence(0L, height - 1), i -> {cell_template.format('i', column, 'false')})"
    all_cells = f"concat(if(asks, {probe_cells}, array()), if({column} <= {last_column}, {target_cells}, array()))"
    return members_with_grid.selectExpr(
        *_TILE, f"inline({all_cells})", "doc_id", "label", "n_shingles", "bitmap"
    )


def _compare_cell(
    cell: pa.RecordBatch, similarity: SimilarityConfig, quota: int | None
) -> pa.RecordBatch:
    ids, labels, sizes = (
        cell[name].to_numpy() for name in ("doc_id", "label", "n_shingles")
    )
    is_probe = cell["is_asker"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    bitmaps = _fold_bitmaps(cell["bitmap"])
    distances = _hamming_distances(bitmaps[probes], bitmaps[targets])
    total_sizes = sizes[probes, None] + sizes[targets]
    min_sizes = np.minimum(sizes[probes, None], sizes[targets])
    max_overlap = np.minimum((total_sizes - distances) // 2, min_sizes)
    is_candidate = similarity.links(max_overlap, total_sizes)
    is_candidate &= labels[probes, None] != labels[targets]
    is_over_quota = is_candidate.sum(axis=1) > (quota or len(targets))
    for probe in np.flatnonzero(is_over_quota):
        candidates = np.flatnonzero(is_candidate[probe])
        closest = candidates[
            np.argsort(distances[probe, candidates], kind="stable")[:quota]
        ]
        is_candidate[probe, candidates[1:]] = False
        is_candidate[probe, closest] = True
    rows, columns = np.nonzero(is_candidate)
    probe_ids = ids[probes[rows]]
    target_ids = ids[targets[columns]]
    pairs = [
        np.minimum(probe_ids, target_ids),
        np.maximum(probe_ids, target_ids),
        is_over_quota[rows],
    ]
    return pa.record_batch(pairs, ["left", "right", "is_over_quota"])


def _fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold each bitmap to the length of the shortest and return them as a matrix."""
    words, bounds = flat_values(bitmaps, "<u8")
    width = np.diff(bounds).min()
    return np.bitwise_xor.reduceat(words.reshape(-1, width), bounds[:-1] // width)


def _hamming_distances(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    distances = np.empty((len(probes), len(targets)), np.int32)
    step = max(1, _COMPARISON_BATCH_WORDS // max(targets.size, 1))
    for start in range(0, len(probes), step):
        diff_bits = probes[start : start + step, None] ^ targets
        distances[start : start + step] = np.bitwise_count(diff_bits).sum(
            axis=2, dtype=np.int32
        )
    return distances


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return left, right, n_shared and similarity for pairs that meet the Jaccard threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_sets = _to_numpy_arrays(batch["left_shingles"])
            right_sets = _to_numpy_arrays(batch["right_shingles"])
            overlaps = np.array(
                list(map(_intersection_size, left_sets, right_sets)), np.int64
            )
            total_sizes = np.add(list(map(len, left_sets)), list(map(len, right_sets)))
            columns = [
                batch["left"],
                batch["right"],
                overlaps,
                overlaps / (total_sizes - overlaps),
            ]
            scored_pairs = pa.record_batch(
                columns, ["left", "right", "n_shared", "similarity"]
            )
            yield scored_pairs.filter(similarity.links(overlaps, total_sizes))

    pairs = pairs.select("left", "right").distinct()
    # A cluster's smallest doc_id is in many pairs, so join `left` last to avoid shuffling its array.
    for side in ("right", "left"):
        side_sets = shingle_sets.selectExpr(
            f"doc_id AS {side}", f"shingles AS {side}_shingles"
        ).dropna()
        pairs = pairs.join(side_sets, side)
    return pairs.mapInArrow(
        verify_batches, "left bigint, right bigint, n_shared bigint, similarity double"
    )


def _to_numpy_arrays(column: pa.Array) -> list[np.ndarray]:
    values, bounds = flat_values(column, "<u8")
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
