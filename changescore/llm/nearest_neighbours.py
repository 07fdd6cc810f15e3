"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted to a bounded sample and broadcast, then every vector is assigned to a leaf.
Queries visit leaves in best-bin-first order. The number of visits is calibrated by running an exact
search for a sample of queries and increasing the visits until the target recall is met. Queries and
vectors are packed into bounded-size blocks and joined on the leaf, so a large or frequently queried
leaf only produces more blocks, and each pair of blocks takes one matrix multiplication.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, size, xxhash64

from changescore.llm.arrays import (
    lengths_to_bounds,
    coalesce_batches,
    groups,
    list_column,
    concat_ranges,
    run_bounds,
)
from changescore.llm.corpus import (
    hash_sample,
    deduplicate_by_id,
    estimate_partition_count,
    configure_session,
    materialize,
)
from changescore.llm.kmeans_tree import KMeansTree

_BLOCK_SCHEMA = "leaf int, ids array<bigint>, vectors binary"
_CANDIDATE_SCHEMA = (
    "query_id bigint, vec_id array<bigint>, score array<double>, leaf array<int>"
)
_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double, leaf int"
_MIN_LEAF_VECTORS = 32
_SAMPLES_PER_LEAF = 40
_MAX_SAMPLE_ELEMENTS = 1 << 24
_QUERIES_PER_TASK = 8192
_MERGE_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query and the resulting recall against exact search."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class _VectorLayout:
    """Serialization format for vector blocks: a row-major matrix at the vectors' own precision."""

    dimensions: int
    number_type: str
    block_vectors: int

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, zero-padded or truncated to the index dimensions."""
        vectors = pc.list_slice(vectors, 0, self.dimensions)
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[np.arange(self.dimensions) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def blocks(
        self, leaf: int, ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(ids), self.block_vectors):
            block_slice = slice(start, start + self.block_vectors)
            vector_bytes = matrix[block_slice].astype(self.number_type).tobytes()
            block = {
                "leaf": np.int32([leaf]),
                "ids": [ids[block_slice]],
                "vectors": [vector_bytes],
            }
            yield pa.record_batch(block)


@dataclass(frozen=True)
class VectorIndex:
    """An index over a (vec_id, embedding) table, with vectors grouped by k-means tree leaf.

    Vectors that are null, all zero, or contain a null or non-finite value are excluded from both
    the index and the queries. Shorter vectors are zero-padded. Rows with a null vec_id are dropped,
    and duplicate vec_ids are deduplicated by keeping the greatest row. Other columns are ignored.
    An empty index or query set returns no neighbours.
    """

    tree: Broadcast
    leaf_sizes: dict[int, int]
    blocks: DataFrame
    layout: _VectorLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 16,
        max_sample: int = 250_000,
        block_vectors: int = 1024,
    ) -> Self:
        """Fit a tree with about sqrt(n) leaves to at most `max_sample` vectors and index all n."""
        vectors = _filter_valid_vectors(embeddings)
        n_vectors, dimensions = vectors.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        layout = _VectorLayout(
            dimensions or 1, _embedding_dtype(vectors), block_vectors
        )
        n_leaves = (
            math.ceil(n_vectors / max(math.sqrt(n_vectors), _MIN_LEAF_VECTORS)) or 1
        )
        sample_size = min(
            n_leaves * _SAMPLES_PER_LEAF,
            max_sample,
            _MAX_SAMPLE_ELEMENTS // layout.dimensions,
        )
        _, sample = _collect_sample(vectors, sample_size, n_vectors, layout)
        if not len(sample):
            sample = np.zeros((1, layout.dimensions))
        fitted_tree = KMeansTree.fit(sample, max(len(sample) // n_leaves, 8), branching)
        tree = embeddings.sparkSession.sparkContext.broadcast(fitted_tree)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.value.leaves_of(layout.matrix(batch["embedding"]))
                yield batch.append_column("leaf", pa.array(leaves))

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in groups([batch], ["leaf"]):
                    ids = rows["vec_id"].to_numpy()
                    matrix = layout.matrix(rows["embedding"])
                    yield from layout.blocks(rows["leaf"][0].as_py(), ids, matrix)

        assigned_df = vectors.mapInArrow(
            assign_leaves, vectors.withColumn("leaf", lit(0)).schema.toNullable()
        )
        # Unlike repartition, the rebalance hint splits a skewed leaf across multiple tasks.
        sorted_df = assigned_df.hint("rebalance", "leaf").sortWithinPartitions(
            "leaf", "vec_id"
        )
        blocks = materialize(
            sorted_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA), "vector-blocks"
        )
        leaf_sizes = dict(blocks.groupBy("leaf").agg(F.sum(size("ids"))).collect())
        return cls(tree, leaf_sizes, blocks, layout)

    def calibrate(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float = 0.95,
        sample_size: int = 500,
    ) -> Calibration:
        """Increase leaf visits until a query sample reaches `target_recall` against a full scan."""
        queries = _filter_valid_vectors(queries)
        ids, matrix = _collect_sample(
            queries, sample_size, queries.count(), self.layout
        )

        def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in batch.to_struct_array())
            return _merge_partition_top_k(
                (_top_k_in_block(ids, matrix, block, count) for block in blocks), count
            )

        exact_df = _rank_candidates(
            self.blocks.mapInArrow(scan_blocks, _CANDIDATE_SCHEMA), count
        )
        true_leaves = dict(
            exact_df.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        required_visits = []
        for query_id, query in zip(ids.tolist(), matrix):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.value.best_bins(query), 1)
            }
            required_visits += [
                leaf_ranks[leaf] for leaf in true_leaves.get(query_id, [])
            ]
        required_visits = np.array(required_visits or [1])
        leaf_visits = 1
        while (recall := np.mean(required_visits <= leaf_visits)) < min(
            target_recall, 1
        ):
            leaf_visits += 1 + leaf_visits // 20
        return Calibration(leaf_visits, float(recall))

    def search(self, queries: DataFrame, count: int, leaf_visits: int) -> DataFrame:
        """Find the top `count` neighbours of each query (vec_id, embedding), excluding itself.

        Returns query_id, rank (1-based), vec_id and score (the double-precision inner product).
        Ties are broken by ascending vec_id. A query continues past `leaf_visits` until it has
        enough candidates, so it gets fewer than `count` results only if the index is exhausted.
        """
        spark = queries.sparkSession
        queries = _filter_valid_vectors(queries)
        tree, leaf_sizes = self.tree, self.leaf_sizes
        layout = _VectorLayout(
            self.layout.dimensions, _embedding_dtype(queries), self.layout.block_vectors
        )

        def select_leaves(query: np.ndarray) -> Iterator[int]:
            n_candidates = 0
            for n_visited, leaf in enumerate(tree.value.best_bins(query), 1):
                yield leaf
                n_candidates += leaf_sizes.get(leaf, 0)
                if n_visited >= leaf_visits and n_candidates > count:
                    return

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                matrix = layout.matrix(batch["embedding"])
                query_bitmaps = np.zeros(
                    (len(tree.value.children), len(ids) // 8 + 1), np.uint8
                )
                for row, query in enumerate(matrix):
                    query_bitmaps[list(select_leaves(query)), row // 8] |= (
                        0x80 >> row % 8
                    )
                for leaf in np.flatnonzero(query_bitmaps.any(axis=1)):
                    rows = np.flatnonzero(np.unpackbits(query_bitmaps[leaf]))
                    yield from layout.blocks(leaf, ids[rows], matrix[rows])

        def score_block_pair(pair: pa.StructScalar) -> pa.RecordBatch:
            ids, matrix = _unpack_block(
                pair["query_ids"], pair["queries"], layout.dimensions
            )
            return _top_k_in_block(ids, matrix, pair, count)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = (pair for batch in batches for pair in batch.to_struct_array())
            return _merge_partition_top_k(map(score_block_pair, pairs), count)

        partitioned_df = queries.repartition(
            estimate_partition_count(spark, queries.count(), _QUERIES_PER_TASK),
            "vec_id",
        )
        query_blocks = partitioned_df.sortWithinPartitions("vec_id").mapInArrow(
            route_queries, _BLOCK_SCHEMA
        )
        # Force a sort-merge join: Spark estimates the query blocks to be as small as the input
        # queries and might otherwise broadcast them.
        pairs = query_blocks.toDF("leaf", "query_ids", "queries").join(
            self.blocks.hint("merge"), "leaf"
        )
        return _rank_candidates(
            pairs.mapInArrow(score_partition, _CANDIDATE_SCHEMA), count
        ).drop("leaf")


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    configure_session(embeddings.sparkSession)
    element_type = "float" if _embedding_dtype(embeddings) == "<f4" else "double"
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"embedding::array<{element_type}> AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_nonzero = "exists(embedding, x -> x != 0)"
    return deduplicate_by_id(vectors, "vec_id").where(f"{is_finite} AND {is_nonzero}")


def _embedding_dtype(vectors: DataFrame) -> str:
    return "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"


def _collect_sample(
    vectors: DataFrame, sample_size: int, n_vectors: int, layout: _VectorLayout
) -> tuple[np.ndarray, np.ndarray]:
    sample_df = (
        hash_sample(vectors, "vec_id", sample_size, n_vectors)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
    )
    sample = sample_df.toArrow()
    return sample["vec_id"].to_numpy(), layout.matrix(sample["embedding"])


def _unpack_block(
    ids: pa.Scalar, vectors: pa.Scalar, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    buffer = vectors.as_buffer()
    values = np.frombuffer(buffer, f"<f{len(buffer) // len(ids) // dimensions}")
    return ids.values.to_numpy(), values.reshape(-1, dimensions).astype(np.float64)


def _top_k_in_block(
    query_ids: np.ndarray, queries: np.ndarray, block: pa.StructScalar, count: int
) -> pa.RecordBatch:
    """Return each query's top `count` vectors in a block, which must be sorted by ascending id."""
    ids, vectors = _unpack_block(block["ids"], block["vectors"], queries.shape[1])
    # Matrix multiplication may round identical vectors differently, so deduplicate before scoring.
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, unique_indices, inverse = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    scores = (queries @ vectors[unique_indices].T)[:, inverse]
    is_not_self = query_ids[:, None] != ids
    scores[~is_not_self] = -np.inf
    threshold = np.sort(scores, axis=1)[:, [-min(count, len(ids))]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = count - is_above.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        is_not_self & (is_above | is_tied & (is_tied.cumsum(1) <= remaining_slots))
    )
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": _inner_products(queries, rows, vectors, columns),
            "leaf": pa.repeat(block["leaf"], len(rows)),
        }
    )


def _inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing in dimension order so scores do not depend on the block."""
    scores = np.zeros(len(query_indices))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[query_indices] * vector_values[vector_indices]
    return scores


def _top_k_per_query(
    candidates: pa.Table, count: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's top `count` rows in rank order, and the row count per query."""
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    order = pc.sort_indices(candidates.combine_chunks(), sort_keys).to_numpy()
    bounds = run_bounds(candidates["query_id"].to_numpy()[order])
    row_counts = np.minimum(np.diff(bounds), count)
    return (
        pa.concat_batches(
            candidates.take(order[concat_ranges(bounds[:-1], row_counts)]).to_batches()
        ),
        row_counts,
    )


def _merge_partition_top_k(
    candidates: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the top candidates before the shuffle, as one row per query in each chunk."""
    for chunk in coalesce_batches(filter(len, candidates), _MERGE_BATCH_BYTES):
        top_k, row_counts = _top_k_per_query(chunk, count)
        bounds = lengths_to_bounds(row_counts)
        list_columns = {
            name: list_column(top_k[name], bounds) for name in top_k.schema.names[1:]
        }
        yield pa.record_batch(
            {"query_id": top_k["query_id"].take(bounds[:-1]), **list_columns}
        )


def _rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            flat_columns = {
                name: batch[name].flatten() for name in batch.schema.names[1:]
            }
            query_ids = batch["query_id"].take(batch["vec_id"].value_parent_indices())
            rows = pa.record_batch({"query_id": query_ids, **flat_columns})
            carryover = [
                pending_batch.drop_columns("rank") for pending_batch in pending
            ]
            top_k, row_counts = _top_k_per_query(
                pa.Table.from_batches([*carryover, rows]), count
            )
            ranks = pa.array(
                concat_ranges(np.ones_like(row_counts), row_counts), pa.int32()
            )
            ranked = top_k.add_column(1, "rank", ranks)
            yield ranked.slice(0, len(ranked) - row_counts[-1])
            pending = [ranked.slice(len(ranked) - row_counts[-1])]
        yield from pending

    sorted_df = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(rank_partition, _RANKED_SCHEMA)
