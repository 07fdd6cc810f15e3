"""Tests comparing k-means tree search with brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from changescore.llm.kmeans_tree import KMeansTree
from changescore.llm.nearest_neighbours import VectorIndex
from tests.llm.corpora import table


def make_embeddings_df(spark, rows, element_type="float"):
    return table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=count)] + rng.normal(
        0, 0.4, (count, 16)
    )
    return (
        (points * rng.uniform(0.7, 1.4, (count, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


def exact_neighbours(vectors, query_idx, k):
    scores = (vectors * vectors[query_idx]).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != query_idx][
        :k
    ]


def test_traversal_visits_every_leaf_once():
    vectors = generate_clustered_vectors(2000)
    tree = KMeansTree.fit(vectors, leaf_size=20, branching=4)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) > 4**3
    assert sorted(tree.best_bins(vectors[0])) == leaves
    assert set(tree.leaves_of(vectors)) <= set(leaves)


def test_calibrated_recall_generalizes_to_held_out_queries_with_few_leaf_visits(spark):
    vectors = generate_clustered_vectors(4000)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, branching=4, max_sample=1000, block_vectors=50)
    assert sum(index.leaf_sizes.values()) == len(vectors)
    calibration = index.calibrate(df.where("vec_id % 20 = 1"), count=10)
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < len(index.leaf_sizes) / 4
    )

    actual = index.search(
        df.where("vec_id % 20 = 0"), 10, calibration.leaf_visits
    ).collect()
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, 4000, 20)
        for neighbour_id in exact_neighbours(vectors, query_id, 10)
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert all(
        row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], 1e-12)
        for row in actual
    )


def test_exhaustive_search_is_exact_with_tied_scores(spark):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()), "double")
    actual = (
        VectorIndex.build(df, block_vectors=16)
        .search(df.where("vec_id < 30"), 20, 10**6)
        .collect()
    )
    assert sorted(row[:3] for row in actual) == [
        (query_id, rank, neighbour_id)
        for query_id in range(30)
        for rank, neighbour_id in enumerate(exact_neighbours(vectors, query_id, 20), 1)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (11, [-1.0, 0.0]),
        (11, [-1.0, 0.0]),
        (12, [3.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    actual = VectorIndex.build(df).search(df.where("vec_id <= 10"), 20, 1).collect()
    assert sorted(actual) == [(10, 1, 12, 3.0), (10, 2, 11, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    df = make_embeddings_df(spark, [])
    index = VectorIndex.build(df)
    assert index.search(df, 20, index.calibrate(df, 20).leaf_visits).collect() == []
