"""Tests that the Jaccard join's filters keep every pair found by brute-force comparison."""

from itertools import combinations
from random import Random

import pytest

from changescore.llm.components import connected_components
from changescore.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    split_words,
)


def shingles(text, length):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, min_percent):
    return [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set) >= min_percent * len(left_set | right_set)
    ]


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_near_duplicates(rng):
    """Generate edited copies, a chain of sliding windows, shared boilerplate and short texts."""
    texts = []
    for size, n_copies in ((12, 10), (60, 25), (150, 60), (5000, 3)):
        original = generate_words(rng, size)
        for _ in range(n_copies):
            words = original[: size - rng.randint(0, size // 10)]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
            texts.append(" ".join(words))
    chain_words = generate_words(rng, 200)
    boilerplate = generate_words(rng, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        " ".join(boilerplate + generate_words(rng, n_extra)) for n_extra in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\nB",
        "a b c",
        "é",
        "É",
        "z " * 9,
        "z " * 90,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90, cell_side=4, block_bytes=30_000), SimilarityConfig(5, 80)],
)
def test_groups_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(Random(similarity.min_percent))
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = reference_connected_components(
        len(shingle_sets), reference_similar_pairs(shingle_sets, similarity.min_percent)
    )
    actual = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), similarity
    ).collect()
    assert sorted(actual) == [
        (i, len(shingle_set), labels[i]) for i, shingle_set in enumerate(shingle_sets)
    ]


def test_pairs_and_membership_match_brute_force(spark):
    boundary_words = generate_words(Random(1), 102)
    texts = [
        *generate_near_duplicates(Random(0)),
        *(" ".join(boundary_words[:size]) for size in (102, 92, 91)),
    ]
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs, members = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 90, cell_side=8)
    )
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted(members.collect()) == [
        (i, len(shingle_set), canonical_ids[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]
    expected = {
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in reference_similar_pairs(shingle_sets, 90)
        if (canonical_ids[left], canonical_ids[right]) == (left, right)
    }
    assert sorted(row[:3] for row in pairs.collect()) == sorted(expected)
    base_id = len(texts) - 3
    assert (base_id, base_id + 1, 90) in expected and (
        base_id,
        base_id + 2,
        89,
    ) not in expected


def test_handles_null_duplicate_and_extreme_ids(spark):
    rows = [
        (-5, "same"),
        (2**62, "same"),
        (2**62, "same"),
        (None, "same"),
        (1, "a"),
        (1, "same"),
        (2, None),
    ]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(actual) == [(-5, 1, -5), (1, 1, -5), (2, 0, 2), (2**62, 1, -5)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_on_shuffled_chain_and_random_edges(spark):
    rng = Random(0)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(40, 99), rng.randrange(40, 99)) for _ in range(40)),
    ]
    roots = connected_components(
        table(spark, edges, "left bigint, right bigint")
    ).collect()
    assert sorted(roots) == [
        pair
        for pair in enumerate(reference_connected_components(99, edges))
        if pair[0] != pair[1]
    ]
