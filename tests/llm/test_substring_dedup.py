"""Tests that substring deduplication by window doubling matches brute-force n-gram counting."""

from collections import Counter
from random import Random

import pytest

from changescore.llm.substring_dedup import (
    level_lengths,
    remove_repeated_passages,
    profile_repeats,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, split_words


def reference_removed_positions(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def generate_overlapping_texts(rng):
    """Generate texts mixing random words with shared passages sized around each doubling level."""
    shared_words = generate_words(rng, 400)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(330)
            length = rng.choice([8, 9, 17, 18, 34, 35, 36, 70])
            words += shared_words[start : start + length] + generate_words(
                rng, rng.choice([0, 0, 1, 20])
            )
        texts.append("".join(word + rng.choice([" ", "\n", " \t "]) for word in words))
    long_words = " ".join(f"{'y' * 40}{i}" for i in range(40))
    extra_texts = [
        "echo " * 35,
        "again " * 36,
        " ".join(generate_words(rng, 30_000) + shared_words[:50]),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *extra_texts,
        long_words,
        long_words.replace("y20", "y-20"),
    ]


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (1, 14, 35, 64)] == [
        [1],
        [14],
        [9, 18, 35],
        [8, 16, 32, 64],
    ]


@pytest.mark.parametrize("window", [2, 35])
def test_removal_matches_brute_force(spark, window):
    texts = generate_overlapping_texts(Random(window))
    cleaned = remove_repeated_passages(
        documents(spark, enumerate(texts)), window, block_bytes=40_000
    )
    rows = sorted(cleaned.collect())
    for row, text, removed_positions in zip(
        rows, texts, reference_removed_positions(texts, window), strict=True
    ):
        words = split_words(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        spans = zip(row.span_starts, row.span_lengths)
        assert [
            i for start, length in spans for i in range(start, start + length)
        ] == sorted(removed_positions)
        assert removed_positions or row.text == (text or "")
        assert row.details.n_removed == "extra"


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, " a\nb  X Y\tZ c\n\nd X Y Z "),
        (2, "p q r"),
        (2, "p q r"),
        (None, "p q r"),
        (3, "m"),
        (3, "n"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text", "n_removed"
    )
    assert sorted(cleaned.collect()) == [
        (1, "a\nb  c\n\nd", 6),
        (2, "p q r", 0),
        (3, "n", 0),
    ]


def test_profile_doubles_window_until_no_repeats_remain(spark):
    texts = generate_overlapping_texts(Random(0))
    expected = [
        (window, doc_id, len(removed_positions))
        for window in (16, 32, 64, 128, 256)
        for doc_id, removed_positions in enumerate(
            reference_removed_positions(texts, window)
        )
        if removed_positions
    ]
    assert (
        sorted(profile_repeats(documents(spark, enumerate(texts)), 16).collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
