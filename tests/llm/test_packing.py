"""Tests that sequence packing preserves all tokens, respects capacity and wastes little space."""

import math
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from changescore.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from changescore.llm.queries import WORD_TOKENIZER
from changescore.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_words,
    unpack_token_ids,
)


def reference_best_fit(lengths, capacity, max_open_bins):
    """Run best-fit packing by linear search and return the item offsets and the bin count."""
    free_sizes, offsets, n_bins = [], [], 0
    for length in lengths:
        if not any(size >= length for size in free_sizes):
            free_sizes.append(capacity)
            n_bins += 1
        best_fit = min(size for size in free_sizes if size >= length)
        free_sizes.remove(best_fit)
        offsets.append(capacity - best_fit)
        free_sizes = sorted(filter(None, [*free_sizes, best_fit - length]))[
            -max_open_bins:
        ]
    return offsets, n_bins


def pack_rows(spark, rows, **options):
    return pack_documents(
        documents(spark, rows), tokenizer_file(WORD_TOKENIZER), 0, **options
    )


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_bitset_packer_matches_linear_search(limit):
    lengths = Random(limit).choices(range(1, 101), k=2000)
    packer = BestFitPacker(100, limit)
    offsets = [packer.place(length)[1] for length in lengths]
    assert (offsets, packer.opened) == reference_best_fit(lengths, 100, limit)


def test_closes_fullest_bin_first():
    packer = BestFitPacker(10, limit=2)
    assert [packer.place(length) for length in (6, 9, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


@pytest.mark.parametrize(("open_bins", "waste"), [(2, 1.25), (4096, 1.02)])
def test_packing_preserves_tokens_and_fills_sequences_contiguously(
    spark, open_bins, waste
):
    rng = Random(1)
    texts = [" ".join(generate_words(rng, rng.randint(1, 30))) for _ in range(200)]
    long_texts = [
        "a " * 63,
        "a " * 64,
        "a " * 127,
        " ".join(generate_words(rng, 20_000)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts + long_texts),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    packed = pack_rows(spark, rows, capacity=64, open_bins=open_bins).cache()
    pieces = packed.collect()
    assembled = assemble_sequences(packed).collect()
    packed.unpersist()

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 0]
        expected += [
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        ]
    actual = [
        (row.doc_id, row.piece, row.start, unpack_token_ids(row.id_bytes))
        for row in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    pieces_by_sequence = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    assert len(assembled) == len(pieces_by_sequence)
    for sequence in assembled:
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            offsets == [piece.offset for piece in sequence_pieces] == sequence.offsets
        )
        assert length == sequence.length <= 64
        assert sequence.id_bytes == b"".join(
            piece.id_bytes for piece in sequence_pieces
        )
    partial_pieces = [row for row in pieces if row.length < 64]
    min_sequences = math.ceil(sum(row.length for row in partial_pieces) / 64)
    assert len({row.sequence_id for row in partial_pieces}) <= waste * min_sequences + 4


def test_empty_input_returns_no_pieces(spark):
    assert pack_rows(spark, []).collect() == []
