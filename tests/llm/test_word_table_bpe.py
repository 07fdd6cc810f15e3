"""Tests that word-table encoding and join-based decoding match the reference tokenizer."""

from random import Random

import pytest

from changescore.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from changescore.llm.tokenizing import tokenizer_file
from changescore.llm.word_table_bpe import (
    decode_documents,
    encode_documents,
    build_word_table,
)
from changescore.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    reference_token_ids,
    generate_words,
    table,
    unpack_token_ids,
)
from tests.llm.test_tokenizing import FRAGMENTS

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_across_batches_and_blocks(spark, name):
    random = Random(0)
    random_texts = ["".join(random.choices(FRAGMENTS, k=30)) for _ in range(400)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, " ".join(generate_words(random, 20_000))]
        )
    ]
    rows += [(None, "no id"), rows[5]]
    with default_settings(spark, SMALL_BATCH_SETTINGS):
        actual = encode_documents(
            documents(spark, rows), tokenizer_file(name), block_words=600
        ).collect()
    assert all(unpack_token_ids(row.id_bytes) == row.ids for row in actual)
    expected = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )


def test_word_table_deduplicates_words(spark):
    corpus_df = documents(spark, [(1, "to be, or not to be"), (2, "to be."), (3, None)])
    rows = build_word_table(corpus_df, tokenizer_file(BYTE_TOKENIZER)).collect()
    words = [" be", " not", " or", " to", ",", ".", "to"]
    expected = [
        (word.encode(), reference_token_ids(BYTE_TOKENIZER, word)) for word in words
    ]
    assert (
        sorted((row.word, unpack_token_ids(row.id_bytes)) for row in rows) == expected
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    random = Random(0)
    sequences = [reference_token_ids(BYTE_TOKENIZER, text) for text in EDGE_CASE_TEXTS]
    # Add synthetic sequences of random single-byte tokens; most are not valid UTF-8.
    sequences += [random.choices(range(256), k=20) for _ in range(50)] + [
        [64, 10**6, 65]
    ]
    rows = [*enumerate(sequences), (None, None), (None, [None, 64]), (None, [None, 64])]
    encoded_df = table(spark, rows, "doc_id bigint, ids array<int>")
    with default_settings(spark, SMALL_BATCH_SETTINGS):
        actual = decode_documents(
            encoded_df, tokenizer_file(BYTE_TOKENIZER), ["doc_id", "piece"]
        ).collect()
    decode = library(BYTE_TOKENIZER).decode
    expected = [
        (doc_id, "extra", decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    expected += [(None, "extra", text) for text in ("", "a", "a")]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    assert (
        decode_documents(
            encode_documents(documents(spark, []), tokenizer_path), tokenizer_path
        ).collect()
        == []
    )
