"""Tests that totals built from signed deltas match a full recount, even with replayed batches."""

from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from changescore.llm.queries import BYTE_TOKENIZER
from changescore.llm.token_totals import (
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from changescore.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_words,
    table,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, lang string"


def make_token_counts_df(spark, *rows):
    return table(
        spark, rows, "source string, lang string, tokenizer string, n_tokens bigint"
    )


def test_token_counts_match_reference_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(Random(0), 20_000))]
    rows = [(doc_id, text, "web", None) for doc_id, text in enumerate(texts)] + [
        (None, "a b", None, "en")
    ] * 2
    actual = count_tokens(
        table(spark, rows, DOCUMENT_SCHEMA), tokenizer_file(BYTE_TOKENIZER)
    ).collect()
    version = actual[0].tokenizer
    assert version.startswith("byte_bpe_50k@")
    expected = [
        (doc_id, *group, version, len(reference_token_ids(BYTE_TOKENIZER, text)))
        for doc_id, text, *group in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_insert_update_and_delete_commits_are_idempotent(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    web = ("web", "en", "v1")
    book = ("book", "de", "v1")
    unknown = (None, None, "v1")
    initial_deltas_df = insert_deltas(
        make_token_counts_df(
            spark,
            (*web, 10),
            (*web, 10),
            (*book, 7),
            (*unknown, None),
            ("web", "en", "v2", 4),
        )
    )
    assert totals.commit(0, initial_deltas_df)
    delta_dfs = update_deltas(
        make_token_counts_df(spark, (*web, 10)),
        make_token_counts_df(spark, (*unknown, 3)),
    ), delete_deltas(make_token_counts_df(spark, (*book, 7)))
    assert totals.commit("fix 1/2*", *delta_dfs)

    reopened = TokenTotals(spark, str(tmp_path))
    assert not reopened.commit(0, initial_deltas_df) and not reopened.commit(
        "fix 1/2*", *delta_dfs
    )
    assert set(reopened.read().collect()) == {
        (*web, 1, 10),
        (*unknown, 2, 3),
        ("web", "en", "v2", 1, 4),
    }
    grand_totals_df = reopened.with_subtotals().where("all_sources AND all_langs")
    assert set(
        grand_totals_df.select("tokenizer", "n_documents", "n_tokens").collect()
    ) == {
        ("v1", 3, 13),
        ("v2", 1, 4),
    }


def test_failed_commit_leaves_totals_unchanged(spark, tmp_path, monkeypatch):
    def fail_rename(*_):
        raise OSError("made up for the test")

    totals = TokenTotals(spark, str(tmp_path))
    deltas_df = insert_deltas(make_token_counts_df(spark, ("web", "en", "v1", 5)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TokenTotals, "_rename", fail_rename)
        totals.commit(1, deltas_df)
    assert totals.read().collect() == []
    assert totals.commit(1, deltas_df)
    assert totals.read().collect() == [("web", "en", "v1", 1, 5)]


def test_rejects_commit_from_stale_writer(spark, tmp_path, monkeypatch):
    totals = TokenTotals(spark, str(tmp_path))
    deltas_df = delete_deltas(make_token_counts_df(spark, ("web", "en", "v1", 5)))
    totals.commit(1, deltas_df)
    with monkeypatch.context() as patch, pytest.raises(
        Py4JJavaError, match="already exists"
    ):
        patch.setattr(TokenTotals, "_versions", lambda _: [])
        totals.commit(2, deltas_df)
    assert totals.read().collect() == [("web", "en", "v1", -1, -5)]


def test_empty_input_produces_no_totals(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    assert totals.commit(
        0,
        insert_deltas(
            count_tokens(
                table(spark, [], DOCUMENT_SCHEMA), tokenizer_file(BYTE_TOKENIZER)
            )
        ),
    )
    assert totals.read().collect() == []
