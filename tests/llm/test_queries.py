"""Tests for the predefined queries and the corpus pipeline on sample and synthetic data."""

import base64
import hashlib
import struct
import zlib
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from changescore.llm import queries, queries_sql
from changescore.llm.corpus import DOCUMENT_SCHEMA, materialize
from changescore.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import (
    reference_token_ids,
    generate_words,
    table,
    unpack_token_ids,
)
from tests.llm.test_jaccard_join import (
    reference_similar_pairs,
    shingles,
    reference_connected_components,
)
from tests.llm.test_nearest_neighbours import exact_neighbours


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return sample_dir.replace("sf0.01", "sf0.001")


def read_column_by_key(data_dir, table_name, key_col, value_col):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_passages, queries_sql.WORDS_LEFT_BY_REPEATED_PASSAGES),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES_AND_VERDICTS),
    ],
    ids=["passages", "quality"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        assert sorted(query(spark, small_dir).collect()) == sorted(
            connection.execute(sql).fetchall()
        )


def test_token_checksums_match_reference_tokenizer(spark, small_dir):
    expected_stored = []
    expected_round_trips = []
    expected_pieces = []
    start = 0
    for doc_id, text in read_column_by_key(
        small_dir, "documents", "doc_id", "text"
    ).items():
        ids = reference_token_ids(WORD_TOKENIZER, text)
        expected_stored.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 1])))
        )
        start += len(ids) + 1
        for offset in range(0, len(ids) + 1, 2048):
            piece = [*ids, 0][offset : offset + 2048]
            expected_pieces.append(
                (
                    doc_id,
                    offset // 2048,
                    offset,
                    len(piece),
                    zlib.crc32(pack_token_ids(piece)),
                )
            )
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected_round_trips.append((doc_id, len(ids), *digests))
    assert (
        sorted(queries.stored_token_ids(spark, small_dir).collect()) == expected_stored
    )
    assert (
        sorted(queries.bpe_round_trip(spark, small_dir).collect())
        == expected_round_trips
    )
    assert (
        sorted(row[:5] for row in queries.packed_pieces(spark, small_dir).collect())
        == expected_pieces
    )


def test_near_duplicate_components_match_brute_force(spark, small_dir):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    doc_ids = list(texts)
    shingle_sets = [shingles(text, 3) for text in texts.values()]
    labels = reference_connected_components(
        len(shingle_sets), reference_similar_pairs(shingle_sets, 90)
    )
    expected = [
        (doc_id, len(shingle_set), doc_ids[label])
        for doc_id, shingle_set, label in zip(doc_ids, shingle_sets, labels)
    ]
    assert (
        sorted(queries.near_duplicate_components(spark, small_dir).collect())
        == expected
    )


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, sample_dir):
    embeddings = read_column_by_key(sample_dir, "embeddings", "vec_id", "embedding")
    vec_ids = list(embeddings)
    vectors = np.array(list(embeddings.values()))
    query_indices = [i for i, vec_id in enumerate(vec_ids) if vec_id % 20 == 0]
    expected = {
        (vec_ids[query_idx], vec_ids[neighbour_idx])
        for query_idx in query_indices
        for neighbour_idx in exact_neighbours(vectors, query_idx, 20)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_archived_pages_match_source_lengths_and_digests(spark, small_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_column_by_key(
            small_dir, "pages", "page_id", "html"
        ).items()
    }
    assert sorted(
        row[:3] for row in queries.archived_pages(spark, small_dir).collect()
    ) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    ]


def test_pipeline_stages_filter_deduplicate_and_pack_documents(spark):
    rng = Random(0)
    clean_text, original, passage, prefix, suffix = (
        " ".join(generate_words(rng, size)) for size in (80, 200, 60, 70, 90)
    )
    texts = {
        1: f"  {clean_text}\n",
        2: original,
        3: original,
        4: f"{original} and a little more",
        5: f"{prefix}\n{passage}",
        6: f"{passage} {suffix}",
        7: passage,
        8: "buy now " * 50,
        9: None,
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == expected_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 1, 2, 3, 4, 5, 6, 7], [1, 2, 5, 6, 7], [1, 2, 5, 6]]

    expected_texts = {1: texts[1], 2: original, 5: prefix, 6: suffix}
    assert sorted(row[:6] for row in docs.collect()) == [
        (doc_id, text, None, "web", len(text), "extra")
        for doc_id, text in expected_texts.items()
    ]
    pieces = {
        row.doc_id: unpack_token_ids(row.id_bytes)
        for row in pack_stage(spark, docs, "").collect()
    }
    assert pieces == {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 0]
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
