"""Tests that the token store returns the exact tokenizer output, in order."""

import json
from itertools import accumulate
from random import Random

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from changescore.llm.queries import WORD_TOKENIZER
from changescore.llm.token_files import (
    MAGIC,
    read_token_files,
    read_token_index,
    write_token_files,
)
from changescore.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_words,
    unpack_token_ids,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(Random(seed), 40)) for seed in range(300)),
]
ROWS = [
    (7 * index - 20, text)
    for index, text in enumerate([*TEXTS, " ".join(TEXTS[12:] * 3)])
]


def write(spark, rows, store_dir, end_id=1, **options):
    write_token_files(
        documents(spark, rows),
        str(store_dir),
        tokenizer_file(WORD_TOKENIZER),
        end_id,
        **options,
    )


def read(spark, store_dir, doc_ids_df=None):
    rows = read_token_files(spark, str(store_dir), doc_ids_df).collect()
    assert all(4 * row.n_tokens == len(row.id_bytes) for row in rows)
    return sorted(
        (row.start, row.doc_id, unpack_token_ids(row.id_bytes)) for row in rows
    )


def expected_tokenized_rows(rows, end_id=1):
    ids = [[*reference_token_ids(WORD_TOKENIZER, text), end_id] for _, text in rows]
    return list(
        zip(accumulate(map(len, ids), initial=0), [doc_id for doc_id, _ in rows], ids)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write(spark, ROWS[::-1], store_dir, shard_bytes=10_000, dictionary_bytes=4096)
    return store_dir


def test_round_trip_preserves_document_order_across_shards(spark, folder):
    assert len(list(folder.glob("data/*.tokens"))) > 2
    assert read(spark, folder) == expected_tokenized_rows(ROWS)


def test_reads_documents_by_id(spark, folder):
    requested_df = documents(
        spark, [ROWS[3], ROWS[200], ROWS[200], (10**9, None), (None, None)]
    )
    assert read(spark, folder, requested_df) == [
        expected_tokenized_rows(ROWS)[3],
        expected_tokenized_rows(ROWS)[200],
    ]


def test_frame_decompresses_independently_and_dictionary_reduces_size(spark, folder):
    doc_id, text = ROWS[100]
    entry = read_token_index(spark, str(folder)).where(f"doc_id = {doc_id}").first()
    frame = (folder / "data" / entry.shard).read_bytes()[
        entry.offset : entry.offset + entry.size
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zstd").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert list(memoryview(serialized).cast("H")) == [
        *reference_token_ids(WORD_TOKENIZER, text),
        1,
    ]
    assert len(frame) < len(zstandard.compress(serialized))


def test_write_fails_if_store_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, ROWS[:1], folder)


def test_stores_null_and_duplicate_ids_with_wide_end_id_and_rejects_dictionary_mismatch(
    spark, tmp_path
):
    rows = [(None, "no id"), (4, "twice"), (4, "twice"), (5, None)]
    write(spark, rows, tmp_path, end_id=70_000)
    assert json.loads((tmp_path / "format.json").read_text())["id_width"] == 4
    assert read(spark, tmp_path) == expected_tokenized_rows(rows, 70_000)
    # Zero out the dictionary hash to simulate a shard from another store.
    shard = next(tmp_path.glob("data/*.tokens"))
    shard.write_bytes(MAGIC + bytes(32) + shard.read_bytes()[len(MAGIC) + 32 :])
    with pytest.raises(
        PythonException, match="not written with this store's dictionary"
    ):
        read(spark, tmp_path)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read(spark, tmp_path) == []
