"""Tests that per-word encoding produces the same token IDs as full-text encoding."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changescore.llm import tokenizing
from changescore.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from changescore.llm.tokenizing import TextEncoder, tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2000\u2028\u3000.,;!'aZé×ÿŁſİΣ1\u0301語🙂",
    "'s",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(
        pa.array([text or "" for text in texts], pa.string()), end_id
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_tokenizer(name):
    encoder = TextEncoder(tokenizer_file(name))
    assert encoder.works_by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS, 7) == [
        [*reference_token_ids(name, text), 7] for text in EDGE_CASE_TEXTS
    ]
    latin_texts = [f"{chr(code)} a{chr(code)}b {chr(code)}." for code in range(0x200)]
    assert encode_texts(encoder, latin_texts) == [
        reference_token_ids(name, text) for text in latin_texts
    ]

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXT_STRATEGY, max_size=5))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(name, text) for text in texts
        ]

    assert_matches_reference()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 4)
    encoder = TextEncoder(tokenizer_file(BYTE_TOKENIZER))
    for text in EDGE_CASE_TEXTS * 2:
        assert encode_texts(encoder, [text]) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    encoder = TextEncoder(str(tmp_path / "spaced.json"))
    assert not encoder.works_by_word
    expected = [encoder.tokenizer.encode(text or "").ids for text in EDGE_CASE_TEXTS]
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == expected
