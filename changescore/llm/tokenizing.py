"""Text tokenization using the `tokenizers` library, with a per-word cache.

The library spends most of its time re-encoding words it has already seen. Texts are therefore split
at boundaries that no token can cross, and only uncached words are passed to it. The resulting ids
are identical to those from encoding the whole text.

Token ids are serialized as *id bytes*: little-endian unsigned 32-bit integers in one binary value.
"""

import hashlib
import json
import os
import re
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changescore.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    concat_binary,
    flat_values,
)

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 2_000_000

# Words end where a whitespace run starts with an ASCII byte, and between a letter and punctuation.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f"
_PUNCTUATION = ".,;:!?"
_WORD_END = re.compile(f"[{_WHITE_SPACE}{_PUNCTUATION}]")

# Tokenizer pipeline steps that are known never to look across these word boundaries.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_KEEPING_PRE_TOKENIZERS = [_BYTE_LEVEL | {"use_regex": True}]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _LETTER_RUNS},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_LOWER_CASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWER_CASE,
]
# Words of Latin-1 letters, which those steps never split and change only by lowercasing.
_PLAIN_WORD = "^ ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+$"
_WORDS_PER_CALL = 500


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@cache
def byte_alphabet() -> str:
    """Return the byte-to-character mapping of a byte-level vocabulary, indexed by byte value.

    Visible Latin-1 characters map to themselves, and the remaining bytes map to consecutive code
    points starting at 256.
    """
    extra_code_points = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != 0x20 for byte in range(256))
    return "".join(
        chr(byte if is_visible else next(extra_code_points))
        for byte, is_visible in enumerate(visible)
    )


class WordIndex:
    """Dictionary-encodes words across batches, assigning indices in order of first appearance."""

    def __init__(self):
        self.words = pa.array([], pa.binary())

    def add(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Add a batch of words and return each word's index and the newly added words."""
        encoded = pc.dictionary_encode(words)
        # Hashing the batch and probing it with all known words is cheaper than the reverse.
        batch_positions = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        known_indices = np.flatnonzero(batch_positions >= 0)
        word_indices = np.full(len(encoded.dictionary), -1, np.int32)
        word_indices[batch_positions[known_indices]] = known_indices
        new_positions = np.flatnonzero(word_indices < 0)
        word_indices[new_positions] = len(self.words) + np.arange(len(new_positions))
        new_words = encoded.dictionary.take(new_positions)
        self.words = pa.concat_arrays([self.words, new_words])
        return word_indices[encoded.indices.to_numpy()], new_words


class TextEncoder:
    """Encodes text with a tokenizer file, without truncation, padding or added special tokens.

    Intended to be broadcast: only the file's content (a few megabytes) is sent, and each worker
    reuses one copy across its tasks, caching the ids of up to `CACHED_WORDS` words. If any pipeline
    step is not known to respect word boundaries, each text is encoded as a single word.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(self.definition.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:12]}"
        config = json.loads(self.definition)
        normalizers = _flatten_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        self.works_by_word = (
            pre_tokenizers
            in (_SPACE_KEEPING_PRE_TOKENIZERS, _SPACE_DROPPING_PRE_TOKENIZERS)
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and all(map(_is_word_internal_token, config["added_tokens"]))
            and not config["model"].get("dropout")
        )
        self.decodes_bytes = (config["decoder"] or {}).get("type") == "ByteLevel"
        self._drops_space = pre_tokenizers == _SPACE_DROPPING_PRE_TOKENIZERS
        self._lowers = _LOWER_CASE in normalizers
        self._index = WordIndex()
        self._word_ids = pa.array([], pa.binary())

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying `Tokenizer`, loaded lazily."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def unload(self) -> None:
        """Release the underlying tokenizer's memory. It is reloaded on next use."""
        vars(self).pop("tokenizer", None)
        pa.system_memory_pool().release_unused()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable words; return the words and per-text bounds."""
        data, bounds = flat_values(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.works_by_word:
            offsets = np.flatnonzero(data[2:] <= ord(max(_PUNCTUATION))) + 2
            byte_classes, can_split = _build_word_boundary_tables()
            is_boundary[offsets] = can_split[
                byte_classes[data[offsets]], data[offsets - 2], data[offsets - 1]
            ]
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return binary_column(data, split_offsets), np.searchsorted(
            split_offsets, bounds
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text bounds, appending `end_id` to each text if given."""
        if self.works_by_word:
            words, word_bounds = self.split(texts)
            id_bytes = concat_binary(self._remembered(words), word_bounds)
        else:
            id_bytes = self.encode_words(texts)
        ids, bounds = flat_values(id_bytes, ID_TYPE)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the id bytes of each word. Invalid UTF-8 is decoded as replacement characters."""
        words = words.cast(pa.binary())
        if not self.works_by_word:
            return self._through_all_steps(words)
        is_plain = pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD)
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_ids = self._through_the_model(words.filter(is_plain).view(pa.string()))
        other_ids = self._through_all_steps(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self._word_ids) > CACHED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            self._index.words = self._index.words[: CACHED_WORDS // 2]
            self._word_ids = self._word_ids[: CACHED_WORDS // 2]
        word_indices, new_words = self._index.add(words)
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self.encode_words(new_words)]
        )
        return self._word_ids.take(word_indices)

    def _through_the_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the model, using vectorized preprocessing."""
        if self._drops_space:
            words = pc.ascii_ltrim_whitespace(words)
        if self._lowers:
            words = pc.utf8_lower(words)
        data, bounds = flat_values(words)
        alphabet = np.frombuffer(byte_alphabet().encode("utf-16-le"), "<u2")
        byte_level_text = (
            np.insert(alphabet[data], bounds[1:], 0x20).tobytes().decode("utf-16-le")
        )
        ids, ends = [], [0]
        for tokens in map(self.tokenizer.model.tokenize, byte_level_text.split()):
            ids += [token.id for token in tokens]
            ends.append(len(ids))
        return binary_column(np.array(ids, ID_TYPE), np.array(ends))

    def _through_all_steps(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        step = _WORDS_PER_CALL if self.works_by_word else 1
        for start in range(0, len(words), step):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + step].tolist()
            ]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                binary_column(
                    np.array(encoding.ids, ID_TYPE), lengths_to_bounds(lengths)
                )
            )
        return pa.concat_arrays(chunks)


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    if step is None:
        return []
    return step[sequence_key] if step["type"] == "Sequence" else [step]


def _is_word_internal_token(added: dict) -> bool:
    """Return whether an added token only matches within one word, and never within a plain word."""
    content = added["content"]
    uses_context = (
        added["lstrip"]
        or added["rstrip"]
        or added["single_word"]
        or added["normalized"]
    )
    return not (uses_context or content.isalpha() or _WORD_END.search(content))


@cache
def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookups for each byte's class and whether it starts a word, given the previous two."""
    other, space, punctuation = range(3)
    byte_classes = np.full(256, other, np.uint8)
    byte_classes[list(b"\t\n\v\f\r ")] = space
    byte_classes[list(_PUNCTUATION.encode())] = punctuation
    can_split = np.zeros((3, 256, 256), bool)
    can_split[space] = True
    characters = "".join(map(chr, range(ord(max(_WHITE_SPACE)) + 1)))
    for byte_class, preceding_chars, is_boundary in (
        (space, _WHITE_SPACE, False),
        (punctuation, _LETTERS, True),
    ):
        for character in re.findall(f"[{preceding_chars}]", characters):
            can_split[byte_class, ..., *character.encode()[-2:]] = is_boundary
    return byte_classes, can_split
