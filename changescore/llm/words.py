"""Split batches of text into words and compute 64-bit hashes of words and word n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from changescore.llm.arrays import flat_values, concat_ranges

_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# The odd multipliers of the SplitMix64 generator.
_STEP, _SPREAD, _FINISH = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words from `bounds[t]` to
    `bounds[t + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split a text column into words. The column must not contain nulls."""
        data, text_bounds = flat_values(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word in vectorized 8-byte steps, falling back to xxHash for long words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        length_hashes = _mix_bits(
            np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64) + np.uint64(seed << 32)
        )
        hashes = length_hashes[np.minimum(lengths, _LONG_WORD_BYTES)]
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            chunks = uint64_view[self.starts[pending] + offset]
            chunks &= _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = _mix_bits(chunks ^ hashes[pending])
            pending = np.flatnonzero(lengths > offset + 8)
        for word_index in pending:
            content = self.data[self.starts[word_index] : self.ends[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(content, seed)
        return hashes


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start indices of all windows of `length` words that do not cross `bounds`."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` words by repeatedly doubling the window size."""
    hashes, window_size = word_hashes, 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes[:-step] * _STEP
        combined += hashes[step:]
        hashes = _mix_bits(combined)
        window_size = window_size + step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    for shift, multiplier in ((30, _SPREAD), (27, _FINISH)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
