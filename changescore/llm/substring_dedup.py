"""Exact substring deduplication using word windows that double in length at each level.

A window can only be a duplicate if all of its shorter sub-windows are. The first level counts short
windows across the whole corpus and keeps only the spans covered by duplicates. Each subsequent
level counts windows of twice the length within those candidate spans, until the target length is
reached or no candidates remain.

A hash collision at a lower level only produces an extra candidate, so those levels, which process
most of the text, shuffle four bytes per window. The final level compares 96 bits plus the bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from changescore.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    list_column,
    concat_ranges,
    run_bounds,
)
from changescore.llm.corpus import deduplicate_by_id, materialize, select_texts
from changescore.llm.frequencies import BLOCK_BYTES, with_frequencies
from changescore.llm.words import Words, window_hashes, window_starts

# Shorter windows repeat too often in ordinary prose to prune any candidates.
MIN_WINDOW = 8

# A document's spans: the start offset and length of each, measured in words.
_SPANS = "span_starts array<bigint>, span_lengths array<bigint>"
_CANDIDATE_SCHEMA = f"doc_id bigint, text string, {_SPANS}"
_CLEANED_SCHEMA = (
    f"doc_id bigint, text string, n_words bigint, n_removed bigint, {_SPANS}"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared without normalization.
    Returns one row per document: doc_id, text, n_words, n_removed, and the removed spans as
    span_starts and span_lengths, measured in words. Texts without duplicates are unchanged; in the
    others, every remaining word except the last keeps its original trailing whitespace.

    Null text is treated as empty, and texts shorter than the window are unchanged. Texts are never
    truncated for the search. Rows with a null doc_id are dropped, and rows that share a doc_id are
    deduplicated, keeping the greatest text. All input columns except text are passed through in the
    `details` struct to avoid name collisions. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    details_col = struct("*").dropFields("text").alias("details")
    deduplicated_df = deduplicate_by_id(select_texts(documents, details_col), "doc_id")
    *_, (_, spans_df) = _iter_levels(
        deduplicated_df.drop("details"), level_lengths(window), window, block_bytes
    )

    def clean_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, batches)

    joined_df = deduplicated_df.join(spans_df.drop("text"), "doc_id", "left")
    schema = StructType.fromDDL(_CLEANED_SCHEMA)
    return joined_df.mapInArrow(
        clean_partition, schema.add(joined_df.schema["details"])
    )


def profile_repeats(
    documents: DataFrame, min_window: int = MIN_WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the words that each window length would remove, to help choose a window.

    Lengths double from `min_window` until no duplicates remain. Returns window, doc_id and
    n_removed for affected documents. Edge cases are handled as in `remove_repeated_passages`.
    """
    texts_df = deduplicate_by_id(select_texts(documents), "doc_id")
    lengths = (min_window << level for level in count())
    n_removed = expr(
        "aggregate(span_lengths, 0L, (total, more) -> total + more) AS n_removed"
    )
    profile_df = None
    for length, spans_df in _iter_levels(texts_df, lengths, min_window, block_bytes):
        level_df = spans_df.select(lit(length).alias("window"), "doc_id", n_removed)
        profile_df = level_df if profile_df is None else profile_df.union(level_df)
    return profile_df


def level_lengths(window: int) -> list[int]:
    """Return the window length of each level, doubling up to `window`, e.g. 9, 18 and 35."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= MIN_WINDOW:
        lengths.insert(0, half)
    return lengths


def _iter_levels(
    texts_df: DataFrame, lengths: Iterable[int], window: int, block_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with the candidate spans and their text, for documents that have any."""
    candidates_df = texts_df
    for length in lengths:
        block_factory = partial(_LevelBlock, length=length, window=window)
        matches_df = with_frequencies(
            candidates_df, block_factory, _CANDIDATE_SCHEMA, block_bytes
        )
        candidates_df = materialize(matches_df, f"repeats-{length}")
        yield length, candidates_df
        if candidates_df.isEmpty():
            return


class _LevelBlock:
    """Runs one level on a block of full texts or their remaining candidate spans."""

    def __init__(self, rows: pa.Table, length: int, window: int):
        self.doc_ids = rows["doc_id"]
        self.length = length
        self.window = window
        self.words = Words.of(rows["text"])
        if "span_starts" in rows.column_names:
            self.owners, self.origins, lengths = _flatten_spans(rows)
        else:
            self.owners = np.arange(len(rows))
            self.origins = np.zeros(len(rows), np.int64)
            lengths = np.diff(self.words.bounds)
        self.bounds = lengths_to_bounds(lengths)
        self.starts = window_starts(self.bounds, length)

    def fingerprints(self) -> list[np.ndarray]:
        seeds = range(1 if self.length < self.window else 2)
        return [
            window_hashes(self.words.hashes(seed), self.length)[self.starts]
            for seed in seeds
        ]

    def result(self, magnitudes: np.ndarray) -> pa.Table:
        starts, lengths = self._covered(self.starts[magnitudes > 0])
        span_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        starts_in_doc = self.origins[span_indices] + starts - self.bounds[span_indices]
        spans_per_doc = np.bincount(
            self.owners[span_indices], minlength=len(self.doc_ids)
        )
        candidates = {
            "doc_id": self.doc_ids,
            "text": _rebuild_texts(
                self.words, _coverage_mask(self.words, starts, lengths)
            ),
            "span_starts": list_column(starts_in_doc, lengths_to_bounds(spans_per_doc)),
            "span_lengths": list_column(lengths, lengths_to_bounds(spans_per_doc)),
        }
        return pa.table(candidates).filter(spans_per_doc > 0)

    def _covered(self, repeat_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of repeated windows covering at least `window` words into disjoint spans."""
        span_indices = np.searchsorted(self.bounds, repeat_starts, side="right")
        runs = run_bounds(repeat_starts - np.arange(len(repeat_starts)), span_indices)
        starts = repeat_starts[runs[:-1]]
        ends = repeat_starts[runs[1:] - 1] + self.length
        is_long_enough = ends - starts >= self.window
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        is_disjoint = np.ones(len(starts) + 1, bool)
        is_disjoint[1:-1] = starts[1:] >= ends[:-1]
        starts = starts[is_disjoint[:-1]]
        ends = ends[is_disjoint[1:]]
        return starts, ends - starts


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    row_indices, starts_in_doc, lengths = _flatten_spans(rows)
    keep_mask = ~_coverage_mask(
        words, words.bounds[row_indices] + starts_in_doc, lengths
    )
    span_bounds = lengths_to_bounds(np.bincount(row_indices, minlength=len(rows)))
    n_removed = np.diff(lengths_to_bounds(lengths)[span_bounds])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "text": pc.if_else(
                n_removed > 0, _rebuild_texts(words, keep_mask), rows["text"]
            ),
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "span_starts": list_column(starts_in_doc, span_bounds),
            "span_lengths": list_column(lengths, span_bounds),
            "details": rows["details"],
        }
    )


def _flatten_spans(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index, start offset and length of every span."""
    starts = rows["span_starts"]
    lengths = rows["span_lengths"]
    counts = pc.list_value_length(starts).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(rows)), counts)
    return [
        row_indices,
        pc.list_flatten(starts).to_numpy(),
        pc.list_flatten(lengths).to_numpy(),
    ]


def _coverage_mask(words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    mask[concat_ranges(starts, lengths)] = True
    return mask


def _rebuild_texts(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild each text from the selected words, keeping the whitespace after all but the last."""
    selected_bounds = lengths_to_bounds(keep_mask)[words.bounds]
    selected_indices = np.flatnonzero(keep_mask)
    ends = np.append(words.starts, len(words.data))[selected_indices + 1]
    last_word_indices = selected_bounds[1:][np.diff(selected_bounds) > 0] - 1
    ends[last_word_indices] = words.ends[selected_indices[last_word_indices]]
    starts = words.starts[selected_indices]
    edges = np.column_stack([starts, ends]).ravel()
    segment_mask = np.arange(len(edges) + 1) % 2 == 1
    byte_mask = np.repeat(
        segment_mask, np.diff(edges, prepend=0, append=len(words.data))
    )
    texts = binary_column(
        words.data[byte_mask], lengths_to_bounds(ends - starts)[selected_bounds]
    )
    return texts.view(pa.string())
