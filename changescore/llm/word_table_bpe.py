"""Byte-pair encoding using a lookup table of distinct words, and join-based decoding.

Texts are split into words, and each distinct word in the corpus is encoded once. Joining one row
per word occurrence would shuffle several times the corpus size and skew on frequent words such as
"the". Instead, each *block* of documents is dictionary-encoded: it stores its distinct words once
and references them by index (*slot*). Only these dictionaries are joined with the word table. The
slots are then used to assemble the token IDs in document order.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, struct, to_json, when

from changescore.llm.arrays import (
    binary_column,
    lengths_to_bounds,
    concat_binary,
    flat_values,
    list_column,
)
from changescore.llm.corpus import (
    estimate_partition_count,
    configure_session,
    materialize,
    materialize_bucketed,
    count_text_bytes,
    select_texts,
)
from changescore.llm.tokenizing import ID_TYPE, TextEncoder, WordIndex, byte_alphabet

BLOCK_BYTES = 192 << 20
BLOCK_WORDS = 1_500_000
MAX_VOCABULARY = 2_000_000

# One row per document batch: its block, the words it adds to the block's dictionary starting at
# `first_slot`, each document's word count, and all word slots compressed into a single value.
_BATCH_SCHEMA = """
    block bigint, opens_block boolean, first_slot int, new_words array<binary>,
    doc_ids array<bigint>, word_counts array<int>, slots binary
"""
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, id_bytes binary"
_OUTPUT_BATCH_ROWS = 64
_BLOCKS_READ_AHEAD = 3
_BUCKETS_PER_BLOCK = 4
_MAX_BUCKETS = 100_000
# Encoding and decoding in one task uses two workers per core. Make malloc return large freed
# buffers to the OS; otherwise each worker retains the peak memory of all the stages it has run.
_WORKER_ENVIRONMENT = {"MALLOC_MMAP_THRESHOLD_": str(512 << 10)}


def build_word_table(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each distinct word in the documents, as binary, with its token IDs in `id_bytes`."""
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))

    def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = encoder.value.split(batch["text"])
            yield pa.record_batch({"word": words.unique()})

    return _encode_words(
        select_texts(documents).mapInArrow(split_words, "word binary").distinct(),
        encoder,
    )


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    block_bytes: int = BLOCK_BYTES,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Tokenize each row's full text and return its doc_id and token IDs as `ids` and `id_bytes`.

    The IDs match the `tokenizers` library's output without added special tokens. A block ends at
    `block_bytes` of text or `block_words` distinct words, which bounds memory use per task.

    Null or empty text produces no IDs. Every row is encoded, including rows with a null or
    duplicate doc_id. Other columns are ignored. Empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    spark.sparkContext.environment.update(_WORKER_ENVIRONMENT)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_file))
    num_partitions = estimate_partition_count(
        spark, count_text_bytes(texts), block_bytes
    )

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _index_batches(batches, encoder.value, block_bytes, block_words)

    num_buckets = min(_BUCKETS_PER_BLOCK * num_partitions, _MAX_BUCKETS)
    indexed = texts.coalesce(num_partitions).mapInArrow(index_words, _BATCH_SCHEMA)
    batches = materialize_bucketed(indexed, "slots", "block", num_buckets)

    word_slots = batches.selectExpr(
        "block", "first_slot", "posexplode(new_words) AS (place, word)"
    )
    word_slots = word_slots.selectExpr("word", "block", "first_slot + place AS slot")
    distinct_words = (
        word_slots.select("word").repartition(num_buckets, "word").distinct()
    )
    word_table = materialize_bucketed(
        _encode_words(distinct_words, encoder), "word-table", "word", num_buckets
    )
    encoded_slots = word_slots.join(word_table, "word").drop("word")
    by_block = materialize(encoded_slots, "block-ids").groupBy("block")
    lookups = by_block.applyInArrow(
        _build_slot_lookup, "block bigint, word_ids binary, id_counts binary"
    )
    # The slots are by far the largest part and are bucketed by block, so they are not shuffled.
    joined = batches.drop("first_slot", "new_words").join(
        lookups.hint("merge"), "block"
    )
    first_batch_columns = {
        name: when(col("opens_block"), col(name)) for name in ("word_ids", "id_counts")
    }
    return joined.withColumns(first_batch_columns).mapInArrow(
        _resolve_slots, _ENCODED_SCHEMA
    )


def build_piece_table(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Map each token ID of a byte-level tokenizer to its `piece`, the bytes it decodes to."""
    encoder = TextEncoder(tokenizer_file)
    if not encoder.decodes_bytes:
        raise ValueError(f"{tokenizer_file} has no byte-level decoder")
    vocabulary = encoder.tokenizer.get_vocab()
    if len(vocabulary) > MAX_VOCABULARY:
        raise ValueError(f"more than {MAX_VOCABULARY} pieces are too many to broadcast")
    char_to_byte = {character: byte for byte, character in enumerate(byte_alphabet())}

    def decode_token(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": list(map(decode_token, vocabulary))})
    )


def decode_documents(
    encoded: DataFrame, tokenizer_file: str, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the `ids` array column into `text`, passing through `keep_columns`.

    Each token ID is joined to its piece. The vocabulary is broadcast, so a document's pieces stay
    contiguous and ordered and can be concatenated without a shuffle. As in the `tokenizers`
    library, special tokens are decoded literally, unknown and null IDs are skipped, and invalid
    UTF-8 becomes replacement characters. A null or empty array produces an empty string. Each row
    is decoded independently.
    """
    pieces = broadcast(
        build_piece_table(configure_session(encoded.sparkSession), tokenizer_file)
    )
    passthrough = to_json(struct(*keep_columns)).alias("kept")
    tokens = encoded.select("ids", passthrough).selectExpr(
        "kept", "posexplode_outer(ids) AS (place, id)"
    )
    # Every column of every row sent to Python adds serialization cost. Pack the passthrough columns
    # into one value and send it only with the first piece, where it also marks the document start.
    start_marker = expr("if(coalesce(place, 0) = 0, kept, NULL) AS kept")
    token_pieces = tokens.join(pieces, "id", "left").select(start_marker, "piece")
    decoded = token_pieces.mapInArrow(_decode_pieces, "kept string, text string")
    deserialized = from_json("kept", encoded.select(*keep_columns).schema).alias("kept")
    return decoded.select(deserialized, "text").select("kept.*", "text")


def _encode_words(words: DataFrame, encoder: Broadcast) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "id_bytes", encoder.value.encode_words(batch["word"])
            )
        encoder.value.unload()

    return words.mapInArrow(encode_partition, "word binary, id_bytes binary")


def _index_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    block_bytes: int,
    block_words: int,
) -> Iterator[pa.RecordBatch]:
    index, bytes_in_block = None, 0
    for batch in batches:
        opens_block = (
            index is None
            or bytes_in_block >= block_bytes
            or len(index.words) >= block_words
        )
        if opens_block:
            index = WordIndex()
            bytes_in_block = 0
            block_id = uuid.uuid4().int % (1 << 62)
        words, bounds = encoder.split(batch["text"])
        slots, new_words = index.add(words)
        bytes_in_block += words.total_values_length
        yield pa.record_batch(
            {
                "block": [block_id],
                "opens_block": [opens_block],
                "first_slot": pa.array([len(index.words) - len(new_words)], pa.int32()),
                "new_words": list_column(new_words, [0, len(new_words)]),
                "doc_ids": list_column(batch["doc_id"], [0, len(batch)]),
                "word_counts": list_column(
                    np.diff(bounds).astype(np.int32), [0, len(batch)]
                ),
                "slots": [_compress_ints(slots)],
            }
        )


def _build_slot_lookup(rows: pa.Table) -> pa.Table:
    """Pack the token IDs of a block's words into a single row, ordered by slot."""
    ids, bounds = flat_values(
        rows["id_bytes"].take(pc.sort_indices(rows["slot"])), ID_TYPE
    )
    packed = {
        "word_ids": [_compress_ints(ids)],
        "id_counts": [_compress_ints(np.diff(bounds))],
    }
    return pa.table({"block": rows["block"][:1], **packed})


def _resolve_slots(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each slot with its word's token IDs.

    Whole blocks are buffered before any output is written. A worker's socket can deadlock if it
    leaves megabytes of input unread while a slow consumer blocks its output.
    """
    batches = (
        batch for record_batch in rows for batch in record_batch.to_struct_array()
    )
    blocks = (list(block) for _, block in groupby(batches, itemgetter("block")))
    for block in chain.from_iterable(batched(blocks, _BLOCKS_READ_AHEAD)):
        yield from _resolve_block_slots(block)


def _resolve_block_slots(
    batches: Sequence[pa.StructScalar],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batch for batch in batches if batch["opens_block"].as_py())
    bounds = lengths_to_bounds(_decompress_ints(first_batch["id_counts"]))
    ids_by_slot = binary_column(_decompress_ints(first_batch["word_ids"]), bounds)
    for batch in batches:
        word_ids = ids_by_slot.take(_decompress_ints(batch["slots"]))
        id_bytes = concat_binary(
            word_ids, lengths_to_bounds(batch["word_counts"].values.to_numpy())
        )
        ids = list_column(*flat_values(id_bytes, "<i4"))
        encoded = pa.table(
            {"doc_id": batch["doc_ids"].values, "ids": ids, "id_bytes": id_bytes}
        )
        yield from encoded.to_batches(_OUTPUT_BATCH_ROWS)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes to shrink small values."""
    planes = (
        values.astype(ID_TYPE, copy=False)
        .view(np.uint8)
        .reshape(-1, ID_TYPE.itemsize)
        .T
    )
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed.as_buffer()), np.uint8)
    return planes.reshape(ID_TYPE.itemsize, -1).T.ravel().view(ID_TYPE)


def _decode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pieces in _rebatch_by_document(batches):
        texts = concat_binary(
            pieces["piece"], np.append(_document_starts(pieces), len(pieces))
        ).tolist()
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        yield pa.record_batch({"kept": pieces["kept"].drop_null(), "text": decoded})


def _document_starts(pieces: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(pieces["kept"].is_valid().to_numpy(zero_copy_only=False))


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch token pieces so that no document spans multiple batches."""
    pending = []
    for batch in batches:
        doc_starts = _document_starts(batch)
        if len(doc_starts):
            yield pa.concat_batches([*pending, batch.slice(0, doc_starts[-1])])
            pending, batch = [], batch.slice(doc_starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
