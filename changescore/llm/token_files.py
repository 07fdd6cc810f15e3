"""A binary store of token ids with efficient random access to individual documents.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so all
frames share one dictionary trained on the corpus. A store is a folder containing:

- `dictionary.zstd`: the compression dictionary.
- `format.json`: the dictionary's SHA-256, the bytes per id (2 if the vocabulary fits), the
  tokenizer version and the end-of-document token id.
- `data/*.tokens`: shards, whose names sort in document order. Each contains `MAGIC`, the dictionary
  hash, and frames of little-endian ids.
- `index/`: Parquet with each document's shard, frame offset, frame size and token count.
- `shards/`: Parquet with each shard's global token offset. Written last.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, xxhash64

from changescore.llm import files
from changescore.llm.arrays import binary_column, lengths_to_bounds
from changescore.llm.corpus import hash_sample, configure_session, select_texts
from changescore.llm.tokenizing import ID_TYPE, TextEncoder

MAGIC = b"TOKENS\x00\x01"
INDEX_SCHEMA = """
    doc_id bigint, shard string, offset bigint, size bigint, start_in_shard bigint, n_tokens bigint
"""
_INDEX_TYPE = pa.struct(
    {"doc_id": pa.int64(), "shard": pa.string()}
    | dict.fromkeys(["offset", "size", "start_in_shard", "n_tokens"], pa.int64())
)
_SAMPLE_CHARACTERS = 4000
_INDEX_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class _Codec:
    """The settings needed to compress and decompress a store's frames."""

    dictionary: bytes
    id_width: int

    @property
    def digest(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    @property
    def header(self) -> bytes:
        return MAGIC + self.digest

    @property
    def id_type(self) -> str:
        return f"<u{self.id_width}"

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    shard_bytes: int = 256 << 20,
    level: int = 3,
    dictionary_bytes: int = 64 << 10,
    sample_size: int = 1000,
) -> None:
    """Tokenize all documents and write them to a new store in ascending doc_id order.

    The dictionary is trained on the prefixes of about `sample_size` documents and affects only the
    size of the store. It is empty if the corpus is too small to train on. Shards from failed task
    attempts are never indexed. Raises an error if the folder already contains a store.

    Null or empty text is stored as just `end_id`. Every row is stored: null doc_ids sort first, and
    rows that share a doc_id are ordered by a hash of their text. Other columns are ignored. Empty
    input produces an empty store.
    """
    spark = documents.sparkSession
    uri = files.resolve_uri(spark, folder)
    texts_df = select_texts(documents)
    encoder = TextEncoder(tokenizer_file)
    id_width = (
        2 if max(end_id or 0, *encoder.tokenizer.get_vocab().values()) < 1 << 16 else 4
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    samples = _serialized_sample(
        texts_df, broadcast_encoder, end_id, id_width, sample_size
    )
    codec = _Codec(_train_dictionary(samples, dictionary_bytes, level), id_width)

    def encode_frames(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, bytes]]:
        compressor = codec.compressor(level)
        for batch in batches:
            ids, bounds = broadcast_encoder.value.encode(batch["text"], end_id)
            ids = ids.astype(codec.id_type)
            for doc_id, (start, end) in zip(
                batch["doc_id"].tolist(), pairwise(bounds.tolist())
            ):
                yield doc_id, end - start, compressor.compress(ids[start:end].tobytes())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_shards(
            encode_frames(batches), f"{uri}/data", codec.header, shard_bytes
        )
        for chunk in batched(entries, _INDEX_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _INDEX_TYPE))

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    _write_format(uri, codec, encoder.version, end_id)
    _shard_starts(_read_index(spark, folder)).write.parquet(f"{folder}/shards")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: doc_id, start (global token offset), n_tokens, shard, offset and size."""
    shards_df = spark.read.parquet(f"{folder}/shards").select("shard", "start")
    index_df = _read_index(spark, folder).join(shards_df, "shard")
    start = (col("start") + col("start_in_shard")).alias("start")
    return index_df.select("doc_id", start, "n_tokens", "shard", "offset", "size")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read a store's documents, optionally filtered to those whose doc_id is in `doc_ids`.

    Returns doc_id, start, n_tokens and id_bytes. Only the requested frames are fetched. Raises an
    error if a shard was written with a different dictionary or a frame fails its checksum.
    """
    uri = files.resolve_uri(configure_session(spark), folder)
    codec = _read_format(uri)
    index_df = read_token_index(spark, folder)
    if doc_ids is not None:
        index_df = index_df.join(doc_ids.select("doc_id"), "doc_id", "semi")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy() * ID_TYPE.itemsize
            for chunk in files.split_batch_by_size(batch, sizes.tolist()):
                yield _read_frames(chunk, f"{uri}/data", codec)

    sorted_df = index_df.repartition("shard").sortWithinPartitions("shard", "offset")
    schema = "doc_id bigint, start bigint, n_tokens bigint, id_bytes binary"
    return sorted_df.mapInArrow(read_partition, schema)


def _serialized_sample(
    texts_df: DataFrame,
    encoder: Broadcast,
    end_id: int | None,
    id_width: int,
    size: int,
) -> list[bytes]:
    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = encoder.value.encode(batch["opening"], end_id)
            yield pa.record_batch(
                {"ids": binary_column(ids.astype(f"<u{id_width}"), bounds)}
            )

    sample_df = hash_sample(texts_df, "doc_id", size, texts_df.count())
    prefixes_df = sample_df.select(
        substring("text", 1, _SAMPLE_CHARACTERS).alias("opening")
    )
    serialized_df = prefixes_df.mapInArrow(serialize_partition, "ids binary")
    return [
        bytes(row.ids) for row in serialized_df.orderBy(xxhash64("ids")).take(2 * size)
    ]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shards(
    frames: Iterator[tuple[int, int, bytes]], uri: str, header: bytes, shard_bytes: int
) -> Iterator[tuple]:
    """Write frames and yield their index entries, rolling over to a new shard at `shard_bytes`."""
    for shard_number, first_record in zip(count(), frames):
        shard_name = files.task_file_name(shard_number, ".tokens")
        with files.create_file(f"{uri}/{shard_name}") as file:
            byte_offset, token_offset = file.write(header), 0
            for doc_id, n_tokens, frame in chain([first_record], frames):
                yield doc_id, shard_name, byte_offset, len(
                    frame
                ), token_offset, n_tokens
                byte_offset += file.write(frame)
                token_offset += n_tokens
                if byte_offset >= shard_bytes:
                    break


def _read_frames(entries: pa.RecordBatch, uri: str, codec: _Codec) -> pa.RecordBatch:
    shards = [f"{uri}/{name}" for name in entries["shard"].tolist()]
    header = codec.header
    for shard in set(shards):
        with files.open_file(shard) as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{shard} was not written with this store's dictionary"
                )
    frames = files.read_ranges(
        zip(shards, entries["offset"].tolist(), entries["size"].tolist())
    )
    payloads = list(map(codec.decompressor().decompress, frames))
    n_tokens = np.array(
        [len(payload) // codec.id_width for payload in payloads], np.int64
    )
    ids = np.frombuffer(b"".join(payloads), codec.id_type).astype(ID_TYPE)
    batch = entries.select(["doc_id", "start"]).append_column(
        "n_tokens", pa.array(n_tokens)
    )
    return batch.append_column(
        "id_bytes", binary_column(ids, lengths_to_bounds(n_tokens))
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _shard_starts(index_df: DataFrame) -> DataFrame:
    """Compute each shard's token offset. The unpartitioned window has only one row per shard."""
    shards_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards_df.withColumn("start", running_total - col("n_tokens"))


def _write_format(
    uri: str, codec: _Codec, tokenizer_version: str, end_id: int | None
) -> None:
    metadata = {
        "dictionary_sha256": codec.digest.hex(),
        "id_width": codec.id_width,
        "tokenizer": tokenizer_version,
        "end_id": end_id,
    }
    with files.create_file(f"{uri}/dictionary.zstd") as file:
        file.write(codec.dictionary)
    with files.create_file(f"{uri}/format.json") as file:
        file.write(json.dumps(metadata, indent=2).encode())


def _read_format(uri: str) -> _Codec:
    with files.open_file(f"{uri}/format.json") as file:
        metadata = json.loads(file.read())
    with files.open_file(f"{uri}/dictionary.zstd") as file:
        codec = _Codec(file.read(), metadata["id_width"])
    if codec.digest.hex() != metadata["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {uri} is not the one that the store was written with"
        )
    return codec
