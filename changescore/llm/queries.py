"""Queries that run each corpus operator on a full table with its production settings.

Results contain checksums instead of text and token ids, so they stay small and can be compared
across runs. Call the operators directly for their full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, regexp_replace, sha2, size, trim

from changescore.llm import web_archives
from changescore.llm.corpus import read_corpus_table, materialize
from changescore.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from changescore.llm.nearest_neighbours import VectorIndex
from changescore.llm.packing import pack_documents
from changescore.llm.quality import BASE_RULES, evaluate_documents
from changescore.llm.substring_dedup import remove_repeated_passages
from changescore.llm.token_files import read_token_files, write_token_files
from changescore.llm.tokenizing import tokenizer_file
from changescore.llm.word_table_bpe import decode_documents, encode_documents
from changescore.workspace import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store with end token id 1, then read the store back.

    Returns one row per document: doc_id, start (the token count of all preceding documents),
    n_tokens and ids_crc32.
    """
    store_dir = output_dir or new_work_dir(spark, "token-files")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, store_dir, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )
    tokens_df = read_token_files(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 35 or more words that occurs more than once in the corpus.

    Returns one row per document: doc_id, n_words, n_removed and kept_sha256 (the hash of the
    remaining words joined by single spaces).
    """
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(regexp_replace("text", r"(?! [^ \t-\r])[ \t-\r]+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode all documents with the byte-level tokenizer, then decode them back to text.

    Returns one row per document: doc_id, n_tokens, ids_sha256 and decoded_sha256.
    """
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    summary_cols = {
        "n_tokens": size("ids").cast("bigint"),
        "ids_sha256": sha2("id_bytes", 256),
    }
    decoded = decode_documents(
        encoded.withColumns(summary_cols), tokenizer, ["doc_id", *summary_cols]
    )
    return decoded.select(
        "doc_id", *summary_cols, sha2("text", 256).alias("decoded_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20.

    Returns one row per neighbour: query_id, rank, vec_id and score, plus the search's leaf_visits
    and its calibrated_recall against a full scan.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where("vec_id % 20 = 0")
    index = VectorIndex.build(embeddings)
    calibration = index.calibrate(queries, count=20)
    neighbours = index.search(queries, 20, calibration.leaf_visits)
    stats = {
        "leaf_visits": calibration.leaf_visits,
        "calibrated_recall": calibration.recall,
    }
    return neighbours.withColumns({name: lit(value) for name, value in stats.items()})


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%.

    Returns one row per document: doc_id, n_shingles and component_id (its group's smallest id).
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, min_percent=90)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged web archives and read every record back by byte range.

    Returns one row per page: page_id, payload_bytes, payload_digest, record_type (response or
    revisit) and refers_to (the page whose response a revisit record references).
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, output_dir or new_work_dir(spark, "web-archives")
    )
    records = web_archives.read_records(web_archives.locate_records(packages))
    metadata = records.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    ).drop("payload")
    resolved = web_archives.resolve_revisits(materialize(metadata, "records"))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents, each ending in token id 0, into sequences of at most 2048 tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id=0
    )
    checksum = crc32("id_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and evaluate the quality rules for every document.

    Returns one row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or too repetitive) and kept (passes all rules).
    """
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"), measures=metrics
    )
    base_failed = " OR ".join(rule.sql(metrics) for rule in BASE_RULES)
    return evaluated.selectExpr(
        "doc_id",
        *metrics,
        f"{base_failed} AS base_failed",
        "rejected_by IS NULL AS kept",
    )
