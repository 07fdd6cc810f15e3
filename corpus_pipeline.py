"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the expensive comparisons. Near-duplicate
removal runs before substring deduplication, which would otherwise remove every copy. Each stage's
output is written to Parquet and read back, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline

from changescore.llm.corpus import deduplicate_by_id, read_corpus_table
from changescore.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from changescore.llm.packing import pack_documents
from changescore.llm.quality import filter_by_quality
from changescore.llm.queries import WORD_TOKENIZER
from changescore.llm.substring_dedup import remove_repeated_passages
from changescore.llm.tokenizing import tokenizer_file
from changescore.workspace import own_work_folders, new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass all quality rules, unchanged; null or empty text is rejected."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Documents with no words are never grouped and are kept. Rows with a null doc_id are dropped,
    and only the maximum row for each duplicate doc_id is considered.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=5, min_percent=80)
    )
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(duplicate_ids, "doc_id", "anti").to(docs.schema)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated spans of 35+ words and drop documents with no words left.

    n_chars is recomputed for modified text; other columns are unchanged. Rows with a null doc_id
    are dropped, and only the maximum row for each duplicate doc_id is considered.
    """
    cleaned = remove_repeated_passages(docs, window=35).where("n_removed < n_words")
    n_chars = expr("if(n_removed > 0, char_length(text), details.n_chars)")
    updated = (
        col("details").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(inline(array(updated))).to(docs.schema.toNullable())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, append end token 0, and pack the pieces into 2048-token sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=0, capacity=2048)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the packed pieces with token IDs."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_work_dir(spark, name)
        with own_work_folders(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
