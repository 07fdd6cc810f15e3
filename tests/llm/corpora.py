"""Test corpus builders. All texts are synthetic."""

import re
import struct
from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from changescore.llm.tokenizing import tokenizer_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  leading and trailing\n\n",
    "It's what they'd've DONE... isn't it?!  Yes;no:maybe,1.5",
    "naïve café. É, ΟΔΟΣ İstanbul Straße ſ. e\u0301. \u0301x",
    "no\xa0break \xa0 and\u2003 em\u3000 wide \x85 next\u2028 line\x1c \x1f x",
    "日本語のテキスト。 🙂🙂 👩\u200d👩\u200d👧.",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>. <|ENDOFTEXT|>",
    "nul\x00inside \ufeff and \ufffd",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block bucket words details document row rows group count label leaf ids id_bytes start offset
    length piece n_words n_tokens n_removed n_shingles span_starts digest payload content message
    position kind json wave call_id left right root node score rank rejected_by tokenizer
""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame, adding a map column and a column per conflicting name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct(arrow_schema))
    )
    extra_cols = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    extra_cols["odd. name"] = create_map(lit("key"), lit(1))
    return spark.createDataFrame(arrow_table).repartition(2).withColumns(extra_cols)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id bigint, text string")


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words with a negligible chance of repeated passages."""
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library(name: str) -> Tokenizer:
    """Load a reference tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(id_bytes: bytes) -> list[int]:
    """Unpack token IDs stored as little-endian uint32 values."""
    return list(struct.unpack(f"<{len(id_bytes) // 4}I", id_bytes))
