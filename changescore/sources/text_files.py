"""Read text files with line numbers and byte offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from changescore.operators.ordered import ordered_scan, sum_before


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return file_name, line_no (1-based), byte_offset and line_text for all files under `path`.

    Spark splits a large file into blocks and reads each in order. Lines are numbered per block
    and offset by the totals of the preceding blocks, so no task has to process a whole file.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS arrival",
        "value AS line_text",
    )
    numbered_df = ordered_scan(
        lines_df,
        ["file_name"],
        ["block_start", "arrival"],
        col("block_start"),
        lines_before=sum_before(lit(1)),
        byte_offset=sum_before(octet_length("line_text") + 1),
    )
    return numbered_df.selectExpr(
        "file_name", "lines_before + 1 AS line_no", "byte_offset", "line_text"
    )
