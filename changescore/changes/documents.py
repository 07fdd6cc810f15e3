"""Convert broker records to search index documents, with one index per topic."""

from pyspark.sql import DataFrame

from changescore.changes.envelope import with_payload
from changescore.operators.search import get_first_page

_REJECTION_REASON = """
    CASE WHEN payload IS NULL THEN 'no_payload' WHEN NOT has_schema THEN 'no_schema' END
"""
_PREDICTION = (
    "customerID string, operation string, ts_ms bigint, recorded_ts string, "
    "previous_data string, Prediction string, ProbabilityYes float"
)


def to_index_documents(records: DataFrame) -> DataFrame:
    """Drop tombstones and add the index_name, doc_id, doc_key, document and problem columns.

    The ID is the record's position rather than its key, so changes never overwrite each other.
    Only payloads with an embedded schema can be indexed; `problem` holds the rejection reason.
    """
    return with_payload(records.where("record_value IS NOT NULL")).selectExpr(
        *records.columns,
        "lower(topic) AS index_name",
        "concat_ws('+', topic, partition_no, record_offset) AS doc_id",
        "string(record_key) AS doc_key",
        "payload AS document",
        f"{_REJECTION_REASON} AS problem",
    )


def match_all(records: DataFrame) -> DataFrame:
    """Return each index's first page of hits, ordered by document ID, with their operations."""
    documents = to_index_documents(records).where("problem IS NULL")
    hits = documents.selectExpr(
        "index_name", "doc_id", "get_json_object(document, '$.op') AS op"
    )
    page = get_first_page(hits.distinct(), "index_name", ["doc_id"])
    return page.select("index_name", "hit_no", "doc_id", "op", "total_hits", "relation")


def extract_prediction_fields(documents: DataFrame) -> DataFrame:
    """Extract dashboard fields and the source record's position from prediction documents."""
    parsed = documents.selectExpr(
        "*",
        "from_json(doc_key, 'partition_no int, record_offset bigint') AS origin",
        f"from_json(document, '{_PREDICTION}') AS doc",
    )
    return parsed.selectExpr(
        "origin.*",
        "index_name",
        "doc_id",
        "doc.customerID",
        "doc.operation",
        "doc.ts_ms",
        "doc.recorded_ts",
        "doc.previous_data IS NOT NULL AS has_previous_data",
        "doc.Prediction",
        "doc.ProbabilityYes",
    )
