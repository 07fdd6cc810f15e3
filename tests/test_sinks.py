"""Sink writes are idempotent and atomic: readers never see a partial write."""

import json
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from changescore import workspace
from changescore.sinks.index import DocumentIndexes
from changescore.sinks.quarantine import Quarantine
from changescore.sinks.state import UpsertTable, StateTable
from changescore.sinks.tables import BatchTable, replace_date_partitions, replace_output
from tests.builders import make_df
from tests.compare import collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, "id bigint, text string")


def test_append_is_idempotent_per_tag_across_table_instances(spark, tmp_path, pairs):
    for text in ("first", "again"):
        BatchTable(spark, str(tmp_path)).append(pairs((1, text)), "batch-0")
    assert collect_tuples(BatchTable(spark, str(tmp_path)).read()) == [(1, "first")]


def test_failed_write_leaves_no_partial_output(spark, tmp_path, pairs):
    failing_df = spark.range(2).selectExpr(
        "id", "if(id = 0, 'half', raise_error('made up')) AS text"
    )
    replace_output(pairs((1, "old")), str(tmp_path), "replaced")
    with pytest.raises(PySparkException):
        replace_output(failing_df, str(tmp_path), "replaced")
    with pytest.raises(PySparkException):
        BatchTable(spark, f"{tmp_path}/appended").append(failing_df, "batch-0")
    table = BatchTable(spark, f"{tmp_path}/appended")
    assert not table.exists()
    table.append(pairs((1, "whole")), "batch-0")
    assert collect_tuples(spark.read.parquet(table.path), "id", "text") == [
        (1, "whole")
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/replaced")) == [(1, "old")]


def test_replace_output_exposes_only_new_rows_and_archives_old_rows(
    spark, tmp_path, pairs
):
    replace_output(pairs((1, "old")), str(tmp_path), "table")
    replace_output(pairs((2, "new")), str(tmp_path), "table")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/table")) == [(2, "new")]
    [archive_path] = tmp_path.glob("_replaced/*/table")
    assert collect_tuples(spark.read.parquet(str(archive_path))) == [(1, "old")]


def test_compaction_preserves_all_rows_in_fewer_directories(spark, tmp_path, pairs):
    for batch_id in range(9):
        StateTable(spark, str(tmp_path), fan_in=2).append(
            pairs((batch_id, "x")), f"batch-{batch_id}"
        )
    table = StateTable(spark, str(tmp_path))
    assert collect_tuples(table.read(), "id") == list(zip(range(9)))
    assert len(table.parts()) == 2
    assert table.tags() == ["batch-6", "batch-7", "batch-8"]


def test_replace_date_partitions_clears_dates_in_range_without_new_rows(
    spark, tmp_path
):
    days = [date(2024, 3, day) for day in (1, 2, 3, 4)]
    schema = "text string, day date"
    target_args = (str(tmp_path), "day")
    replace_date_partitions(
        make_df(spark, [("old", day) for day in days], schema), *target_args, None, None
    )
    stored_df = replace_date_partitions(
        make_df(spark, [("new", days[1])], schema), *target_args, days[1], days[2]
    )
    assert collect_tuples(stored_df) == [
        ("new", days[1]),
        ("old", days[0]),
        ("old", days[3]),
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == collect_tuples(
        stored_df
    )
    assert len(list(tmp_path.glob("day=*"))) == 3


def test_upsert_writes_source_keys_and_deletes_other_rows_matching_predicate(
    spark, tmp_path, pairs
):
    table = UpsertTable(spark, str(tmp_path), ["id"], fan_in=2)
    table.upsert(pairs((1, "kept"), (2, "old"), (3, "removed")))
    table.upsert(pairs((2, "new")), replacing=col("id") > 1)
    table.upsert(pairs((4, "added")))
    assert collect_tuples(table.read()) == [(1, "kept"), (2, "new"), (4, "added")]


def test_quarantine_warns_with_row_count_for_non_empty_batches(
    spark, tmp_path, pairs, caplog
):
    quarantine = Quarantine(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING, "changescore"):
        quarantine.append(pairs())
        quarantine.append(pairs((1, "bad"), (2, "worse")))
    assert caplog.messages == [f"set aside 2 rows in {tmp_path}"]


def test_documents_are_stored_as_json_lines_partitioned_by_index(spark, tmp_path):
    rows = [
        (".hidden", 'id,"_source":}', None, '{"a":{"b":1.50},"_source":"\\n"}'),
        ("plain", "id", '{"key":1}', "{}"),
    ]
    schema = "index_name string, doc_id string, doc_key string, document string"
    DocumentIndexes(spark, str(tmp_path)).append(make_df(spark, rows, schema))
    assert collect_tuples(DocumentIndexes(spark, str(tmp_path)).read()) == rows
    [part_file] = tmp_path.glob("index_name=plain/*/part-*")
    assert json.loads(part_file.read_text()) == {
        "_id": "id",
        "_key": '{"key":1}',
        "_source": {},
    }


def test_index_has_one_directory_and_no_duplicates_after_many_batches(spark, tmp_path):
    schema = "index_name string, doc_id string, doc_key string, document string"
    for batch_id in [*range(18), 17]:
        document_df = make_df(spark, [("logs", f"id {batch_id}", None, "{}")], schema)
        DocumentIndexes(spark, str(tmp_path)).append(document_df, f"batch-{batch_id}")
    assert [index_dir.name for index_dir in tmp_path.glob("index_name=*")] == [
        "index_name=logs"
    ]
    ids = collect_tuples(spark.read.json(str(tmp_path)), "_id")
    assert ids == sorted((f"id {batch_id}",) for batch_id in range(18))


def test_workspace_context_removes_only_its_own_directories(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = workspace.materialize(pairs((1, "kept")), "earlier")
    with workspace.own_work_folders(spark):
        workspace.materialize(existing_df, "passing")
        assert list(checkpoint_dir.glob("passing-*"))
    assert not list(checkpoint_dir.glob("passing-*"))
    assert collect_tuples(existing_df) == [(1, "kept")]
