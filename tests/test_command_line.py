"""Tests for CLI commands that run against a deployment's files, database and topics."""

import csv

import pytest
from changescore.cli import main
from changescore.logs.shipping import flatten_documents
from changescore.schemas import CUSTOMERS
from changescore.sinks.index import DocumentIndexes
from changescore.streaming.job import poll_forever
from tests.builders import make_customer, make_log_line, payload
from tests.compare import collect_tuples


def run(job, *flags, **options):
    main(
        [
            job,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_train_and_score_csv_files(spark, tmp_path):
    rows = [
        make_customer("stays", contract="Two year"),
        make_customer("leaves", churn="Yes"),
    ] * 20
    with open(tmp_path / "customers.csv", "w", newline="") as file:
        header = [field.title for field in CUSTOMERS.fields]
        csv.writer(file).writerows(
            [header, *(row.values() for row in rows), ["broken"]]
        )
    path_options = {
        "input_dir": file.name,
        "output_dir": tmp_path,
        "model_dir": tmp_path / "model",
    }
    run("train", **path_options)
    run("score", "--single-file", **path_options, result_dir=tmp_path / "result")
    predictions = collect_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "customerid", "prediction"
    )
    assert predictions == [("leaves", 1)] * 20 + [("stays", 0)] * 20


def test_polling_continues_until_poll_raises(spark):
    pending = [1, 2, 3]
    with pytest.raises(IndexError):
        poll_forever(spark, "20 milliseconds", pending.pop)
    assert not pending


def test_log_files_are_indexed_incrementally_without_duplicates(spark, tmp_path):
    run(
        "index_log_files",
        pattern=tmp_path / "*.log",
        output_dir=tmp_path,
        host_name="host",
    )
    for name in ("first", "second"):
        (tmp_path / f"{name}.log").write_text(f"plain text\n{make_log_line(name)}\n")
        run(
            "index_log_files",
            pattern=tmp_path / "*.log",
            output_dir=tmp_path,
            host_name="host",
        )
    documents_df = flatten_documents(
        DocumentIndexes(spark, f"{tmp_path}/indexes").read()
    )
    assert collect_tuples(documents_df, "message", "byte_offset", "file_path") == [
        (name, 11, f"{tmp_path}/{name}.log") for name in ("first", "second")
    ]
