"""Streaming and batch scoring produce the same score for each change event."""

import json

import pytest

from changescore.model.refit import refit_encoding
from changescore.plans import scoring
from changescore.plans.capture_sql import DUMP_DIFFERENCES
from changescore.plans.change_streams_sql import CUSTOMER_HISTORY_ROWS
from changescore.schemas import CUSTOMERS
from tests.builders import make_customer, make_df
from tests.compare import (
    assert_same_rows,
    select_columns,
    compute_roc_auc,
    collect_rows,
    query_rows,
    collect_tuples,
)


def with_scores(spark, model, rows):
    """Return the rows with a model `score` computed from their customer columns."""
    indexed_rows = [
        {name.lower(): value for name, value in row.items()} | {"place": i}
        for i, row in enumerate(rows)
    ]
    scored_df = model.score(
        make_df(spark, indexed_rows, f"place int, {CUSTOMERS.schema}"), "score"
    )
    return [
        rows[i] | {"score": score}
        for i, score in collect_tuples(scored_df, "place", "score")
    ]


def index_by_partition_offset(rows, column):
    return {(row["partition_no"], row["record_offset"]): row[column] for row in rows}


def test_scored_history_ranks_churned_customers_highest(spark, sample_dir):
    history = collect_rows(scoring.stream_score_changes(spark, sample_dir))
    expected = query_rows(CUSTOMER_HISTORY_ROWS, sample_dir)
    assert_same_rows(select_columns(history, *expected[0]), expected)
    assert compute_roc_auc(history, "ProbabilityYes", "Churn") >= 0.8
    for row in history:
        prediction = row["Prediction"]
        prob_no = row["ProbabilityNo"]
        prob_yes = row["ProbabilityYes"]
        if row["operation"] == "d":
            assert (prediction, prob_no, prob_yes) == (None, None, None)
        else:
            assert prob_no + prob_yes == pytest.approx(1) and prediction == (
                "Yes" if prob_yes > prob_no else "No"
            )


def test_refit_assigns_first_code_to_most_frequent_level_in_batch(spark, model):
    contracts = (
        ["Two year"] * 3 + ["Month-to-month"] * 2 + [f"new {i}" for i in range(30)]
    )
    batch_df = make_df(
        spark,
        [make_customer("k", contract=contract) for contract in contracts],
        "churn_train",
    )
    trained_codes, refit_codes = (
        churn_model.encoding.inlined["contract"]
        for churn_model in (model, refit_encoding(model, batch_df))
    )
    assert (
        refit_codes["Two year"]
        == trained_codes["Month-to-month"]
        != refit_codes["Month-to-month"]
    )
    assert sorted(refit_codes.values()) == sorted(trained_codes.values())
