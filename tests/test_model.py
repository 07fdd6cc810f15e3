"""The model performs well on holdout data, and its reports agree with row-level scores."""

import csv
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import fmean

import pytest

from changescore.model import encoding
from changescore.model.attributes import ATTRIBUTES
from changescore.model.forest import ChurnModel, ForestSettings
from changescore.model.shares import LevelShares
from changescore.plans import features, scoring
from changescore.plans.capture_sql import TYPED_CSV_LINES
from changescore.plans.change_log_sql import CHANGED_FIELDS, LATEST_CUSTOMERS
from changescore.sources.tables import read_table
from tests.builders import add_parquet_file, make_customer, make_df
from tests.compare import (
    assert_same_rows,
    select_columns,
    compute_roc_auc,
    collect_rows,
    query_rows,
    collect_tuples,
)


def is_labelled(row):
    return row["churn"] in ("Yes", "No")


@pytest.fixture
def live(spark, model, data_dir):
    """Return the `churn_live` customers with their scores."""
    return collect_rows(model.score(read_table(spark, data_dir, "churn_live"), "score"))


def test_model_beats_majority_class_baseline_on_holdout(spark, sample_dir, tmp_path):
    holdout_rows = collect_rows(
        scoring.train_churn_model(spark, sample_dir, str(tmp_path))
    )
    labelled_rows = list(
        filter(is_labelled, query_rows("FROM churn_train", sample_dir))
    )
    accuracy = fmean(row["prediction"] == row["churn_index"] for row in holdout_rows)
    baseline_accuracy = max(
        Counter(row["churn"] for row in holdout_rows).values()
    ) / len(holdout_rows)
    assert 0.22 <= len(holdout_rows) / len(labelled_rows) <= 0.28
    assert accuracy >= baseline_accuracy + 0.08
    for row in holdout_rows:
        assert row["accuracy"] == pytest.approx(accuracy)
        assert row["prob_0"] + row["prob_1"] == pytest.approx(1)
        assert row["prediction"] == (row["prob_1"] > row["prob_0"])
    files = tmp_path.glob("predictions/*.csv")
    written_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(written_rows) == len(holdout_rows)
    assert ChurnModel.load(spark, f"{tmp_path}/model").forest.getNumTrees == 15


def test_edge_case_ids_round_trip_through_training_and_prediction_files(
    spark, tmp_path
):
    ids = {
        None,
        "",
        " padded ",
        "#hash",
        'a,"b"',
        '""',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
    }
    rows = [
        make_customer(key, churn=label) for key in ids for label in ("Yes", "No") * 25
    ]
    add_parquet_file(tmp_path, "churn_train", rows)
    holdout_rows = collect_rows(scoring.train_churn_model(spark, str(tmp_path)))
    assert {row["customerid"] for row in holdout_rows} == ids


def test_training_handles_single_class_null_feature_and_high_cardinality(spark):
    rows = [
        make_customer("k", gender=None, tenure=months, churn="No")
        for months in range(300)
    ]
    train_df = make_df(spark, rows, "churn_train")
    assert (
        collect_tuples(ChurnModel.train(train_df).score(train_df), "probability_yes")
        == [(0.0,)] * 300
    )
    with pytest.raises(ValueError, match="no row is labelled"):
        ChurnModel.train(train_df.limit(0))


def test_model_distinguishes_levels_when_cardinality_exceeds_max_bins(spark):
    rows = [
        make_customer(
            "k", tenure=months, paymentmethod=f"way {i * months % 150}", churn=label
        )
        for months, label in enumerate(["No"] * 130 + ["Yes"] * 30)
        for i in range(12 if months < 100 else 8)
    ]
    model = ChurnModel.train(make_df(spark, rows, "churn_train"))
    live_df = make_df(
        spark,
        [make_customer("k", tenure=months) for months in range(160)],
        "churn_live",
    )
    assert [
        len(model.encoding.inlined[name]) for name in ("tenure", "paymentmethod")
    ] == [160, 150]
    scores = collect_tuples(model.score(live_df), "tenure", "probability_yes")
    assert max(score for _, score in scores[:130]) + 0.1 < min(
        score for _, score in scores[130:]
    )

    join_encoded_model = replace(
        model, encoding=LevelShares.of(model.encoding.table, inline_levels=1)
    )
    assert "tenure" not in join_encoded_model.encoding.inlined
    assert (
        collect_tuples(join_encoded_model.score(live_df), "tenure", "probability_yes")
        == scores
    )


def test_training_is_deterministic_across_cluster_sizes(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("changescore.model.forest._FEWEST_TASK_ROWS", 1000)
    train_df = read_table(spark, sample_dir, "churn_train")
    scores = []
    for cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = ChurnModel.train(train_df.repartition(cores), ForestSettings(trees=3))
        scores.append(collect_tuples(model.score(train_df), "probability_yes"))
    assert scores[0] == scores[1]


def test_tuning_saves_model_with_best_hyperparameters(spark, sample_dir, tmp_path):
    rows = collect_rows(scoring.tune_churn_forest(spark, sample_dir, str(tmp_path)))
    [best] = [row for row in rows if row["is_best"]]
    assert len(rows) == 6 and 0.77 <= best["mean_accuracy"] <= 0.9
    for row in rows:
        assert 0.72 <= row["mean_accuracy"] <= best["mean_accuracy"]
        assert row["min_accuracy"] <= row["mean_accuracy"] <= row["max_accuracy"]
    forest = ChurnModel.load(spark, f"{tmp_path}/model").forest
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        best["trees"],
        best["max_depth"],
    )


def test_retraining_deduplicates_customers_and_scoring_uses_best_model(
    spark, sample_dir, tmp_path
):
    rows = collect_rows(
        scoring.retrain_from_change_log(spark, sample_dir, str(tmp_path))
    )
    original, retrained = sorted(rows, key=lambda row: row["model_name"])
    assert retrained["train_rows"] == sum(
        map(is_labelled, query_rows(LATEST_CUSTOMERS, sample_dir))
    )
    assert original["accuracy"] >= 0.75
    assert original["is_chosen"] == (original["accuracy"] >= retrained["accuracy"])
    assert original["is_chosen"] != retrained["is_chosen"]
    scored_rows = filter(
        is_labelled,
        collect_rows(scoring.score_churn_files(spark, sample_dir, str(tmp_path))),
    )
    accuracy = fmean(row["prediction"] == row["churn_index"] for row in scored_rows)
    assert accuracy == pytest.approx(max(row["accuracy"] for row in rows))
    assert len(list(tmp_path.glob("model/version-*"))) == 1


def test_scores_valid_lines_and_quarantines_malformed_lines(
    spark, sample_dir, model_dir, tmp_path
):
    for single_file in (False, True):
        scored_df = scoring.score_churn_files(
            spark, sample_dir, str(tmp_path), model_dir, single_file
        )
    lines = query_rows(
        f"FROM ({TYPED_CSV_LINES}) WHERE file_name LIKE 'test/%'", sample_dir
    )
    scored_rows = collect_rows(scored_df)
    valid_lines = [line for line in lines if line["well_formed"]]
    columns = ("file_name", "line_no", "customerid", "churn")
    assert_same_rows(
        select_columns(scored_rows, *columns), select_columns(valid_lines, *columns)
    )
    assert compute_roc_auc(scored_rows, "prob_1") >= 0.8
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(lines) - len(
        valid_lines
    )
    assert len(list(tmp_path.glob("predictions/*.csv"))) == 1


def test_feature_importance_ranks_signal_above_noise(spark, sample_dir):
    rows = collect_rows(scoring.feature_importance(spark, sample_dir))
    ranks = {row["column_name"]: row["importance_rank"] for row in rows}
    assert ranks.keys() == set(ATTRIBUTES)
    assert sum(row["importance"] for row in rows) == pytest.approx(1)
    signal_cols = ("contract", "tenure", "internetservice")
    noise_cols = ("gender", "partner", "dependents")
    assert max(map(ranks.get, signal_cols)) < min(map(ranks.get, noise_cols))


def test_risk_shifts_only_on_attribute_changes_and_drops_for_long_contracts(
    spark, sample_dir, model_dir
):
    risk_shifts = collect_rows(
        scoring.risk_shift_on_update(spark, sample_dir, model_dir)
    )
    changed_fields = query_rows(
        f"FROM ({CHANGED_FIELDS}) WHERE column_name IN {ATTRIBUTES}", sample_dir
    )
    change_counts = Counter((row["customerid"], row["lsn"]) for row in changed_fields)
    shifts_by_transition = defaultdict(list)
    for row in risk_shifts:
        assert row["attributes_changed"] == change_counts[row["customerid"], row["lsn"]]
        assert row["attributes_changed"] or row["risk_shift"] == 0
        shifts_by_transition[row["old_contract"], row["new_contract"]].append(
            row["risk_shift"]
        )
    assert fmean(shifts_by_transition["Month-to-month", "Two year"]) < 0
