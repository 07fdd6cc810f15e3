"""Tuning reuses computation across hyperparameters and folds, and matches independent fits."""

from random import Random

import pytest
from changescore.model.depths import fit_depth_variants
from changescore.model.forest import (
    ForestSettings,
    fit_forest,
    score_vectors,
    build_training_vectors,
)
from changescore.model.shares import LevelShares
from changescore.workspace import cached
from tests.builders import make_customer, make_df
from tests.compare import collect_tuples


@pytest.fixture
def customers(spark):
    rng, rows = Random(0), []
    for customer_id in range(3000):
        tenure = rng.randrange(70)
        monthly_charge = rng.randrange(100)
        label = "Yes" if monthly_charge - tenure > rng.gauss(30, 25) else "No"
        charges = {
            "monthlycharges": monthly_charge,
            "totalcharges": monthly_charge * tenure,
        }
        gender = rng.choice(["Female", "Male", None]) if customer_id else "Other"
        rows.append(
            make_customer(
                str(customer_id), gender=gender, tenure=tenure, churn=label, **charges
            )
        )
    return make_df(spark, rows, "churn_train")


def test_depth_variants_match_independently_fitted_forests(customers):
    param_grid = [ForestSettings(trees=6, max_depth=depth) for depth in (3, 5, 8)]
    with cached(
        build_training_vectors(customers, LevelShares.learn(customers))
    ) as vectors_df:
        forests = fit_depth_variants(vectors_df, param_grid)
        for settings in param_grid:
            models = forests[settings], fit_forest(vectors_df, settings)
            actual, expected = (
                model.toDebugString.splitlines()[1:] for model in models
            )
            assert actual == expected
            actual, expected = (
                collect_tuples(score_vectors(model, vectors_df)) for model in models
            )
            assert actual == expected
    assert len({forest.totalNumNodes for forest in forests.values()}) == len(param_grid)


def test_fold_encoding_matches_fit_without_held_out_rows(customers):
    folds_df = customers.selectExpr("*", "int(customerid) % 3 AS fold")
    for held_out_fold, actual in enumerate(
        LevelShares.learn_without_each(folds_df, "fold", 3)
    ):
        expected = LevelShares.learn(folds_df.where(f"fold != {held_out_fold}"))
        assert (actual.row_count, actual.inlined) == (
            expected.row_count,
            expected.inlined,
        )
        assert collect_tuples(actual.table) == collect_tuples(expected.table)
