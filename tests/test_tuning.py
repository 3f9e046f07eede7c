"""Tests for staged hyperparameter searches, the boosted feature sweep and model screening."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from skillharbor.models.questions import SplitConditions
from skillharbor.plans import inputs, modelling
from skillharbor.runtime import materialize
from tests import dense
from tests.support import group_rows_by, collect_records


def test_tuning_grid_is_configurable(spark, small_data):
    grid = '[{"trees": [2, 3], "max_depth": [4]}, {"min_leaf": [9]}]'
    rows = modelling.forest_tuning(spark, small_data, grid).collect()
    assert [(row.stage, row.max_depth, row.min_leaf) for row in rows] == [
        (1, 4, 2),
        (1, 4, 2),
        (2, 4, 9),
    ]


def mean_r2(y: np.ndarray, folds: np.ndarray, predict) -> float:
    """Return the mean R-squared over five folds. ``predict`` takes a held-out mask and predicts those offers' salaries."""
    return np.mean(
        [
            1
            - np.mean((predict(is_held_out) - y[is_held_out]) ** 2)
            / y[is_held_out].var()
            for is_held_out in folds == np.c_[1:6]
        ]
    )


def test_boosted_sweep_matches_reference_boosting_on_top_features(spark, data):
    sweep = sorted(modelling.boosted_feature_sweep(spark, data).collect())
    ranked_features = [row.new_feature for row in sweep]
    assert ranked_features == [
        row.new_feature
        for row in sorted(modelling.feature_count_sweep(spark, data).collect())
    ]
    assert [row.delta_mse for row in sweep] == [
        None,
        *np.diff([row.mse for row in sweep]),
    ]

    offers = collect_records(
        inputs.load_trimmed_split_offers(spark, data).filter("split != 'test'")
    )
    y = dense.salaries(offers)
    is_train = np.array([offer["split"] == "train" for offer in offers])
    for k in (1, 2, 4):
        x = dense.build_design_matrix(offers, ranked_features[:k])
        predicted = np.full(len(y), y[is_train].mean())
        for _ in range(100):
            predicted += 0.1 * dense.tree(x, y - predicted, is_train, 3, 1, np.zeros(k))
        assert sweep[k - 1].mse == pytest.approx(
            np.mean((predicted - y)[~is_train] ** 2)
        )


def test_screening_scores_eight_models_on_three_feature_sets(spark, data):
    rows_by_feature_set = group_rows_by(
        collect_records(modelling.model_screening(spark, data)), "feature_set"
    )
    assert [
        sorted(row["model_rank"] for row in rows)
        for rows in rows_by_feature_set.values()
    ] == [list(range(1, 9))] * 3
    assert all(
        row["mean_r2"] < 1 for rows in rows_by_feature_set.values() for row in rows
    )
    r2_by_model = {
        row["model"]: row["mean_r2"] for row in rows_by_feature_set["selected"]
    }
    tuned_ols = (
        modelling.linear_model_tuning(spark, data).filter("model = 'ols'").first()
    )
    assert r2_by_model["ols"] == pytest.approx(tuned_ols.mean_r2)
    assert (
        min(
            r2_by_model["random_forest"],
            r2_by_model["gradient_boosting"],
            r2_by_model["kernel"],
        )
        > 0.4
    )


def test_numeric_conditions_are_true_for_thresholds_between_value_and_zero(spark):
    conditions = SplitConditions.about_numbers(
        F.col("values"), np.array([[-1.0, 0.0, 1.0], [-2.0, 0.0, 2.0]])
    )
    df = spark.createDataFrame([([-1.5, -1.5],), ([0.5, 2.5],)], "values array<double>")
    assert [row[0] for row in df.select(conditions.yes).collect()] == [[0], [1, 4, 5]]
    assert conditions.owners.tolist() == [0, 0, 0, 1, 1, 1]
