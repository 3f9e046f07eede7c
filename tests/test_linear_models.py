"""Linear models solved from sufficient statistics match the same models fitted on dense matrices."""

import numpy as np
import pytest
from skillharbor.plans import inputs, modelling
from tests import dense
from tests.support import group_rows_by, read_table, collect_records


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def served(spark, request):
    """Return a folder, its serving market, X and y. `small_data` has collinear features and `odd_data` constant ones."""
    folder = request.getfixturevalue(request.param)
    market = inputs.serving_market(spark, folder)
    rows = collect_records(market.offers)
    return (
        folder,
        market,
        dense.standardise(dense.build_design_matrix(rows, market.features.names)),
        dense.salaries(rows),
    )


def test_penalised_weights_minimise_objective(spark, served, tmp_path):
    folder, market, x, y = served
    rows = collect_records(
        modelling.penalized_salary_models(spark, folder, str(tmp_path))
    )
    coefficients = {
        (row["alpha"], row["l1_ratio"], row["feature"]): row["coefficient"]
        for row in rows
    }
    param_grid = {key[:2] for key in coefficients}
    assert len(param_grid) == 12

    for alpha, l1_ratio in param_grid:
        weights = np.array(
            [coefficients[alpha, l1_ratio, name] for name in market.features.names]
        )
        actual_loss, reference_loss = (
            np.mean((y - y.mean() - x @ w) ** 2) / 2
            + alpha * (l1_ratio * np.abs(w).sum() + (1 - l1_ratio) * w @ w / 2)
            for w in (weights, dense.elastic_net(x, y, alpha, l1_ratio, weights))
        )
        assert actual_loss <= reference_loss * (1 + 1e-8)
        assert not weights[~x.any(axis=0)].any()
    correlations = [
        row["r"] for row in read_table(tmp_path, "coefficient_correlations")
    ]
    assert len(correlations) == 13 * 13 and max(correlations) == pytest.approx(1)


def test_cross_validation(spark, odd_data, tmp_path):
    datasets = inputs.build_modelling_sets(spark, odd_data)
    train = collect_records(datasets.kept("train"))
    x = dense.standardise(dense.build_design_matrix(train, datasets.features.names))
    y = dense.salaries(train)
    folds = np.array([row["fold"] for row in train])

    def compute_r2(holdout: np.ndarray, alpha: float, l1_ratio: float) -> float:
        weights = dense.fit_least_squares(x[~holdout], y[~holdout])
        weights = (
            dense.elastic_net(x[~holdout], y[~holdout], alpha, l1_ratio, weights)
            if alpha
            else weights
        )
        predicted = (
            y[~holdout].mean() + (x[holdout] - x[~holdout].mean(axis=0)) @ weights
        )
        return 1 - np.mean((predicted - y[holdout]) ** 2) / y[holdout].var()

    rows = collect_records(
        modelling.linear_model_tuning(spark, odd_data, str(tmp_path))
    )
    by_model = group_rows_by(rows, "model")
    assert {model: len(group) for model, group in by_model.items()} == {
        "ols": 1,
        "lasso": 3,
        "elastic_net": 9,
    }
    for row in rows:
        scores = [
            compute_r2(folds == fold, row["alpha"], row["l1_ratio"])
            for fold in range(1, 6)
        ]
        assert row["mean_r2"] == pytest.approx(np.mean(scores), abs=1e-5)
        assert row["best"] == (
            row["mean_r2"] == max(other["mean_r2"] for other in by_model[row["model"]])
        )
    assert set(group_rows_by(read_table(tmp_path, "tuned_coefficients"), "model")) == {
        "ols",
        "lasso",
        "elastic_net",
    }


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_feature_count_sweep(spark, request, tables):
    folder = request.getfixturevalue(tables)
    by_split = group_rows_by(
        collect_records(inputs.load_trimmed_split_offers(spark, folder)), "split"
    )
    names = dense.all_features(by_split["train"])
    y = dense.salaries(by_split["train"])
    r = (
        dense.standardise(dense.build_design_matrix(by_split["train"], names)).T
        @ dense.standardise(y)
        / len(y)
    )
    ranked = sorted(
        names, key=lambda name: (-round(r[names.index(name)] ** 2, 10), name)
    )[:199]
    train, validation = (
        dense.build_design_matrix(by_split[name], ranked)
        for name in ("train", "validation")
    )
    train, validation = dense.standardise(train), dense.standardise(validation, train)
    centred_predictions = (
        validation[:, :k] @ dense.fit_least_squares(train[:, :k], y)
        for k in range(1, len(ranked) + 1)
    )
    expected_mse = [
        np.mean((y.mean() + predicted - dense.salaries(by_split["validation"])) ** 2)
        for predicted in centred_predictions
    ]
    sweep = sorted(modelling.feature_count_sweep(spark, folder).collect())
    assert [row.new_feature for row in sweep] == ranked
    assert [row.mse for row in sweep] == pytest.approx(expected_mse, abs=0.5)
    assert [row.delta_mse for row in sweep] == pytest.approx(
        [None, *np.diff(expected_mse)], abs=0.5
    )
