"""Test forests and boosted trees for exactness on small inputs, consistency across execution strategies and held-out accuracy."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from skillharbor.functions.hashing import GOLDEN_GAMMA, sample_poisson, derive_subkeys
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models import packing, regions, trees
from skillharbor.models.questions import SplitConditions, aggregate_training_rows
from skillharbor.models.splitting import TreeSettings, leaves
from skillharbor.models.trunks import FitSpec
from skillharbor.plans import inputs, marts, modelling
from skillharbor.runtime import create_local_dataframe
from skillharbor.sources.store import Store
from tests import dense
from tests.estimators import EstimatorModel
from tests.support import (
    assert_same_rows,
    group_rows_by,
    select_columns,
    read_table,
    collect_records,
    write_tables,
)

VOCABULARY = Vocabulary("ABCDEF")


@pytest.fixture(scope="module")
def toy(spark):
    """Return synthetic offers, a third with identical features. Salary noise makes tied splits unlikely."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        seniority = int(rng.integers(1, 10)) if i % 3 else 5
        skills = [skill for skill in "ABCDEZ" if rng.random() < 0.3] if i % 3 else ["A"]
        salary = (
            2000 * seniority
            + 4000 * ("A" in skills and seniority > 4)
            + rng.integers(10**6) / 256
        )
        rows.append((str(i), seniority, skills, float(salary), i % 5 + 1))
    return create_local_dataframe(
        spark,
        rows,
        "job_id string, seniority int, skills array<string>, salary_mean double, fold int",
    )


@pytest.fixture(scope="module")
def sets(spark, data):
    return inputs.build_modelling_sets(spark, data)


def collect_predictions(model, df) -> np.ndarray:
    predictions_by_id = dict(model.predict(df).select("job_id", "predicted").collect())
    return np.array([predictions_by_id[row.job_id] for row in df.collect()])


def compute_rmse(model, df) -> float:
    return dense.rmse(collect_records(model.predict(df)), lambda row: row["predicted"])


def collect_training_arrays(df) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = collect_records(df)
    return (
        dense.build_design_matrix(rows, VOCABULARY.features),
        dense.salaries(rows),
        np.array([row["fold"] for row in rows]),
    )


@pytest.mark.parametrize("region_rows", [10_000, 40, 3])
def test_tree_matches_exhaustive_search_for_any_region_size(toy, region_rows):
    (x, y, folds), gains = collect_training_arrays(toy), np.zeros(7)
    model = trees.fit_forest(
        toy,
        VOCABULARY,
        TreeSettings(trees=2, max_depth=4, min_leaf=8),
        region_rows=region_rows,
    )
    assert (len(model.trunk) > 2) == (region_rows < 10_000)
    assert collect_predictions(model, toy) == pytest.approx(
        dense.tree(x, y, folds > 0, 4, 8, gains)
    )
    assert dict(model.importances().collect()) == pytest.approx(
        dict(zip(VOCABULARY.features, gains / gains.sum()))
    )


@pytest.mark.parametrize("task_rows", [10_000, 20])
def test_boosting_fits_each_tree_to_residuals(toy, task_rows):
    x, y, folds = collect_training_arrays(toy)
    expected = np.full(len(y), y[folds != 1].mean())
    for _ in range(5):
        expected += 0.3 * dense.tree(x, y - expected, folds != 1, 2, 20, np.zeros(7))
    settings = TreeSettings(trees=5, max_depth=2, min_leaf=20, learning_rate=0.3)
    model = trees.fit_boosted(
        toy, VOCABULARY, F.col("fold") == 1, settings, task_rows=task_rows
    )
    assert collect_predictions(model, toy) == pytest.approx(expected)


@pytest.mark.parametrize("region_rows", [10_000, 20])
def test_held_out_scores_fit_only_on_training_folds_and_allowed_features(
    toy, region_rows
):
    (x, y, folds), conditions = collect_training_arrays(
        toy
    ), SplitConditions.about_skills(VOCABULARY)
    settings = TreeSettings(trees=1, max_depth=3, min_leaf=15)
    fit_specs = [
        FitSpec(settings, held_out=2, features=(0, 1, 2)),
        FitSpec(settings, held_out=4, features=(1, 3)),
    ]
    fit_specs.append(replace(fit_specs[0], settings=replace(settings, max_depth=1)))
    scores = trees.held_out_scores(
        aggregate_training_rows(toy, conditions, F.col("fold")),
        conditions.owners,
        fit_specs,
        region_rows,
    )
    for spec, score in zip(fit_specs, scores, strict=True):
        is_held_out = folds == spec.held_out
        predicted = dense.tree(
            x[:, spec.features],
            y,
            ~is_held_out,
            spec.settings.max_depth,
            15,
            np.zeros(7),
        )
        mse = np.mean((predicted - y)[is_held_out] ** 2)
        assert score == pytest.approx((mse, 1 - mse / y[is_held_out].var()))


def test_trials_sharing_trees_match_independently_trained_models(toy):
    conditions = SplitConditions.about_skills(VOCABULARY)
    train_df = toy.filter("fold != 2")
    held_out_df = toy.filter("fold = 2")
    forest_settings = [
        TreeSettings(n_trees, depth, split_features=3, min_leaf=2)
        for n_trees, depth in ((3, 9), (7, 2), (7, 9))
    ]
    boosted_settings = [
        TreeSettings(n_trees, 2, 3, learning_rate=rate)
        for n_trees, rate in ((1, 0.5), (2, 0.5), (1, 1))
    ]
    models = [
        trees.fit_forest(train_df, VOCABULARY, settings) for settings in forest_settings
    ]
    models += [
        trees.fit_boosted(train_df, VOCABULARY, F.lit(False), settings)
        for settings in boosted_settings
    ]
    expected = [compute_rmse(model, held_out_df) ** 2 for model in models]
    aggregated_df = aggregate_training_rows(toy, conditions, F.col("fold"))
    for task_rows in (10_000, 60):
        scores = trees.held_out_scores(
            aggregated_df,
            conditions.owners,
            [FitSpec(settings, 2) for settings in forest_settings + boosted_settings],
            task_rows,
        )
        assert [mse for mse, _ in scores] == pytest.approx(expected)


def test_features_are_sampled_independently_per_node():
    feature_indices = np.array([*range(1, 114), *[0] * 8])
    candidates = (
        FitSpec(trees.BOOSTED_RIVAL)
        .splitter(feature_indices)
        .candidates(derive_subkeys(GOLDEN_GAMMA, np.arange(20_000)))[:, :114]
    )
    assert (candidates.sum(axis=1) == 14).all() and len(
        np.unique(candidates, axis=0)
    ) == len(candidates)
    assert candidates.mean(axis=0) == pytest.approx(14 / 114, abs=0.01)


@pytest.mark.parametrize("mean", [0, 1, 7, 500])
def test_bootstrap_counts_are_poisson(mean):
    counts = sample_poisson(
        derive_subkeys(GOLDEN_GAMMA, np.arange(100_000)), np.full(100_000, float(mean))
    )
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.02)


def test_forest_predictions_unchanged_by_repartitioning_reloading_and_shuffle_scoring(
    spark, toy, tmp_path, request
):
    settings = TreeSettings(
        trees=11, max_depth=8, split_features=3, min_leaf=2, bootstrap=True
    )
    model = trees.fit_forest(toy, VOCABULARY, settings)
    trees.fit_forest(toy.repartition(7), VOCABULARY, settings, region_rows=60).save(
        Store(spark, str(tmp_path))
    )
    loaded_model = trees.TreeModel.load(Store(spark, str(tmp_path)))
    expected = collect_predictions(model, toy)
    assert np.array_equal(collect_predictions(loaded_model, toy), expected)
    request.getfixturevalue("as_if_huge")
    assert np.array_equal(collect_predictions(loaded_model, toy), expected)


def test_forest_rmse_matches_mllib_with_same_settings(spark, sets, tmp_path):
    train_df = sets.kept("train")
    test_df = sets.kept("test")
    vocabulary = sets.features.vocabulary
    model = trees.fit_forest(
        train_df,
        vocabulary,
        TreeSettings(trees=40, max_depth=8, split_features=60, min_leaf=2),
    )
    regressor = RandomForestRegressor(
        numTrees=40,
        maxDepth=8,
        featureSubsetStrategy="60",
        minInstancesPerNode=2,
        bootstrap=False,
        seed=1,
    )
    EstimatorModel.fit(train_df, vocabulary, regressor).save(
        Store(spark, str(tmp_path))
    )
    mllib_model = EstimatorModel.load(Store(spark, str(tmp_path)))
    assert compute_rmse(model, test_df) == pytest.approx(
        compute_rmse(mllib_model, test_df), rel=0.03
    )


def test_served_forest_predictions_are_independent_of_region_size(sets):
    train_df = sets.kept("train")
    settings = replace(trees.SERVED_FOREST, trees=12)
    unpartitioned_model, partitioned_model = (
        trees.fit_forest(train_df, sets.features.vocabulary, settings, region_rows=n)
        for n in (10**6, 150)
    )
    region_nodes = partitioned_model.trunk[partitioned_model.trunk["child"] == 0]
    assert not unpartitioned_model.trunk["child"].any() and (
        partitioned_model.trunk["depth"] == 0
    ).sum() == 12 < len(region_nodes)
    assert region_nodes["rows"].max() < train_df.count() / 3
    assert np.array_equal(
        collect_predictions(partitioned_model, sets.kept()),
        collect_predictions(unpartitioned_model, sets.kept()),
    )
    assert dict(partitioned_model.importances().collect()) == pytest.approx(
        dict(unpartitioned_model.importances().collect())
    )


def test_distributed_boosting_matches_single_task_boosting(sets):
    offers_df = sets.kept("train", "validation")
    is_validation = F.col("split") == "validation"
    settings = replace(trees.BOOSTED_RIVAL, trees=4)
    vocabulary = sets.features.vocabulary
    single_task_model, distributed_model = (
        trees.fit_boosted(offers_df, vocabulary, is_validation, settings, task_rows=n)
        for n in (10**6, 1)
    )
    assert np.array_equal(
        collect_predictions(distributed_model, sets.kept()),
        collect_predictions(single_task_model, sets.kept()),
    )


def test_boosted_model_respects_depth_and_leaf_size_limits_and_stops_early(sets):
    vocabulary = sets.features.vocabulary
    conditions = SplitConditions.about_skills(sets.features.vocabulary)
    stages_df = trees.fit_boosted(
        sets.kept("train", "validation"), vocabulary, F.col("split") == "validation"
    ).branches
    offers = sets.kept("train").select(conditions.yes).collect()
    condition_matrix = np.array(
        [
            np.isin(np.arange(len(conditions.owners)), active_indices)
            for (active_indices,) in offers
        ]
    )
    assert 50 < stages_df.count() < trees.BOOSTED_RIVAL.trees
    for stage in stages_df.collect():
        children = np.array(stage.children)
        depths = np.zeros(len(stage.children))
        for node in np.flatnonzero(children):
            depths[children[node] : children[node] + 2] = depths[node] + 1
        leaf_sizes = np.bincount(
            leaves(np.array(stage.questions), children, condition_matrix, [0])[0],
            minlength=len(children),
        )
        assert depths.max() <= 13 and leaf_sizes[children == 0].min() >= 50


def test_saved_forest_scores_new_offers_with_custom_settings_and_salary_range(
    spark, odd_data, tmp_path
):
    model_dir, target_dir, export_dir = (
        str(tmp_path / name) for name in ("model", "target", "export")
    )
    training_output = collect_records(
        modelling.train_salary_model(
            spark, odd_data, model_dir, trees=3, max_depth=4, highest=20_000
        )
    )
    forest = trees.TreeModel.load(Store(spark, f"{model_dir}/forest"))
    assert (
        forest.branches.count() == 3
        and max(row["salary_mean"] for row in training_output) <= 20_000
    )

    table_names = "raw_offers", "raw_skills", "dim_skills", "dim_categories"
    source_tables = {name: read_table(odd_data, name) for name in table_names}
    scored = collect_records(
        modelling.score_new_offers(
            spark, write_tables(tmp_path, **source_tables), target_dir, model_dir
        )
    )
    marts.export_star_csv(spark, odd_data, export_dir)
    bounds_by_seniority = {
        row["seniority"]: row
        for row in read_table(f"{model_dir}/forest", "salary_bounds")
    }
    expected = []
    for offer in collect_records(forest.predict(inputs.offers(spark, export_dir))):
        bounds = bounds_by_seniority.get(offer["seniority"], {})
        salary = offer["salary_mean"]
        if not 2000 <= salary <= 20_000:
            outcome = "out_of_range"
        elif bounds.get("lower_bound") is None:
            outcome = "no_bounds"
        else:
            outcome = (
                "scored"
                if bounds["lower_bound"] <= salary <= bounds["upper_bound"]
                else "outlier"
            )
        skills = [
            skill for skill in offer["skills"] if skill in forest.vocabulary.skills
        ]
        predicted = offer["predicted"] if outcome == "scored" else None
        expected.append(
            offer | {"outcome": outcome, "skills": skills, "predicted": predicted}
        )
    assert_same_rows(scored, select_columns(expected, *scored[0]))
    counts = {
        outcome: len(rows)
        for outcome, rows in group_rows_by(expected, "outcome").items()
    }
    assert {
        row["outcome"]: row["n_offers"]
        for row in read_table(target_dir, "new_offer_trims")
    } == counts
    assert (
        read_table(target_dir, "new_offer_metrics")[0]["n_offers"]
        == counts["scored"]
        > 0
        < counts["out_of_range"]
    )


@pytest.mark.parametrize(
    "job, baseline",
    [
        (modelling.train_salary_model, "seniority"),
        (modelling.boosted_salary_model, "seniority"),
        (modelling.kernel_salary_model, "kept"),
    ],
)
def test_models_outperform_group_mean_baseline_on_test_set(
    spark, data, sets, job, baseline
):
    trimmed_offers = collect_records(sets.overview().filter("kept"))
    offers_by_split = group_rows_by(trimmed_offers, "split")
    predictions_by_id = dict(job(spark, data).select("job_id", "predicted").collect())
    group_means = {
        key: dense.salaries(rows).mean()
        for key, rows in group_rows_by(offers_by_split["train"], baseline).items()
    }
    assert set(predictions_by_id) == {row["job_id"] for row in trimmed_offers}
    model_rmse = dense.rmse(
        offers_by_split["test"], lambda row: predictions_by_id[row["job_id"]]
    )
    assert model_rmse < dense.rmse(
        offers_by_split["test"], lambda row: group_means[row[baseline]]
    )
    features = [(row["seniority"], *row["skills"]) for row in trimmed_offers]
    assert len(set(features)) == len(
        {
            (key, predictions_by_id[row["job_id"]])
            for key, row in zip(features, trimmed_offers)
        }
    )


def test_validation_metrics_match_saved_predictions(spark, odd_data, tmp_path):
    metrics = modelling.model_validation(spark, odd_data, str(tmp_path)).collect()
    saved_predictions = read_table(tmp_path, "model_predictions")
    assert len(metrics) == 9
    for row in metrics:
        split_predictions = [
            offer
            for offer in saved_predictions
            if (offer["model"], offer["split"]) == (row.model, row.split)
        ]
        rmse = dense.rmse(split_predictions, lambda offer: offer["predicted"])
        r2 = 1 - rmse**2 / dense.salaries(split_predictions).var()
        assert (row.n_offers, row.rmse, row.r2) == pytest.approx(
            (len(split_predictions), rmse, r2)
        )
        assert row.r2 > 0


def test_seniority_has_highest_feature_importance(spark, data):
    rows = sorted(modelling.feature_importance(spark, data).collect())
    importances = [row.importance for row in rows]
    assert [row.importance_rank for row in rows] == list(range(1, 31))
    assert rows[0].feature == "seniority"
    assert (
        importances == sorted(importances, reverse=True) and 0.8 < sum(importances) <= 1
    )


def run_and_count_jobs(spark, job_group: str, action) -> tuple:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_distributed_boosting_runs_fewer_jobs_than_tree_levels(spark, toy):
    conditions = SplitConditions.about_skills(VOCABULARY)
    settings = TreeSettings(6, 6, 3, min_leaf=2, learning_rate=0.3)
    aggregated_df = aggregate_training_rows(toy, conditions, F.col("fold"))
    compute_scores = partial(
        trees.held_out_scores,
        aggregated_df,
        conditions.owners,
        [FitSpec(settings, held_out=1)],
    )
    (scores,), job_count = run_and_count_jobs(
        spark, "levels", lambda: compute_scores(task_rows=1)
    )
    assert scores == pytest.approx(compute_scores()[0], rel=1e-9)
    assert job_count < settings.trees * settings.max_depth


def test_rows_are_packed_compactly_and_losslessly_for_region_shuffle(sets):
    train_df = sets.kept("train")
    conditions = SplitConditions.about_skills(sets.features.vocabulary)
    settings = replace(trees.SERVED_FOREST, trees=3, max_depth=2)
    n_conditions = len(conditions.owners)
    trunk = trees.fit_forest(
        train_df, sets.features.vocabulary, settings, region_rows=600
    ).trunk
    aggregated_df = (
        aggregate_training_rows(train_df, conditions, F.lit(0))
        .select("yes", "weight", "total")
        .coalesce(1)
    )
    packed_runs = regions.place(aggregated_df, trunk, n_conditions).toArrow()
    assert (
        len(packed_runs) == (trunk["child"] == 0).sum()
        and packed_runs.nbytes < 16 * settings.trees * aggregated_df.count()
    )
    unpacked = packing.unpack_runs(
        packed_runs, regions.record_dtype(aggregated_df, n_conditions)
    )
    active_indices = [
        np.flatnonzero(mask).tolist()
        for mask in regions.unpack_conditions(unpacked, n_conditions)
    ]
    input_rows = [
        (sorted(row.yes), row.weight, row.total) for row in aggregated_df.collect()
    ]
    assert sorted(zip(active_indices, unpacked["weight"], unpacked["total"])) == sorted(
        input_rows * settings.trees
    )


@pytest.mark.parametrize("task_cells, shuffles", [(2**25, 1), (1024, 2)])
def test_trees_over_shuffle_limit_share_rows_or_train_in_batches(
    toy, monkeypatch, task_cells, shuffles
):
    conditions = SplitConditions.about_skills(VOCABULARY)
    settings = TreeSettings(9, 2, 3, min_leaf=2, bootstrap=True)
    aggregated_df = aggregate_training_rows(toy, conditions, F.col("fold"))
    shuffle_calls = []
    original_by_region = regions.by_region
    fit_specs = [
        FitSpec(replace(settings, trees=n_trees), held_out=fold)
        for n_trees in (4, 9)
        for fold in (1, 2)
    ]
    expected = trees.held_out_scores(aggregated_df, conditions.owners, fit_specs)
    monkeypatch.setattr(regions, "SHUFFLED_CELLS", 1)
    monkeypatch.setattr(regions, "TASK_CELLS", task_cells)
    monkeypatch.setattr(
        regions,
        "by_region",
        lambda *args: shuffle_calls.append(len(args)) or original_by_region(*args),
    )
    assert (
        trees.held_out_scores(aggregated_df, conditions.owners, fit_specs, 200)
        == expected
    )
    assert len(shuffle_calls) == shuffles


def test_distributed_boosting_respects_min_split(toy):
    conditions = SplitConditions.about_skills(VOCABULARY)
    settings = TreeSettings(1, 3, min_split=200, learning_rate=0.5)
    aggregated_df = aggregate_training_rows(toy, conditions, F.col("fold"))
    fit_specs = [FitSpec(settings, held_out=fold) for fold in (1, 2)]
    single_task_scores, distributed_scores = (
        np.array(trees.held_out_scores(aggregated_df, conditions.owners, fit_specs, n))
        for n in (10_000, 1)
    )
    assert distributed_scores == pytest.approx(single_task_scores, rel=1e-9)


def test_large_forest_deduplicates_feature_vectors_before_scoring(
    toy, request, monkeypatch
):
    model = trees.fit_forest(toy, VOCABULARY, TreeSettings(trees=3, max_depth=4))
    row_counts = []
    original_place = regions.place
    expected = collect_predictions(model, toy)
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(
        regions,
        "place",
        lambda df, *args: row_counts.append(df.count()) or original_place(df, *args),
    )
    assert np.array_equal(collect_predictions(model, toy), expected)
    assert row_counts == [
        toy.select(SplitConditions.about_skills(VOCABULARY).yes).distinct().count()
    ]


@pytest.mark.parametrize("grove_bytes, trunks_dealing", [(2**25, 1), (1, 70)])
def test_trees_that_fit_in_one_task_share_scoring_input(
    toy, monkeypatch, grove_bytes, trunks_dealing
):
    model = trees.fit_forest(
        toy,
        VOCABULARY,
        TreeSettings(trees=70, max_depth=5, split_features=3),
        region_rows=60,
    )
    expected = collect_predictions(model, toy)
    root_counts = []
    original_place = regions.place

    def place_spy(df, trunk, width):
        root_counts.append((trunk["depth"] == 0).sum())
        return original_place(df, trunk, width)

    monkeypatch.setattr(trees, "BROADCAST_MODEL_BYTES", -1)
    monkeypatch.setattr(trees, "GROVE_BYTES", grove_bytes)
    monkeypatch.setattr(trees, "GROVE_ROWS", 50)
    monkeypatch.setattr(regions, "place", place_spy)
    assert np.array_equal(collect_predictions(model, toy), expected)
    assert root_counts == [trunks_dealing]
