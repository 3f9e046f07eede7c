"""Jobs that train, tune and compare the salary models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillharbor.models import linear, neighbours, screening, tuning
from skillharbor.models.evaluation import SalaryModel, regression_metrics
from skillharbor.models.kernel import KernelModel
from skillharbor.models.linear import LinearModel
from skillharbor.models.splitting import TreeSettings
from skillharbor.models.trees import (
    BOOSTED_RIVAL,
    SERVED_FOREST,
    TreeModel,
    fit_boosted,
    fit_forest,
)
from skillharbor.operators.features import FeatureSet
from skillharbor.operators.market import ModellingSets
from skillharbor.operators.outliers import (
    HIGHEST_SALARY,
    KEPT,
    LOWEST_SALARY,
    SalaryBounds,
)
from skillharbor.operators.quality import union_all
from skillharbor.operators.skew import spread
from skillharbor.operators.splits import TEST, TRAIN, VALIDATION, only
from skillharbor.operators.star import market_offers
from skillharbor.plans import inputs
from skillharbor.runtime import run_concurrently, materialize
from skillharbor.sources.store import Store

FOREST_FOLDER = "forest"
SCORED = "scored"


def _train_forest(
    datasets: ModellingSets, settings: TreeSettings = SERVED_FOREST
) -> TreeModel:
    return fit_forest(datasets.kept(TRAIN), datasets.features.vocabulary, settings)


def _train_and_save_forest(
    datasets: ModellingSets, settings: TreeSettings, store: Store
) -> ModellingSets:
    """Train and save a forest with its bounds and features, and return modelling sets based on the saved state."""
    return run_concurrently(
        store.spark,
        lambda: datasets.save_state(store),
        lambda: _train_forest(datasets, settings).save(store),
    )[0]


def _train_boosted(
    datasets: ModellingSets, settings: TreeSettings = BOOSTED_RIVAL
) -> TreeModel:
    return fit_boosted(
        datasets.kept(TRAIN, VALIDATION),
        datasets.features.vocabulary,
        F.col("split") == VALIDATION,
        settings,
    )


def _predict_salaries(model: SalaryModel, datasets: ModellingSets) -> DataFrame:
    offers = spread(
        datasets.kept().select("job_id", "split", "salary_mean", "seniority", "skills")
    )
    return model.predict(offers).drop("seniority", "skills")


def train_salary_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trees: int = SERVED_FOREST.trees,
    max_depth: int = SERVED_FOREST.max_depth,
    split_features: int = SERVED_FOREST.split_features,
    min_leaf: int = SERVED_FOREST.min_leaf,
    min_split: int = SERVED_FOREST.min_split,
    bootstrap: bool = SERVED_FOREST.bootstrap,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Fit the random forest on the training set, save it, and score all cleaned offers using the saved state."""
    settings = TreeSettings(
        trees, max_depth, split_features, min_leaf, min_split, bootstrap
    )
    datasets = inputs.build_modelling_sets(spark, source, (lowest, highest))
    outputs = Store.for_output(spark, target)
    reloaded_datasets = _train_and_save_forest(
        datasets, settings, model_store := outputs.within(FOREST_FOLDER)
    )
    predictions = outputs.replace(
        "forest_predictions",
        _predict_salaries(TreeModel.load(model_store), reloaded_datasets),
    )
    outputs.replace(
        "forest_metrics",
        regression_metrics(only(predictions, VALIDATION, TEST), "split"),
    )
    return predictions


def score_new_offers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Evaluate a saved forest on the offers in the raw tables to check for drift, without fitting on them.

    ``model`` is the target of a previous ``train_salary_model`` run. If omitted, a forest is first trained
    on the star schema.
    """
    outputs = Store.for_output(spark, target)
    model_store = Store(spark, model or outputs.folder).within(FOREST_FOLDER)
    training_tasks = (
        []
        if model
        else [
            lambda: _train_and_save_forest(
                inputs.build_modelling_sets(spark, source), SERVED_FOREST, model_store
            )
        ]
    )
    star, *_ = run_concurrently(
        spark, lambda: inputs.build_star_from_raw(spark, source), *training_tasks
    )
    load_tasks = (
        partial(artifact_cls.load, model_store)
        for artifact_cls in (TreeModel, SalaryBounds, FeatureSet)
    )
    offers, forest, bounds, features = run_concurrently(
        spark, lambda: materialize(market_offers(star)), *load_tasks
    )
    outcome = (
        F.when(bounds.verdict == KEPT, SCORED)
        .otherwise(bounds.verdict)
        .alias("outcome")
    )
    offers_with_outcome = features.restrict(offers).select(
        "job_id", outcome, "seniority", "salary_mean", "skills"
    )
    is_scored = F.col("outcome") == SCORED
    predictions = outputs.replace(
        "new_offer_predictions",
        forest.predict(spread(offers_with_outcome.filter(is_scored))),
    )
    outcome_counts = offers_with_outcome.groupBy("outcome").agg(
        F.count("*").alias("n_offers")
    )
    outputs.replace_all(
        {
            "new_offer_trims": outcome_counts,
            "new_offer_metrics": regression_metrics(predictions),
        }
    )
    return union_all([predictions, offers_with_outcome.filter(~is_scored)])


def boosted_salary_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trees: int = BOOSTED_RIVAL.trees,
    max_depth: int = BOOSTED_RIVAL.max_depth,
    split_features: int = BOOSTED_RIVAL.split_features,
    min_leaf: int = BOOSTED_RIVAL.min_leaf,
    min_split: int = BOOSTED_RIVAL.min_split,
    learning_rate: float = BOOSTED_RIVAL.learning_rate,
) -> DataFrame:
    """Fit boosted trees on the training set with early stopping on validation error, and score all cleaned offers."""
    settings = TreeSettings(
        trees,
        max_depth,
        split_features,
        min_leaf,
        min_split,
        learning_rate=learning_rate,
    )
    datasets = inputs.build_modelling_sets(spark, source)
    outputs = Store.for_output(spark, target)
    predictions = outputs.replace(
        "boosted_predictions",
        _predict_salaries(_train_boosted(datasets, settings), datasets),
    )
    outputs.replace(
        "boosted_metrics", regression_metrics(only(predictions, VALIDATION), "split")
    )
    return predictions


def kernel_salary_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit an RBF kernel regression on the training set and score all cleaned offers."""
    datasets = inputs.build_modelling_sets(spark, source)
    return _predict_salaries(
        KernelModel.fit(datasets.kept(TRAIN), datasets.features), datasets
    )


def linear_salary_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit an OLS model on the serving dataset, save it, and return the coefficients of the standardised features."""
    market = inputs.serving_market(spark, source)
    return LinearModel.fit(market.offers, market.features).save(
        Store.for_output(spark, target).within("linear_model")
    )


def penalized_salary_models(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the lasso and elastic-net coefficients over the penalty grid, and write their comparison with OLS."""
    market = inputs.serving_market(spark, source)
    models = LinearModel.fit_each(
        market.offers, market.features, [linear.LEAST_SQUARES, *linear.PENALTY_GRID]
    )
    coefficients = linear.coefficient_table(spark, models).filter(
        F.col("feature") != linear.INTERCEPT
    )
    penalized_coefficients = coefficients.filter("alpha > 0")
    ols_coefficients = coefficients.filter("alpha = 0").select(
        "feature", F.col("coefficient").alias("ols_coefficient")
    )
    comparisons = {
        "coefficient_comparison": penalized_coefficients.join(
            ols_coefficients, "feature"
        ),
        "coefficient_correlations": linear.coefficient_correlations(spark, models),
    }
    Store.for_output(spark, target).replace_all(comparisons)
    return penalized_coefficients.drop("model")


def linear_model_tuning(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cross-validate the linear models on the training set, refit the best of each type and write its coefficients."""
    datasets = inputs.build_modelling_sets(spark, source)
    scores, best_models = tuning.tune_linear(datasets.kept(TRAIN), datasets.features)
    Store.for_output(spark, target).replace(
        "tuned_coefficients", linear.coefficient_table(spark, best_models)
    )
    return scores


def forest_tuning(
    spark: SparkSession, source: str, grid: str | None = None
) -> DataFrame:
    """Cross-validate forest hyperparameters in three stages: tree count and depth, sampling, then split and leaf sizes.

    ``grid`` overrides the search stages as JSON, such as [{"trees": [10, 50]}, {"min_leaf": [1, 5]}].
    """
    datasets = inputs.build_modelling_sets(spark, source)
    search = tuning.FOREST_SEARCH.with_grid(grid)
    return tuning.tune_trees(datasets.kept(TRAIN), datasets.features, search).drop(
        "learning_rate"
    )


def boosting_tuning(
    spark: SparkSession, source: str, grid: str | None = None
) -> DataFrame:
    """Cross-validate boosting hyperparameters in three stages: rounds and learning rate, tree shape, then features per split.

    ``grid`` overrides the search stages as JSON, such as [{"trees": [10, 50], "learning_rate": [0.1, 0.3]}].
    """
    datasets = inputs.build_modelling_sets(spark, source)
    search = tuning.BOOSTING_SEARCH.with_grid(grid)
    return tuning.tune_trees(datasets.kept(TRAIN), datasets.features, search).drop(
        "bootstrap"
    )


def feature_count_sweep(
    spark: SparkSession, source: str, most: int = tuning.MOST_FEATURES
) -> DataFrame:
    """Return a linear model's validation error by feature count, adding features in rank order."""
    return tuning.linear_sweep(inputs.load_trimmed_split_offers(spark, source), most)


def boosted_feature_sweep(
    spark: SparkSession, source: str, most: int = tuning.MOST_FEATURES
) -> DataFrame:
    """Return a boosted model's validation error by feature count, adding features in rank order."""
    return tuning.boosted_sweep(inputs.load_trimmed_split_offers(spark, source), most)


def model_screening(spark: SparkSession, source: str) -> DataFrame:
    """Cross-validate eight untuned models on selected features and on principal components to find tuning candidates."""
    datasets = inputs.build_modelling_sets(spark, source)
    return screening.screen(datasets.kept(TRAIN), datasets.features)


def model_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the predictions of the linear, forest and boosted models, and return their regression metrics per split."""
    datasets = inputs.build_modelling_sets(spark, source)
    training_tasks = {
        "linear": lambda: LinearModel.fit(datasets.kept(TRAIN), datasets.features),
        "forest": lambda: _train_forest(datasets),
        "boosted": lambda: _train_boosted(datasets),
    }
    models = zip(
        training_tasks, run_concurrently(spark, *training_tasks.values()), strict=True
    )
    predictions = union_all(
        _predict_salaries(model, datasets).withColumn("model", F.lit(name))
        for name, model in models
    )
    saved_predictions = Store.for_output(spark, target).replace(
        "model_predictions", predictions
    )
    return regression_metrics(saved_predictions, "model", "split")


def feature_importance(spark: SparkSession, source: str, top: int = 30) -> DataFrame:
    """Return the top features of the ``train_salary_model`` forest, ranked by the error reduction from their splits."""
    sort_order = F.desc("importance"), "feature"
    top_features = (
        _train_forest(inputs.build_modelling_sets(spark, source))
        .importances()
        .orderBy(*sort_order)
        .limit(top)
    )
    return top_features.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("importance_rank"), "*"
    )


def approx_similar_offers(
    spark: SparkSession, source: str, k: int = neighbours.NEIGHBOURS
) -> DataFrame:
    """Compare each offer's salary in the serving dataset with the mean salary of its approximate nearest neighbours."""
    market = inputs.serving_market(spark, source)
    skill_order = neighbours.rarest_skills_first(market.features)
    return neighbours.similar_offers(
        market.offers, market.features.scaled_matrix, skill_order, k
    )
