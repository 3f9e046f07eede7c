"""End-to-end market analysis job for teams that receive the star schema as CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.models.clusters import LabelledMatrix, WardTree
from skillharbor.operators import statistics
from skillharbor.operators.features import FeatureSet, compute_feature_statistics
from skillharbor.operators.market import ServingMarket
from skillharbor.operators.outliers import (
    HIGHEST_SALARY,
    LOWEST_SALARY,
    SalaryBounds,
    build_cleaning_funnel,
)
from skillharbor.operators.star import get_job_rejection_reasons, market_offers
from skillharbor.plans.exploration import (
    CATEGORY_CLUSTER_DISTANCE,
    SKILL_CLUSTER_DISTANCE,
)
from skillharbor.runtime import run_concurrently, materialize
from skillharbor.sources.star import StarSchema
from skillharbor.sources.store import Store


def analyse_csv_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    lowest: float = LOWEST_SALARY,
    highest: float = HIGHEST_SALARY,
) -> DataFrame:
    """Clean, profile and cluster the market data in a folder of five CSV exports, and return a per-skill report.

    ``lowest`` and ``highest`` define the valid salary range. Writes the output tables of ``cleaning_funnel``,
    ``salary_bounds``, ``serving_market``, ``category_profile``, ``category_clusters``, ``skill_correlation`` and
    ``skill_clusters`` to the target, along with the returned ``skill_report``.
    """
    star = StarSchema.read_csv(Store(spark, source))
    outputs = Store.for_output(spark, target)
    salary_range = lowest, highest
    offers, _ = run_concurrently(
        spark,
        lambda: materialize(market_offers(star)),
        lambda: outputs.replace(
            "cleaning_funnel",
            build_cleaning_funnel(
                materialize(get_job_rejection_reasons(star).drop("job_id")),
                salary_range,
            ),
        ),
    )
    bounds = SalaryBounds.fit(offers, salary_range)
    trimmed_offers = bounds.trim(offers)
    features, skill_stats, skill_clusters, *_ = run_concurrently(
        spark,
        lambda: _publish_market(trimmed_offers, outputs),
        lambda: compute_feature_statistics(trimmed_offers).selectExpr(
            "feature as skill", "n_offers", "mean as share", "r"
        ),
        lambda: _publish_skill_clusters(trimmed_offers, outputs),
        lambda: _publish_categories(trimmed_offers, outputs),
        lambda: bounds.save(outputs),
    )
    skill_salaries = trimmed_offers.select(
        F.explode("skills").alias("skill"), "salary_mean"
    )
    avg_salaries = skill_salaries.groupBy("skill").agg(
        F.avg("salary_mean").alias("avg_salary")
    )
    in_vocabulary = F.isnotnull(features.vocabulary.id_of(F.col("skill"))).alias(
        "in_vocabulary"
    )
    report = avg_salaries.join(skill_stats, "skill").join(
        skill_clusters, "skill", "left"
    )
    columns = (
        "skill",
        "n_offers",
        "share",
        "avg_salary",
        "r",
        in_vocabulary,
        "cluster_name",
    )
    return outputs.replace("skill_report", report.select(*columns))


def _publish_market(trimmed_offers: DataFrame, outputs: Store) -> FeatureSet:
    features = FeatureSet.select(trimmed_offers)
    ServingMarket(features.restrict(trimmed_offers), features).save(outputs)
    return features


def _publish_skill_clusters(trimmed_offers: DataFrame, outputs: Store) -> DataFrame:
    correlations = outputs.replace(
        "skill_correlation", statistics.skill_correlation(trimmed_offers)
    )
    tree = WardTree.fit(LabelledMatrix.of(correlations, "skill_a", "skill_b", "r"))
    return outputs.replace(
        "skill_clusters", tree.cut(outputs.spark, SKILL_CLUSTER_DISTANCE, "skill")
    )


def _publish_categories(trimmed_offers: DataFrame, outputs: Store) -> None:
    profile = outputs.replace(
        "category_profile", statistics.category_profile(trimmed_offers)
    )
    tree = WardTree.fit(
        LabelledMatrix.of(profile, "category", "measure", "z_population")
    )
    outputs.replace(
        "category_clusters",
        tree.cut(outputs.spark, CATEGORY_CLUSTER_DISTANCE, "category"),
    )
