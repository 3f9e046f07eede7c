"""Exploratory analysis jobs: distributions, correlations, clusters and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.functions.vocabulary import LEVEL_FEATURE
from skillharbor.models.clusters import LabelledMatrix, WardTree, build_correlation_map
from skillharbor.models.components import LEADING_COMPONENTS, Components
from skillharbor.operators import statistics
from skillharbor.operators.features import compute_feature_statistics
from skillharbor.operators.flags import FREQUENT_SKILL_MIN_SHARE
from skillharbor.operators.outliers import filter_by_level_and_range
from skillharbor.operators.skew import spread
from skillharbor.plans import inputs
from skillharbor.sources.store import Store

# Ward linkage distance thresholds for merging category and skill clusters.
CATEGORY_CLUSTER_DISTANCE = 15.0
SKILL_CLUSTER_DISTANCE = 2.0
MAP_SEED = 234


def salary_histogram(spark: SparkSession, source: str, bins: int = 40) -> DataFrame:
    """Compute a density histogram of all salaries, including outliers, to show what needs trimming."""
    return statistics.salary_histogram(inputs.offers(spark, source), bins)


def salary_histogram_by_level(
    spark: SparkSession, source: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of in-range salaries per seniority level, with bins spanning each level's range."""
    in_range_df = filter_by_level_and_range(inputs.offers(spark, source))
    return statistics.salary_histogram(in_range_df, bins, by="seniority").drop(
        "density"
    )


def approx_salary_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentile for each skill and level."""
    return statistics.estimate_salary_quantiles(
        inputs.load_trimmed_offers(spark, source)
    )


def category_profile(
    spark: SparkSession, source: str, min_share: float = statistics.PROFILE_MIN_SHARE
) -> DataFrame:
    """Compute z-scores of salary, seniority and skill demand across categories, for use in a heatmap."""
    return statistics.category_profile(
        inputs.load_trimmed_offers(spark, source), min_share
    )


def salary_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Rank the skill and seniority features by their correlation with salary."""
    return compute_feature_statistics(inputs.load_trimmed_offers(spark, source)).select(
        "feature", "r", "r_rank"
    )


def frequent_skills(
    spark: SparkSession, source: str, cutoff: float = FREQUENT_SKILL_MIN_SHARE
) -> DataFrame:
    """Return offer counts and shares for skills frequent enough to correlate, cluster and embed."""
    skill_stats_df = compute_feature_statistics(
        inputs.load_trimmed_offers(spark, source)
    ).filter(F.col("feature") != LEVEL_FEATURE)
    return skill_stats_df.selectExpr(
        "feature as skill", "n_offers", "mean as share"
    ).filter(F.col("share") >= cutoff)


def skill_correlation(
    spark: SparkSession, source: str, cutoff: float = FREQUENT_SKILL_MIN_SHARE
) -> DataFrame:
    """Compute the co-occurrence count and correlation for each pair of frequent skills."""
    return statistics.skill_correlation(
        inputs.load_trimmed_offers(spark, source), cutoff
    )


def category_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    threshold: float = CATEGORY_CLUSTER_DISTANCE,
) -> DataFrame:
    """Cluster categories by profile as a basis for market segments, and write the linkage table."""
    tree = WardTree.fit(
        LabelledMatrix.of(
            category_profile(spark, source), "category", "measure", "z_population"
        )
    )
    Store.for_output(spark, target).replace("category_merges", tree.merge_table(spark))
    return tree.cut(spark, threshold, "category")


def _build_correlation_matrix(spark: SparkSession, source: str) -> LabelledMatrix:
    return LabelledMatrix.of(
        skill_correlation(spark, source), "skill_a", "skill_b", "r"
    )


def skill_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    threshold: float = SKILL_CLUSTER_DISTANCE,
) -> DataFrame:
    """Cluster frequent skills by their rows in the correlation matrix, and write the linkage table."""
    tree = WardTree.fit(_build_correlation_matrix(spark, source))
    Store.for_output(spark, target).replace("skill_merges", tree.merge_table(spark))
    return tree.cut(spark, threshold, "skill")


def skill_map(spark: SparkSession, source: str, seed: int = MAP_SEED) -> DataFrame:
    """Return each frequent skill's cluster and embedding coordinates, placing correlated skills close together."""
    correlation_matrix = _build_correlation_matrix(spark, source)
    clusters_df = WardTree.fit(correlation_matrix).cut(
        spark, SKILL_CLUSTER_DISTANCE, "skill"
    )
    return clusters_df.select("skill", "cluster_name").join(
        build_correlation_map(spark, correlation_matrix, seed), "skill"
    )


def pca_variance(spark: SparkSession, source: str) -> DataFrame:
    """Return the scree table: each component's explained variance and whether it meets the Kaiser criterion."""
    return (
        Components.fit(inputs.load_trimmed_offers(spark, source))
        .table(spark)
        .drop("loadings")
    )


def pca_loadings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save the principal components, and return the feature loadings of those that meet the Kaiser criterion."""
    components = Components.fit(inputs.load_trimmed_offers(spark, source))
    components_df = components.save(
        Store.for_output(spark, target).within("projection")
    )
    return components.named_loadings(components_df.filter("kaiser"))


def pca_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    leading: int = LEADING_COMPONENTS,
) -> DataFrame:
    """Save the projection, write every offer's scores on the Kaiser components, and return the leading scores."""
    offers_df = inputs.load_trimmed_offers(spark, source)
    output_store = Store.for_output(spark, target)
    components = Components.fit(offers_df)
    components.save(output_store.within("projection"))
    scores_df = spread(offers_df).select(
        "job_id", components.kaiser().scores().alias("scores")
    )
    return output_store.replace("component_scores", scores_df).withColumn(
        "scores", F.slice("scores", 1, leading)
    )
