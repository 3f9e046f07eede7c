"""Exploratory statistics over offers: histograms, quantiles, category profiles and skill correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.functions.batches import build_feature_matrix
from skillharbor.functions.literals import complex_literal
from skillharbor.functions.vocabulary import LEVEL_FEATURE, Vocabulary
from skillharbor.operators.features import rank_features
from skillharbor.operators.flags import FREQUENT_SKILL_MIN_SHARE
from skillharbor.operators.moments import cross_products
from skillharbor.runtime import collect_bounded

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000
PROFILE_MIN_SHARE = 0.1
# Relative tolerance below which differences are treated as floating-point error.
EQUALITY_TOLERANCE = 1e-12


def salary_histogram(offers: DataFrame, bins: int, by: str | None = None) -> DataFrame:
    """Compute ``salary_mean`` counts and densities in equal-width bins, optionally grouped by integer column ``by``.

    Empty bins are included, and the last bin includes its upper edge.
    """
    salaries = offers.select(
        (F.col(by) if by else F.lit(0)).alias("group"), "salary_mean"
    )
    min_max_rows = collect_bounded(
        salaries.groupBy("group").agg(F.min("salary_mean"), F.max("salary_mean")),
        "histograms",
    )
    ranges = {
        group: [low, high] if low < high else [low - 0.5, high + 0.5]
        for group, low, high in min_max_rows
    }
    group_range = complex_literal(ranges, "map<string,array<double>>")[
        F.col("group").cast("string")
    ]
    low = group_range[0]
    span = group_range[1] - group_range[0]
    salary_bin = F.least(
        F.floor(bins * (F.col("salary_mean") - low) / span) + 1, F.lit(bins)
    ).cast("int")
    bin_counts = salaries.groupBy("group", salary_bin.alias("bin")).count()
    histograms = bin_counts.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    bin_number, bin_width = F.col("bin"), span / bins
    n_offers = F.coalesce(F.try_element_at("counts", bin_number), F.lit(0))
    return histograms.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *([F.col("group").alias(by)] if by else []),
        bin_number,
        (low + (bin_number - 1) * bin_width).alias("bin_low"),
        (low + bin_number * bin_width).alias("bin_high"),
        n_offers.alias("n_offers"),
        (n_offers / bin_width / F.col("total")).alias("density"),
    )


def estimate_salary_quantiles(offers: DataFrame) -> DataFrame:
    """Compute approximate salary percentiles per skill and seniority level.

    The quantile sketches are merged map-side, so no task has to hold an entire group.
    """
    approx_percentiles = F.percentile_approx(
        "salary_mean", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    percentile_cols = (
        approx_percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    grouped = offers.withColumn("skill", F.explode("skills")).groupBy(
        "skill", "seniority"
    )
    return grouped.agg(F.count("*").alias("n_offers"), *percentile_cols)


def category_profile(
    offers: DataFrame, min_share: float = PROFILE_MIN_SHARE
) -> DataFrame:
    """Compute each category's mean salary, mean seniority and skill shares, with z-scores across categories.

    A measure is included, with a row for every category, if it reaches ``min_share`` in at least one category.
    """
    category_counts = dict(
        collect_bounded(offers.groupBy("category").count(), "categories")
    )
    totals = (
        offers.selectExpr(
            "*", "explode(skills || array('salary_mean', 'seniority')) as measure"
        )
        .groupBy("category", "measure")
        .agg(
            F.expr(
                "sum(decode(measure, 'salary_mean', salary_mean, 'seniority', seniority, 1)) as total"
            )
        )
    )
    category_means = (
        totals.groupBy("measure")
        .agg(
            F.expr("map_from_entries(collect_list(struct(category, total))) as totals")
        )
        .select(
            "*",
            F.explode(complex_literal(category_counts, "map<string,bigint>")).alias(
                "category", "size"
            ),
        )
        .selectExpr(
            "category",
            "measure",
            "coalesce(try_element_at(totals, category), 0) / size as measure_value",
        )
    )
    value = F.col("measure_value")
    measure_window = Window.partitionBy("measure")
    max_value = F.max(value).over(measure_window)
    has_variance = (
        max_value - F.min(value).over(measure_window) > EQUALITY_TOLERANCE * max_value
    )
    centered = F.when(has_variance, value - F.avg(value).over(measure_window))
    scored = category_means.withColumns(
        {
            "z_sample": F.try_divide(
                centered, F.stddev_samp(value).over(measure_window)
            ),
            "z_population": F.try_divide(
                centered, F.stddev_pop(value).over(measure_window)
            ),
            "greatest": max_value,
        }
    )
    return scored.filter(F.col("greatest") >= min_share).drop("greatest")


def skill_correlation(
    offers: DataFrame, min_share: float = FREQUENT_SKILL_MIN_SHARE
) -> DataFrame:
    """Return co-occurrence counts and Pearson correlations of frequent skill flags as a full matrix in long format."""
    offer_counts = {row.feature: row.n_offers for row in rank_features(offers)}
    n = offer_counts.pop(LEVEL_FEATURE, 0)
    vocabulary = Vocabulary(
        skill for skill, count in offer_counts.items() if count / n >= min_share
    )
    upper_triangle = cross_products(
        offers, lambda batch: build_feature_matrix(batch, vocabulary)[:, 1:]
    )
    full_matrix = upper_triangle.filter(f"i > 0 and j <= {len(vocabulary)}").selectExpr(
        "explode(array_distinct(array(array(i - 1, j - 1), array(j - 1, i - 1)))) as cell",
        "total",
    )
    index_a = F.col("cell")[0]
    index_b = F.col("cell")[1]
    n_both = F.col("total")
    skill_counts = complex_literal(
        [offer_counts[skill] for skill in vocabulary.skills], "array<double>"
    )
    n_a = skill_counts[index_a]
    n_b = skill_counts[index_b]
    return full_matrix.select(
        vocabulary.name(index_a).alias("skill_a"),
        vocabulary.name(index_b).alias("skill_b"),
        n_both.cast("bigint").alias("n_both"),
        F.try_divide(
            n * n_both - n_a * n_b, F.sqrt((n_a * (n - n_a)) * (n_b * (n - n_b)))
        ).alias("r"),
    )
