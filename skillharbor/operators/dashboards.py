"""Dashboard summary tables built from the offer and skill marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.functions.salary import midpoint
from skillharbor.operators import tags
from skillharbor.operators.quality import union_all

# 2**14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
MEDIAN_BUCKET_WIDTH = 4096


def aggregate_demand_and_pay(
    raw_skills: DataFrame, offers: DataFrame, dim_skills: DataFrame
) -> DataFrame:
    """Compute the offer count, share of the category's offers and mean salary per category and skill.

    Tags are aggregated to one skill set per link before the join to avoid skew on the join key.
    """
    skills = tags.with_skill(
        tags.with_tag_key(tags.deduplicate(raw_skills)), dim_skills
    )
    skills_per_offer = skills.groupBy("job_link").agg(
        F.collect_set("skill").alias("skills")
    )
    offer_skills = skills_per_offer.join(offers, "job_link").withColumn(
        "skill", F.explode("skills")
    )
    demand = offer_skills.groupBy("category", "skill").agg(
        F.count("*").alias("n_offers"), F.avg("salary_mean").alias("avg_salary")
    )
    category_counts = offers.groupBy(F.col("category").alias("sized")).agg(
        F.count("*").alias("category_offers")
    )
    share = F.col("n_offers") / F.col("category_offers")
    return demand.join(
        category_counts, F.col("category").eqNullSafe(F.col("sized"))
    ).select("category", "skill", "n_offers", share.alias("share"), "avg_salary")


def compute_integer_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of an integer-valued column per group, ignoring nulls.

    Value counts are grouped into buckets of at most MEDIAN_BUCKET_WIDTH distinct values. Cumulative counts
    identify the one or two buckets that contain the median, and only those are exploded.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    bucket = (F.col("value") - F.pmod("value", F.lit(MEDIAN_BUCKET_WIDTH))).alias(
        "band"
    )
    buckets = counts.groupBy(*keys, bucket).agg(
        F.sum("n").alias("size"), F.collect_list(F.struct("value", "n")).alias("values")
    )
    window = Window.partitionBy(*keys)
    total = F.sum("size").over(window)
    ranked_buckets = buckets.withColumns(
        {
            "before": F.sum("size").over(window.orderBy("band")) - F.col("size"),
            "lower": F.floor((total + 1) / 2),
            "upper": F.floor(total / 2) + 1,
        }
    )
    median_buckets = ranked_buckets.filter(
        (F.col("before") < F.col("upper"))
        & (F.col("before") + F.col("size") >= F.col("lower"))
    )
    cumulative_count = F.min("before").over(window) + F.sum("n").over(
        window.orderBy("value")
    )
    exploded = median_buckets.select(
        *keys, "before", "lower", "upper", F.inline("values")
    ).withColumn("place", cumulative_count)
    lower, upper = (
        F.min(F.when(F.col("place") >= F.col(bound), F.col("value")))
        for bound in ("lower", "upper")
    )
    return exploded.groupBy(*keys).agg(midpoint(lower, upper).alias(output_column))


def summarize_salaries(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the offer count, distinct employer count and salary statistics for each group of the offer mart."""
    totals = offers.groupBy(*keys).agg(
        F.count("*").alias("n_offers"),
        F.count_distinct("company").alias("n_companies"),
        F.avg("salary_mean").alias("avg_salary"),
        F.min("salary_low").alias("min_salary"),
        F.max("salary_high").alias("max_salary"),
    )
    medians = compute_integer_median(offers, keys, "salary_mean", "median_salary")
    metrics = (
        "n_offers",
        "n_companies",
        "avg_salary",
        "median_salary",
        "min_salary",
        "max_salary",
    )
    return (
        union_all([totals, medians])
        .groupBy(*keys)
        .agg(*(F.max(metric).alias(metric) for metric in metrics))
    )


def estimate_skill_demand(
    raw_skills: DataFrame, offers: DataFrame, dim_skills: DataFrame
) -> DataFrame:
    """Count tag rows, offers and approximate distinct employers per skill, directly from ``raw_skills``.

    Tags are pre-aggregated by link and skill. This removes the join skew caused by repeatedly collected
    links and gives an exact offer count without an HLL sketch.
    """
    skills = tags.with_skill(
        tags.with_tag_key(tags.drop_empty_tags(raw_skills)), dim_skills
    )
    tag_counts = skills.groupBy("job_link", "skill").agg(F.count("*").alias("n_rows"))
    return (
        tag_counts.join(offers.select("job_link", "company"), "job_link")
        .groupBy("skill")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_offers"),
            F.hll_sketch_estimate(F.hll_sketch_agg("company", SKETCH_PRECISION)).alias(
                "n_companies"
            ),
        )
    )
