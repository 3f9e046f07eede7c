"""Build a star schema from the marts and denormalize it to one row per offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.salary import is_finite, midpoint
from skillharbor.functions.seniority import parse_seniority_level
from skillharbor.operators import tags
from skillharbor.operators.quality import find_orphan_keys
from skillharbor.operators.skew import lookup_join, number_rows
from skillharbor.runtime import run_concurrently, materialize
from skillharbor.sources.schemas import get_column_names
from skillharbor.sources.star import StarSchema

# Uninformative values in the skill dictionary, and the prefix that identifies language skills.
NOISE_TOKENS = ("SPEC", "OTHER", "NONE")
NOISE_SKILLS = (*NOISE_TOKENS, "FRENCH")
LANGUAGE_PREFIX = "LANG"
JOB_DETAIL_COLUMNS = (
    "salary_low",
    "salary_high",
    "seniority_label",
    "category",
    "segment",
)
OFFER_COLUMNS = ("job_id", "category", "segment", "seniority", "salary_mean", "skills")


def build_star(
    offer_mart: DataFrame, skill_mart: DataFrame, dim_categories: DataFrame
) -> StarSchema:
    """Build a star schema with new surrogate keys. A job with multiple links uses the link that sorts first.

    Segments are copied from the existing ``dim_categories`` by case-insensitive name match. If
    ``skill_mart`` includes each link's ``offer_id``, it does not need a ``job_link`` column.
    """
    first_link = F.min(
        F.struct("job_link", "salary_low", "salary_high", "seniority_label", "category")
    )
    jobs = materialize(
        offer_mart.groupBy("job_id")
        .agg(first_link.alias("first"))
        .select("job_id", "first.*")
    )
    job_key = (
        F.col("offer_id").alias("job_id")
        if "offer_id" in skill_mart.columns
        else "job_link"
    )
    job_tags = tags.with_tag_key(skill_mart).select(
        job_key, F.col("tag_key").alias("tag"), "skill"
    )
    skills, levels, categories = run_concurrently(
        jobs.sparkSession,
        lambda: number_rows(
            job_tags.select("tag", "skill").distinct(), ["tag"], "skill_key"
        ),
        lambda: number_rows(
            jobs.select("seniority_label").dropna().distinct(),
            ["seniority_label"],
            "seniority_key",
        ),
        lambda: number_rows(
            jobs.select("category").dropna().distinct(), ["category"], "category_key"
        ),
    )
    normalized_category = F.upper("category").alias("name")
    segments = dim_categories.groupBy(normalized_category).agg(
        F.min_by("segment", "category_key").alias("segment")
    )
    facts = lookup_join(job_tags, skills.drop("skill"), "tag")
    if "job_id" not in facts.columns:
        facts = lookup_join(facts, offer_mart.select("job_link", "job_id"), "job_link")
    star = StarSchema(
        fact_skills=facts.select("job_id", "skill_key").distinct(),
        dim_jobs=lookup_join(
            lookup_join(jobs, levels, "seniority_label", "left"),
            categories,
            "category",
            "left",
        ),
        dim_skills=skills,
        dim_seniority=levels,
        dim_categories=categories.select("*", normalized_category).join(
            segments, "name", "left"
        ),
    )
    return StarSchema(
        *(
            df.select(*get_column_names(table_name))
            for table_name, df in star._asdict().items()
        )
    )


def find_orphan_foreign_keys(star: StarSchema) -> list[DataFrame]:
    """Return a ``find_orphan_keys`` report for each of the star schema's four foreign keys."""
    return [
        find_orphan_keys(
            star.fact_skills, star.dim_jobs, "job_id", "fact_skills.job_id"
        ),
        find_orphan_keys(
            star.fact_skills, star.dim_skills, "skill_key", "fact_skills.skill_key"
        ),
        find_orphan_keys(
            star.dim_jobs, star.dim_seniority, "seniority_key", "dim_jobs.seniority_key"
        ),
        find_orphan_keys(
            star.dim_jobs, star.dim_categories, "category_key", "dim_jobs.category_key"
        ),
    ]


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join the fact table to all dimensions without applying cleaning rules. Assumes referential integrity."""
    facts = lookup_join(star.fact_skills, star.dim_jobs, "job_id")
    for dimension in (star.dim_skills, star.dim_seniority, star.dim_categories):
        facts = lookup_join(facts, dimension, dimension.columns[0], "left")
    return facts.select(
        "job_id", F.col("tag").alias("tag_key"), "skill", *JOB_DETAIL_COLUMNS
    )


def is_language(token: Column) -> Column:
    return token.startswith(LANGUAGE_PREFIX)


def _enrich_jobs(star: StarSchema) -> DataFrame:
    """Add each job's seniority level, category, salary midpoint and first rejection reason (``flaw``), if any."""
    levels = star.dim_seniority.withColumn(
        "seniority", parse_seniority_level(F.col("seniority_label"))
    )
    categories = star.dim_categories.withColumn("category", F.upper("category"))
    jobs = lookup_join(
        lookup_join(star.dim_jobs, levels, "seniority_key", "left"),
        categories,
        "category_key",
        "left",
    )
    low = F.col("salary_low")
    high = F.col("salary_high")
    rejection_reason = (
        F.when(~F.coalesce(is_finite(low) & is_finite(high), F.lit(False)), "no_salary")
        .when(low > high, "inverted")
        .when(F.isnull("seniority_label") | F.isnull("category"), "no_dimension")
    )
    return jobs.withColumns(
        {"salary_mean": midpoint(low, high), "flaw": rejection_reason}
    )


def _get_valid_jobs(star: StarSchema) -> DataFrame:
    return _enrich_jobs(star).filter(F.isnull("flaw"))


def _join_valid_skills(star: StarSchema) -> DataFrame:
    """Join facts to their skills, filtering ``NOISE_SKILLS`` out of the dimension before any shuffle."""
    skills = star.dim_skills.select("skill_key", F.upper("skill").alias("skill"))
    return lookup_join(
        star.fact_skills,
        skills.filter(~F.col("skill").isin(*NOISE_SKILLS)),
        "skill_key",
    )


def _aggregate_skill_sets(star: StarSchema) -> DataFrame:
    """Aggregate each job's skills, with and without languages.

    The sets are merged map-side, and their size is bounded by the skill dictionary.
    """
    skill_sets = (
        _join_valid_skills(star)
        .groupBy("job_id")
        .agg(F.collect_set("skill").alias("skills_and_languages"))
    )
    return skill_sets.withColumn(
        "skills",
        F.sort_array(
            F.filter("skills_and_languages", lambda skill: ~is_language(skill))
        ),
    )


def build_skill_facts(star: StarSchema) -> DataFrame:
    """Return skill facts for valid jobs, excluding noise skills and retaining duplicates."""
    facts = lookup_join(
        _join_valid_skills(star),
        _get_valid_jobs(star).select("job_id", *JOB_DETAIL_COLUMNS),
        "job_id",
    )
    return facts.select("job_id", "skill", *JOB_DETAIL_COLUMNS)


def market_offers(star: StarSchema) -> DataFrame:
    """Return one row per job in ``build_skill_facts``, with its seniority, salary midpoint and sorted skill set."""
    return (
        _aggregate_skill_sets(star)
        .join(_get_valid_jobs(star), "job_id")
        .select(*OFFER_COLUMNS)
    )


def get_job_rejection_reasons(star: StarSchema) -> DataFrame:
    """Return every job with the first reason it is excluded from ``market_offers``, or null if it is included."""
    jobs_with_skills = (
        _join_valid_skills(star)
        .select("job_id")
        .distinct()
        .withColumn("skilled", F.lit(True))
    )
    rejection_reason = F.coalesce(
        "flaw", F.when(F.isnull("skilled"), "no_skill")
    ).alias("flaw")
    return (
        _enrich_jobs(star)
        .join(jobs_with_skills, "job_id", "left")
        .select("job_id", "seniority", "salary_mean", rejection_reason)
    )


def build_offer_tokens(star: StarSchema) -> DataFrame:
    """Unpivot each offer's skills, seniority and category into rows. ``kind`` disambiguates same-named tokens."""

    def make_token(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("token"))

    tokens = F.concat(
        F.transform("skills_and_languages", lambda skill: make_token("skill", skill)),
        F.array(
            make_token("seniority", F.upper("seniority_label")),
            make_token("category", F.col("category")),
        ),
    )
    unpivoted = (
        _aggregate_skill_sets(star)
        .join(_get_valid_jobs(star), "job_id")
        .select("job_id", F.inline(tokens), "salary_mean")
    )
    return unpivoted.filter(~F.col("token").isin(*NOISE_TOKENS))
