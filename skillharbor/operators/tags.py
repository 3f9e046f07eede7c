"""Map free-form skill tags to canonical skills using a manually curated dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.text import tag_key
from skillharbor.operators.skew import first_per_key, lookup_join, number_rows

UNMAPPED_SKILL = "OTHER"


def drop_empty_tags(raw_skills: DataFrame) -> DataFrame:
    """Drop rows with a null or empty tag."""
    return raw_skills.filter(F.col("tag") != "")


def with_tag_key(tags: DataFrame) -> DataFrame:
    """Add ``tag_key``, the join key for the skill dictionary."""
    return tags.withColumn("tag_key", tag_key(F.col("tag")))


def deduplicate(raw_skills: DataFrame) -> DataFrame:
    """Return the earliest row for each job ID and non-empty tag (case-insensitive)."""
    return first_per_key(
        drop_empty_tags(raw_skills), ["job_id", F.lower("tag")], ["skill_id"]
    )


def build_skill_lookup(dim_skills: DataFrame) -> DataFrame:
    """Return one uppercase skill per ``tag_key``, keeping the oldest entry if there are duplicates."""
    lookup = (
        with_tag_key(dim_skills)
        .groupBy("tag_key")
        .agg(F.upper(F.min_by("skill", "skill_key")).alias("skill"))
    )
    return lookup.withColumn("listed", F.lit(True))


def with_skill(keyed_tags: DataFrame, dim_skills: DataFrame) -> DataFrame:
    """Add a non-null canonical ``skill`` and a ``listed`` flag indicating whether the tag is in the dictionary."""
    joined = lookup_join(keyed_tags, build_skill_lookup(dim_skills), "tag_key", "left")
    return joined.fillna({"skill": UNMAPPED_SKILL, "listed": False})


def skill_lookup(raw_skills: DataFrame, dim_skills: DataFrame) -> DataFrame:
    """Return the canonical skill for each distinct tag key in ``raw_skills``."""
    return with_skill(
        with_tag_key(drop_empty_tags(raw_skills)).select("tag_key").distinct(),
        dim_skills,
    )


def find_unmapped_tags(raw_skills: DataFrame, dim_skills: DataFrame) -> DataFrame:
    """Return tag keys missing from the dictionary, ranked by the number of offers that use them."""
    unmapped = lookup_join(
        with_tag_key(drop_empty_tags(raw_skills)),
        with_tag_key(dim_skills).select("tag_key"),
        "tag_key",
        "left_anti",
    )
    counts_per_offer = unmapped.groupBy("tag_key", "job_id").agg(
        F.min(F.struct("skill_id", "tag")).alias("first"), F.count("*").alias("n_rows")
    )
    tag_counts = counts_per_offer.groupBy("tag_key").agg(
        F.min("first")["tag"].alias("first_tag"),
        F.count("*").alias("n_offers"),
        F.sum("n_rows").alias("n_rows"),
    )
    return number_rows(tag_counts, [F.desc("n_offers"), "tag_key"], "tag_rank")


def find_dominant_category(raw_skills: DataFrame, offer_mart: DataFrame) -> DataFrame:
    """Return the category with the most offers for each lowercased tag. Break ties alphabetically, nulls last."""
    tag_categories = lookup_join(
        deduplicate(raw_skills), offer_mart.select("job_link", "category"), "job_link"
    )
    counts = tag_categories.groupBy(F.lower("tag").alias("tag"), "category").agg(
        F.count("*").alias("n_offers")
    )
    sort_key = F.struct(-F.col("n_offers"), F.isnull("category"), "category")
    return counts.groupBy("tag").agg(
        F.min_by("category", sort_key).alias("category"),
        F.max("n_offers").alias("n_offers"),
    )
