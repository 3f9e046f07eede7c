"""Data quality audit jobs for the raw tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.operators import quality, tags
from skillharbor.operators.star import find_orphan_foreign_keys
from skillharbor.sources.star import StarSchema
from skillharbor.sources.store import Store

RAW_STORES = ("job_links", "raw_offers", "raw_skills", "raw_equipment")
# Candidate primary keys, as (table, column).
CANDIDATE_KEYS = (
    ("job_links", "job_link"),
    ("raw_offers", "job_link"),
    ("raw_offers", "job_id"),
    ("raw_skills", "skill_id"),
)
# Maps each child table to the parent table that its job_link foreign key references.
LINK_PARENTS = {
    "raw_skills": "raw_offers",
    "raw_equipment": "raw_offers",
    "raw_offers": "job_links",
}


def table_profile(
    spark: SparkSession, source: str, target: str | None = None, preview_rows: int = 10
) -> DataFrame:
    """Count rows and nulls for every column of the raw tables, and write a preview of each table."""
    raw_tables = {table: Store(spark, source).read(table) for table in RAW_STORES}
    previews = {
        f"{table}_preview": df.limit(preview_rows) for table, df in raw_tables.items()
    }
    Store.for_output(spark, target).replace_all(previews)
    return quality.union_all(
        quality.profile_columns(df, table) for table, df in raw_tables.items()
    )


def category_link_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rank the listing categories by their number of stored links."""
    return quality.rank_categories(Store(spark, source).read("job_links"))


def duplicate_links(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each duplicated link."""
    return quality.duplicate_links(Store(spark, source).read("job_links"))


def duplicate_link_details(spark: SparkSession, source: str) -> DataFrame:
    """List the rows with duplicate offer IDs to show which categories they appear in."""
    return quality.get_duplicate_details(Store(spark, source).read("job_links"))


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """List null and duplicate values in the candidate primary keys."""
    input_store = Store(spark, source)
    reports = [
        quality.find_key_violations(input_store.read(table), key, f"{table}.{key}")
        for table, key in CANDIDATE_KEYS
    ]
    tag_violations_df = quality.find_key_violations(
        input_store.read("dim_skills"), F.lower("tag"), "dim_skills.tag"
    )
    return quality.union_all([*reports, tag_violations_df])


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values in the raw tables and the star schema that have no parent row."""
    input_store = Store(spark, source)
    reports = [
        quality.find_orphan_keys(
            input_store.read(child),
            input_store.read(parent),
            "job_link",
            f"{child}.job_link",
        )
        for child, parent in LINK_PARENTS.items()
    ]
    return quality.union_all(
        [*reports, *find_orphan_foreign_keys(StarSchema.read(input_store))]
    )


def unmapped_tags(spark: SparkSession, source: str) -> DataFrame:
    """Rank tags missing from the skill dictionary by offer count, to prioritize which to add."""
    input_store = Store(spark, source)
    return tags.find_unmapped_tags(
        input_store.read("raw_skills"), input_store.read("dim_skills")
    )
