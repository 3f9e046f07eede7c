"""Streaming jobs. Each processes the files available in the ``landing`` folder and then stops.

When rerun with the same target, a job resumes from its checkpoint. Without a landing folder, it backfills its
tables by replaying the files of the stored table in ``source``. Only a table with one or two files is first
split into smaller files, which are staged in ``landing/<table>.parquet`` under the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.plans import inputs
from skillharbor.sources.store import Store
from skillharbor.streaming import files, tables


def _open_stream_and_store(
    spark: SparkSession,
    source: str,
    target: str | None,
    landing: str | None,
    table: str,
) -> tuple[DataFrame, Store]:
    output_store = Store.for_output(spark, target)
    if landing:
        return files.landing(spark, landing, table), output_store
    return (
        files.replay(Store(spark, source), table, output_store.within("landing")),
        output_store,
    )


def stream_offer_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
    root: str = BOARD_BASE_URL,
) -> DataFrame:
    """Parse incoming offer pages into offer, tag and equipment tables, and summarise each written offer."""
    output_tables = tables.ingest_offers(
        *_open_stream_and_store(spark, source, target, landing, "offer_pages"), root
    )
    summary_columns = (
        "job_link",
        "job_id",
        "fetch_id",
        "collect_date",
        "title",
        "salary_low",
        "salary_high",
    )
    summary_df = output_tables["offers"].select(*summary_columns)
    for table in ("tags", "equipment"):
        counts_df = (
            output_tables[table]
            .groupBy("job_link")
            .agg(F.count("*").alias(f"n_{table}"))
        )
        summary_df = summary_df.join(counts_df, "job_link", "left").fillna(
            {f"n_{table}": 0}
        )
    return summary_df


def stream_link_discovery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Track offers that appear on incoming listing pages but are missing from the ``job_links`` table."""
    listings, output_store = _open_stream_and_store(
        spark, source, target, landing, "listing_pages"
    )
    return tables.discover_links(
        listings, Store(spark, source).read("job_links"), output_store
    )


def stream_skill_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain exact running counts of offers and tag rows per canonical skill."""
    raw_skills, output_store = _open_stream_and_store(
        spark, source, target, landing, "raw_skills"
    )
    return tables.count_skill_demand(
        raw_skills, Store(spark, source).read("dim_skills"), output_store
    )


def stream_weekly_salaries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain offer counts and mean salary per week and category, updating past weeks for late-arriving offers."""
    return tables.summarize_weeks(
        *_open_stream_and_store(spark, source, target, landing, "raw_offers")
    )


def stream_profile_advice(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute reach and the best next skill once per incoming profile, using the saved market ``model`` if given."""
    profiles, output_store = _open_stream_and_store(
        spark, source, target, landing, "user_profiles"
    )
    return tables.answer_profiles(
        profiles,
        inputs.load_or_fit_advisor(spark, source, model).index.stored(),
        output_store,
    )
