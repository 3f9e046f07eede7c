"""Find the offers pending collection and convert their pages to raw table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.operators import pages
from skillharbor.operators.listings import FETCH_ORDER
from skillharbor.operators.skew import (
    first_per_key,
    lookup_join,
    number_rows,
    apply_bloom_filter,
)
from skillharbor.sources.schemas import get_column_names

STORED = "stored"


def pending_links(job_links: DataFrame, raw_offers: DataFrame) -> DataFrame:
    """Return the distinct links whose job id is not stored, or has at least one stored row without a title."""
    job_status = raw_offers.groupBy("job_id").agg(
        F.bool_and(F.isnotnull("title")).alias("done")
    )
    distinct_links = (
        job_links.filter(F.isnotnull("job_link"))
        .select("job_id", "job_link")
        .distinct()
    )
    pending = lookup_join(
        distinct_links,
        job_status.filter("done").select("job_id"),
        "job_id",
        "left_anti",
    )
    return pending.select("job_link").distinct()


def collect(
    worklist: DataFrame,
    offer_pages: DataFrame,
    raw_offers: DataFrame,
    root: str = BOARD_BASE_URL,
) -> DataFrame:
    """Return each pending link with a ``status`` and the fields of its earliest page that has a title.

    The status is ``no_page``, ``no_title``, ``duplicate`` (the link is already stored) or ``stored``.
    A Bloom filter drops most unrelated pages before parsing; the exact join runs after the HTML is dropped.
    """
    candidate_pages = apply_bloom_filter(
        pages.with_offer_identity(offer_pages, root), worklist, "job_link"
    )
    parsed = pages.parse(candidate_pages).withColumn("untitled", F.isnull("title"))
    best_pages = first_per_key(parsed, ["job_link"], ["untitled", *FETCH_ORDER])
    existing_links = raw_offers.select("job_link", F.lit(True).alias("held"))
    status = (
        F.when(F.isnull("fetch_id"), "no_page")
        .when(F.col("untitled"), "no_title")
        .when(F.col("held"), "duplicate")
        .otherwise(STORED)
    )
    attempts = worklist.join(best_pages, "job_link", "left").join(
        existing_links, "job_link", "left"
    )
    return attempts.withColumn("status", status).drop("untitled", "held")


def build_collection_report(attempts: DataFrame) -> DataFrame:
    """Summarize what was written for each link from ``collect``. Detail columns are null if nothing was written."""
    details = {
        **{
            name: F.col(name)
            for name in ("fetch_id", "title", "salary_low", "salary_high")
        },
        "n_tags": F.size("tags").cast("bigint"),
        "n_equipment": F.size("equipment").cast("bigint"),
    }
    is_stored = F.col("status") == STORED
    report_columns = (
        F.when(is_stored, value).alias(name) for name, value in details.items()
    )
    return attempts.select("job_link", "status", *report_columns)


def build_import_report(
    offer_pages: DataFrame, worklist: DataFrame, root: str = BOARD_BASE_URL
) -> DataFrame:
    """Report each page's URL, identifiers, title and size, and whether its link is ``pending`` in the worklist."""
    pages_with_size = offer_pages.withColumns(
        {"address": F.col("url"), "n_bytes": F.octet_length("html").cast("bigint")}
    )
    parsed = pages.parse(
        pages.with_offer_identity(pages_with_size, root), ["title"]
    ).withColumnRenamed("address", "url")
    pending = worklist.withColumn("pending", F.lit(True))
    joined = lookup_join(parsed, pending, "job_link", "left").fillna({"pending": False})
    return joined.select(
        "fetch_id", "url", *pages.IDENTITY_COLUMNS, "title", "n_bytes", "pending"
    )


def to_offer_rows(offers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project parsed pages to the ``raw_offers`` schema, preceded by any ``passthrough_columns``."""
    return offers.select(*passthrough_columns, *get_column_names("raw_offers"))


def to_tag_rows(offers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed pages into one row per tag, with its position on the page as ``tag_no``."""
    return pages.explode_with_position(
        offers.select(*passthrough_columns, "job_id", "job_link", "tags"),
        "tags",
        "tag_no",
        "tag",
    )


def to_equipment_rows(offers: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode parsed pages into rows for the equipment table."""
    return offers.select(
        *passthrough_columns,
        "job_id",
        "job_link",
        F.explode("equipment").alias("equipment"),
    )


def assign_skill_ids(tags: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """Convert ``to_tag_rows`` output to ``raw_skills`` rows, with ids after the stored maximum in link and tag order."""
    max_id = raw_skills.agg(F.max("skill_id")).first()[0] or 0
    numbered = number_rows(tags, ["job_link", "tag_no"], "skill_id")
    return numbered.withColumn("skill_id", F.col("skill_id") + max_id).select(
        *get_column_names("raw_skills")
    )
