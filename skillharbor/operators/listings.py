"""Extract offer links from stored listing pages.

Pagination is tracked per crawl and category, and ends at the first page without an offer link.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.functions import links
from skillharbor.functions.literals import complex_literal
from skillharbor.operators.skew import first_per_key, last_per_key, spread
from skillharbor.sources.schemas import get_column_names

# The board's categories, as they appear in listing URLs.
BOARD_CATEGORIES = tuple("""
    backend frontend fullstack mobile testing devops embedded architecture security gaming
    artificial-intelligence big-data support it-administrator agile product-management project-manager
    business-intelligence business-analyst ux erp sales marketing backoffice hr other
    """.split())
LAST_PAGE = 99
POSITIONS_PER_PAGE = 1000
PAGINATION_KEYS = ("crawl_id", "category")
FETCH_ORDER = ("fetched_at", "fetch_id")


def walked_pages(listings: DataFrame, last_page: int = LAST_PAGE) -> DataFrame:
    """Return the latest fetch of each page, with its ``hrefs``, pagination cutoff ``end_page`` and ``kept`` flag.

    HTML is reduced to hrefs before the shuffle, and each window partition has at most ``last_page`` rows.
    """
    pages_in_range = spread(listings.filter(F.col("page").between(1, last_page)))
    anchors = pages_in_range.withColumn(
        "hrefs", links.extract_anchor_hrefs(F.col("html"))
    ).drop("html")
    first_empty_page = F.min(F.when(F.col("offer_links") == 0, F.col("page"))).over(
        Window.partitionBy(*PAGINATION_KEYS)
    )
    return (
        last_per_key(anchors, [*PAGINATION_KEYS, "page"], FETCH_ORDER)
        .withColumn("offer_links", F.size(F.filter("hrefs", links.is_offer_link)))
        .withColumn("end_page", first_empty_page)
        .withColumn("kept", F.isnull("end_page") | (F.col("page") < F.col("end_page")))
    )


def find_pagination_cutoffs(pages: DataFrame) -> DataFrame:
    """Summarize ``walked_pages`` per crawl and category: the end page, kept and ignored pages, and kept links."""
    return pages.groupBy(*PAGINATION_KEYS, "end_page").agg(
        F.count_if("kept").alias("pages_kept"),
        F.count_if(~F.col("kept")).alias("pages_ignored"),
        F.sum(F.when(F.col("kept"), F.col("offer_links")).otherwise(0)).alias(
            "offer_links"
        ),
    )


def offer_links(pages: DataFrame) -> DataFrame:
    """Extract offer links from the kept ``walked_pages``, with positions based on page number and preceding anchors."""
    preceding_pages_window = (
        Window.partitionBy(*PAGINATION_KEYS)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchors = (
        pages.filter("kept")
        .withColumn(
            "anchors_before",
            F.coalesce(F.sum(F.size("hrefs")).over(preceding_pages_window), F.lit(0)),
        )
        .select("*", F.posexplode("hrefs").alias("anchor", "job_link"))
    )
    position = (
        F.col("anchors_before")
        + F.col("page") * POSITIONS_PER_PAGE
        + F.col("anchor")
        + 1
    )
    return anchors.filter(links.is_offer_link(F.col("job_link"))).select(
        *PAGINATION_KEYS,
        position.alias("link_position"),
        "page",
        F.col("url").alias("listing_url"),
        "job_link",
        links.job_id(F.col("job_link")).alias("job_id"),
        *FETCH_ORDER,
    )


def build_crawl_frontier(
    listings: DataFrame,
    categories: Sequence[str] = BOARD_CATEGORIES,
    last_page: int = LAST_PAGE,
    root: str = links.BOARD_BASE_URL,
) -> DataFrame:
    """Return the unfetched pages before the pagination cutoff for each crawl and category."""
    pages = walked_pages(
        listings.filter(F.col("category").isin(*categories)), last_page
    )
    crawl_progress = pages.groupBy(*PAGINATION_KEYS, "end_page").agg(
        F.collect_list("page").alias("fetched")
    )
    crawls = listings.select("crawl_id").distinct()
    crawl_categories = crawls.withColumn(
        "category", F.explode(complex_literal(list(categories), "array<string>"))
    )
    unfetched = F.array_except(
        F.sequence(F.lit(1), F.lit(last_page)), F.coalesce("fetched", F.array())
    )
    return (
        crawl_categories.join(crawl_progress, list(PAGINATION_KEYS), "left")
        .withColumn("page", F.explode(unfetched))
        .filter(F.isnull("end_page") | (F.col("page") < F.col("end_page")))
        .select(
            *PAGINATION_KEYS,
            "page",
            F.concat(F.lit(f"{root}/pl/"), "category", F.lit("?page="), "page").alias(
                "url"
            ),
        )
    )


def find_new_links(extracted_links: DataFrame, existing_links: DataFrame) -> DataFrame:
    """Return the earliest ``offer_links`` row for each job id not yet stored, in the ``job_links`` schema."""
    earliest_links = first_per_key(
        extracted_links, ["job_id"], [*FETCH_ORDER, "link_position"]
    )
    return earliest_links.join(
        existing_links.select("job_id").distinct(), "job_id", "left_anti"
    ).select(*get_column_names("job_links"))
