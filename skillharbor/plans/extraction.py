"""Read-only jobs that extract data from the stored listing pages and offer pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skillharbor.functions.links import BOARD_BASE_URL
from skillharbor.operators import listings, pages
from skillharbor.sources.store import Store

# CSS selectors for the title, category, salary and seniority.
INSPECTED_SELECTORS = ("h1", "aside", ".salary", "#posting-seniority .ng-star-inserted")


def _read_listing_pages(spark: SparkSession, source: str) -> DataFrame:
    return Store(spark, source).read("listing_pages")


def _read_offer_pages(spark: SparkSession, source: str) -> DataFrame:
    return Store(spark, source).read("offer_pages")


def listing_frontier(
    spark: SparkSession, source: str, root: str = BOARD_BASE_URL
) -> DataFrame:
    """List the pages that each crawl still has to fetch, so that an interrupted crawl can resume."""
    return listings.build_crawl_frontier(_read_listing_pages(spark, source), root=root)


def listing_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Return the first page without offers per crawl and category, with the page and link counts before it."""
    return listings.find_pagination_cutoffs(
        listings.walked_pages(_read_listing_pages(spark, source))
    )


def listing_links(spark: SparkSession, source: str) -> DataFrame:
    """Extract offer links from the listing pages, with their IDs and positions."""
    return listings.offer_links(
        listings.walked_pages(_read_listing_pages(spark, source))
    ).drop(*listings.FETCH_ORDER)


def page_pieces(
    spark: SparkSession, source: str, selectors: Sequence[str] = INSPECTED_SELECTORS
) -> DataFrame:
    """Extract the text fragments matched by CSS selectors, to help debug job board layout changes."""
    return pages.extract_selector_fragments(_read_offer_pages(spark, source), selectors)


def page_headers(
    spark: SparkSession, source: str, root: str = BOARD_BASE_URL
) -> DataFrame:
    """Extract each fetched page's link, ID, date, title, company, category and seniority."""
    pages_with_ids_df = pages.with_offer_identity(
        _read_offer_pages(spark, source), root
    )
    headers_df = pages.parse_distinct_fetches(
        pages_with_ids_df, pages.HEADER_FIELDS, pages.IDENTITY_COLUMNS
    )
    return headers_df.select("fetch_id", *pages.IDENTITY_COLUMNS, *pages.HEADER_FIELDS)


def page_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Extract each fetched page's raw salary range and terms, without conversion."""
    return pages.parse_distinct_fetches(
        _read_offer_pages(spark, source), pages.SALARY_FIELDS
    )


def page_skill_tags(spark: SparkSession, source: str) -> DataFrame:
    """Extract each fetched page's skill tags, formatted as in ``raw_skills``."""
    return pages.explode_with_position(
        pages.parse_distinct_fetches(_read_offer_pages(spark, source), ["tags"]),
        "tags",
        "tag_no",
        "tag",
    )


def page_sections(spark: SparkSession, source: str) -> DataFrame:
    """Extract each fetched page's five free-text sections in full."""
    return pages.parse_distinct_fetches(
        _read_offer_pages(spark, source), pages.SECTION_FIELDS
    )


def page_lists(spark: SparkSession, source: str) -> DataFrame:
    """Extract each fetched page's terms, extras, benefits and locations as delimited strings."""
    return pages.parse_distinct_fetches(
        _read_offer_pages(spark, source), pages.LIST_FIELDS
    )


def page_equipment(spark: SparkSession, source: str) -> DataFrame:
    """Extract the equipment listed on each fetched page."""
    equipment_df = pages.parse_distinct_fetches(
        _read_offer_pages(spark, source), ["equipment"]
    )
    return pages.explode_with_position(
        equipment_df, "equipment", "item_no", "equipment"
    )
