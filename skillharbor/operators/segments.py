"""Standard mapping of job board categories to market segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal

# The eleven segments and their uppercase categories, manually curated from the category clusters.
STANDARD_SEGMENTS = {
    "DESIGN MOBILE": ("DESIGN", "MOBILE"),
    "IT ADMIN SUPPORT SECURITY": ("SECURITY", "IT ADMINISTRATOR", "IT SUPPORT"),
    "MARKETING": ("MARKETING",),
    "AGILE TESTING": ("AGILE", "TESTING"),
    "GAME DEV": ("GAME DEV",),
    "BACKOFFICE HR SALES": ("BACKOFFICE", "HR", "SALES"),
    "EMBEDDED ERP": ("EMBEDDED", "ERP", "INNE"),
    "BI BIG DATA AI": ("BUSINESS INTELLIGENCE", "BIG DATA", "AI"),
    "DEV OPS": ("DEVOPS",),
    "DEVELOPMENT": ("FRONTEND", "ARCHITECTURE", "BACKEND", "FULLSTACK"),
    "BA PROD PROJECT MANAGER": (
        "BUSINESS ANALYSIS",
        "PROJECT MANAGER",
        "PRODUCT MANAGEMENT",
    ),
}


def map_category_to_segment(
    category: Column, segments: Mapping[str, Sequence[str]] = STANDARD_SEGMENTS
) -> Column:
    """Return the segment for a category (case-insensitive), or null if the category is unmapped."""
    segment_by_category = {
        name.upper(): segment
        for segment, categories in segments.items()
        for name in categories
    }
    return F.try_element_at(
        complex_literal(segment_by_category, "map<string,string>"), F.upper(category)
    )


def summarize_segments(offers: DataFrame) -> DataFrame:
    """Count offers by category and stored segment, and add each category's ``standard_segment``."""
    counts = offers.groupBy("category", "segment").agg(F.count("*").alias("n_offers"))
    return counts.select(
        "category",
        "segment",
        map_category_to_segment(F.col("category")).alias("standard_segment"),
        "n_offers",
    )
