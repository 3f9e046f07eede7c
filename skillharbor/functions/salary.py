"""Parse salary amounts and employment terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillharbor.functions.text import null_if_empty, replace_all, trim_white_space

# An amount, an optional second amount after a hyphen or an en dash, and the terms.
SALARY_PATTERN = r"(?sU)^([0-9]+)(?:\s*[-–]\s*([0-9]+))?(.*)"
# Phrases that identify each employment type; the first matching type takes precedence.
EMPLOYMENT_PHRASES = {"Employment Contract": ("UoP",), "B2B": ("na rękę", "B2B")}
OTHER_EMPLOYMENT = "OTHER"


def parse_salary_parts(text: Column) -> dict[str, Column]:
    """Parse text such as ``15 000 - 20 000 PLN (UoP)`` into low, high and terms; all null without a leading amount."""
    cleaned = replace_all(text, {"\xa0": ""})
    low, high, terms = (
        F.regexp_extract(cleaned, SALARY_PATTERN, group) for group in (1, 2, 3)
    )
    low = null_if_empty(low).cast("double")
    high = null_if_empty(high).cast("double")
    return {
        "salary_low": low,
        "salary_high": F.coalesce(high, low),
        "salary_details": null_if_empty(trim_white_space(terms)),
    }


def is_finite(amount: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(amount) < float("inf")


def midpoint(low: Column, high: Column) -> Column:
    return low / 2 + high / 2


def employment_type(terms: Column) -> Column:
    """Infer the employment type from the salary terms, ignoring case."""
    matched_types = [
        F.when(F.lower(terms).contains(phrase.lower()), type_name)
        for type_name, phrases in EMPLOYMENT_PHRASES.items()
        for phrase in phrases
    ]
    return F.coalesce(*matched_types, F.lit(OTHER_EMPLOYMENT))
