"""The nine seniority levels as scraped strings, sortable labels and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.functions.text import LIST_SEPARATOR

# The job board's seniority strings, from level 1 to level 9.
SENIORITY_TEXTS = (
    "Trainee",
    "Trainee//Junior",
    "Junior",
    "Junior//Mid",
    "Mid",
    "Mid//Senior",
    "Senior",
    "Senior//Expert",
    "Expert",
)
LEVELS = range(1, len(SENIORITY_TEXTS) + 1)


def seniority_label(text: Column) -> Column:
    """The sortable label of a scraped text, such as ``6. Mid-Senior``; null for an unknown text."""
    labels = {
        raw_text.lower(): f"{level}. {raw_text.replace(LIST_SEPARATOR, '-')}"
        for level, raw_text in zip(LEVELS, SENIORITY_TEXTS, strict=True)
    }
    return F.try_element_at(
        complex_literal(labels, "map<string,string>"), F.lower(text)
    )


def parse_seniority_level(label: Column) -> Column:
    """Return a label's numeric prefix, or null if it has none."""
    return F.when(label.rlike(r"^[1-9]\."), F.substring(label, 1, 1).cast("int"))


def all_levels() -> Column:
    return F.sequence(F.lit(LEVELS[0]), F.lit(LEVELS[-1]))
