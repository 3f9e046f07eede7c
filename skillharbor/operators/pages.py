"""Parse offer fields from stored HTML pages.

A single Arrow pass extracts the text of the elements needed for the requested fields. All later steps
use column expressions, and fetches are deduplicated only after the HTML has been dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.functions import links, text
from skillharbor.functions.batches import slices
from skillharbor.functions.markup import Selectors
from skillharbor.functions.salary import parse_salary_parts
from skillharbor.operators.skew import spread

PARSE_BATCH_BYTES = 2**20


class FieldSpec(NamedTuple):
    """A field's CSS selector and the function that derives its value from the matched texts."""

    selector: str
    value: Callable[[Column], Column]


def _extract_first_text(texts: Column) -> Column:
    return text.null_if_empty(text.clean(F.get(texts, 0)))


def _extract_last_text(texts: Column) -> Column:
    return _extract_first_text(F.reverse(texts))


def _extract_first_fragment(texts: Column) -> Column:
    return F.get(text.pieces(texts), 0)


def _extract_items(texts: Column) -> Column:
    return text.remove_empty_strings(
        F.transform(
            F.split(_extract_first_fragment(texts), "  "), text.trim_white_space
        )
    )


def _extract_joined_items(texts: Column) -> Column:
    return text.join_items(_extract_items(texts))


def _extract_equipment(texts: Column) -> Column:
    return F.coalesce(
        text.drop_first_and_last(F.split(_extract_first_fragment(texts), r"(?U)\s+")),
        F.array(),
    )


def _make_salary_field(field_name: str) -> FieldSpec:
    return FieldSpec(
        ".salary",
        lambda texts: parse_salary_parts(_extract_first_fragment(texts))[field_name],
    )


# Field specs for the job board's offer page layout.
FIELDS = {
    "title": FieldSpec("h1", _extract_first_text),
    "company": FieldSpec("#posting-header", _extract_last_text),
    "category": FieldSpec("aside", _extract_first_fragment),
    "seniority": FieldSpec(
        "#posting-seniority .ng-star-inserted",
        lambda texts: text.join_items(F.slice(text.pieces(texts), 1, 2)),
    ),
    "salary_low": _make_salary_field("salary_low"),
    "salary_high": _make_salary_field("salary_high"),
    "salary_details": _make_salary_field("salary_details"),
    "additional_info": FieldSpec(
        "#posting-specs",
        lambda texts: text.join_items(text.drop_first_and_last(_extract_items(texts))),
    ),
    "methodology": FieldSpec("#posting-environment", _extract_first_text),
    "requirements": FieldSpec("#posting-requirements", _extract_first_text),
    "description": FieldSpec("#posting-description", _extract_first_text),
    "tasks": FieldSpec("#posting-tasks", _extract_first_text),
    "details": FieldSpec("#posting-specs", _extract_first_text),
    "extras": FieldSpec(".purple .tw-mt-[-10px]", _extract_joined_items),
    "benefits": FieldSpec(".success", _extract_joined_items),
    "job_location": FieldSpec(".p-4", _extract_joined_items),
    "tags": FieldSpec(
        ".mb-0 .ng-star-inserted span",
        lambda texts: F.transform(text.pieces(texts), text.stored_tag),
    ),
    "equipment": FieldSpec("#posting-equipment", _extract_equipment),
}
IDENTITY_COLUMNS = ("job_link", "job_id", "collect_date")
HEADER_FIELDS = ("title", "company", "category", "seniority")
SALARY_FIELDS = ("salary_low", "salary_high", "salary_details")
SECTION_FIELDS = ("methodology", "details", "requirements", "description", "tasks")
LIST_FIELDS = ("additional_info", "extras", "benefits", "job_location")


def extract_texts(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Replace ``html`` with ``texts``, which holds the plain text of each selector's matches."""
    matcher = Selectors(selectors)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(
                batch, pc.binary_length(batch["html"]), PARSE_BATCH_BYTES
            ):
                texts = [matcher.texts(page.as_py()) for page in chunk["html"]]
                yield chunk.drop_columns("html").append_column(
                    "texts", pa.array(texts, pa.list_(pa.list_(pa.string())))
                )

    schema = (
        pages.drop("html")
        .withColumn("texts", F.lit(None).cast("array<array<string>>"))
        .schema
    )
    return spread(pages).mapInArrow(extract_batches, schema)


def with_offer_identity(
    pages: DataFrame, root: str = links.BOARD_BASE_URL, drop_last: bool = False
) -> DataFrame:
    """Replace ``url`` with ``job_link`` and ``job_id``, and add ``collect_date``.

    Set ``drop_last`` for compatibility with stores whose collectors truncated the last character of every link.
    """
    link = links.job_link(F.col("url"), root)
    if drop_last:
        link = F.left(link, F.length(link) - 1)
    identity_cols = {
        "job_link": link,
        "job_id": links.job_id(link),
        "collect_date": F.to_date("fetched_at"),
    }
    return pages.withColumns(identity_cols).drop("url")


def build_parser(
    fields: Sequence[str] = tuple(FIELDS),
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``parse`` function whose column expressions are built once and reused across batches."""
    selectors = list(dict.fromkeys(FIELDS[name].selector for name in fields))
    field_exprs = {
        name: FIELDS[name].value(
            F.expr(f"texts[{selectors.index(FIELDS[name].selector)}]")
        )
        for name in fields
    }
    return (
        lambda pages: extract_texts(pages, selectors)
        .withColumns(field_exprs)
        .drop("texts")
    )


def parse(pages: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """Replace ``html`` with the requested ``FIELDS``. Malformed pages yield nulls and empty arrays, never errors."""
    return build_parser(fields)(pages)


def parse_distinct_fetches(
    pages: DataFrame, fields: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the requested fields and deduplicate by ``fetch_id``, retaining ``passthrough_cols``."""
    return parse(
        pages.select("fetch_id", *passthrough_cols, "html"), fields
    ).dropDuplicates(["fetch_id"])


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its 1-based position."""
    other_cols = [column for column in df.columns if column != array_col]
    return df.select(
        *other_cols, F.posexplode(array_col).alias(position_col, item_col)
    ).withColumn(position_col, F.col(position_col) + 1)


def extract_selector_fragments(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return one row per distinct fetch, selector and cleaned comma-separated fragment of the matched text."""
    texts = extract_texts(pages.select("fetch_id", "html"), selectors).dropDuplicates(
        ["fetch_id"]
    )
    fragments_by_selector = F.map_from_arrays(
        F.lit(list(selectors)), F.transform("texts", text.pieces)
    )
    fragments = texts.select(
        "fetch_id", F.explode(fragments_by_selector).alias("selector", "pieces")
    )
    return explode_with_position(fragments, "pieces", "piece_no", "piece")
