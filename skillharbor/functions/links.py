"""Extract anchors from listing pages and parse offer ids and links."""

from __future__ import annotations

import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillharbor.functions.literals import complex_literal
from skillharbor.functions.markup import ATTRIBUTES, COMMENT
from skillharbor.functions.text import remove_empty_strings

BOARD_BASE_URL = "https://board.example"
OFFER_PATH = "pl/job/"

_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_HREF = r"href(?=[\s=/>])"
_OTHER_ATTRIBUTES = rf"(?:[\s/]++|(?!{_HREF})[^\s=/>]++{_VALUE})*+"
# Comments, scripts and other tags are matched too, so their contents are not mistaken for anchors.
# Group 2 is an anchor's href attribute, and is empty for every other match.
_ANCHOR = (
    rf"(?is)<(?:{COMMENT}"
    rf"|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)"
    rf"|a(?=[\s/]){_OTHER_ATTRIBUTES}({_HREF}{_VALUE}){ATTRIBUTES}>"
    rf"|[a-z]{ATTRIBUTES}>)"
)
_HREF_VALUE = r"""(?is)^href\s*=?\s*(["']?)(.*)\1\z"""
_ENTITY = "^&((?:#[0-9]{1,9}|#[xX][0-9a-fA-F]{1,8}|[a-zA-Z][a-zA-Z0-9]*);?)"
_SURROGATES = (0xD800, 0xDFFF)


def _decode_entity(entity: Column) -> Column:
    """Decode an HTML entity given without its ampersand. Return null for an unknown name."""
    digits = F.regexp_extract(entity, "[0-9a-fA-F]+", 0)
    code_point = (
        F.when(entity.ilike("#x%"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("bigint")
    )
    is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(*_SURROGATES)
    numeric = F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    named = F.try_element_at(complex_literal(html5, "map<string,string>"), entity)
    return F.when(
        entity.startswith("#"), numeric.otherwise("\N{REPLACEMENT CHARACTER}")
    ).otherwise(named)


def decode_entities(text: Column) -> Column:
    """Decode numeric and named character entities."""

    def decode_leading_entity(part: Column) -> Column:
        entity = F.regexp_extract(part, _ENTITY, 1)
        return F.coalesce(
            F.concat(_decode_entity(entity), F.substr(part, F.length(entity) + 2)), part
        )

    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def extract_anchor_hrefs(html: Column) -> Column:
    """Return the decoded href of every anchor that has one, in document order."""
    attributes = remove_empty_strings(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_ANCHOR), 2)
    )
    values = F.transform(
        attributes, lambda attribute: F.regexp_extract(attribute, _HREF_VALUE, 2)
    )
    return F.transform(values, decode_entities)


def is_offer_link(href: Column) -> Column:
    return href.contains(OFFER_PATH)


def job_id(link: Column) -> Column:
    """Extract the job id, which follows the link's last hyphen."""
    return F.substring_index(link, "-", -1)


def job_link(url: Column, root: str = BOARD_BASE_URL) -> Column:
    """Strip the job board's ``root`` prefix from a URL, leaving other URLs unchanged."""
    return F.when(url.startswith(root), F.substr(url, F.lit(len(root) + 1))).otherwise(
        url
    )
