"""Naive reference parser for offer pages: build the full element tree, then search it."""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

from tests.odd_tables import ROOT


class Page(HTMLParser):
    """A parsed HTML page that stores all elements in document order, with their ancestors and text."""

    def __init__(self, markup: str | None):
        super().__init__()
        self.elements, self.open = [], []
        self.feed(markup or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        selectors = {
            tag,
            f"#{attributes.get('id')}",
            *(f".{name}" for name in (attributes.get("class") or "").split()),
        }
        element = {
            "tag": tag,
            "attributes": attributes,
            "steps": selectors,
            "ancestors": list(self.open),
            "text": [],
        }
        self.elements.append(element)
        if tag not in ("br", "img", "meta", "link", "hr", "input"):
            self.open.append(element)

    def handle_endtag(self, tag):
        matching_indices = [
            index for index, element in enumerate(self.open) if element["tag"] == tag
        ]
        if matching_indices:
            del self.open[matching_indices[-1] :]

    def handle_data(self, data):
        escaped = html.escape(data, quote=False)
        for element in self.open:
            element["text"].append(escaped)

    def hrefs(self) -> list[str]:
        anchors = (
            element["attributes"] for element in self.elements if element["tag"] == "a"
        )
        return [anchor["href"] or "" for anchor in anchors if "href" in anchor]

    def texts(self, selector: str) -> list[str]:
        def matches(element: dict, selectors: list[str]) -> bool:
            if selectors[-1] not in element["steps"]:
                return False
            return len(selectors) == 1 or any(
                matches(ancestor, selectors[:-1]) for ancestor in element["ancestors"]
            )

        return [
            "".join(element["text"])
            for element in self.elements
            if matches(element, selector.split())
        ]

    def pieces(self, selector: str) -> list[str]:
        return [
            clean(part)
            for text in self.texts(selector)
            for part in text.split(",")
            if clean(part)
        ]


def clean(text: str) -> str:
    return text.replace("[", "").replace("]", "").strip()


def parse(fetch: dict) -> dict:
    """Extract all offer fields from one ``offer_pages`` row."""
    page = Page(fetch["html"])
    link = fetch["url"].removeprefix(ROOT)

    def extract_text(selector: str, index: int = 0) -> str | None:
        return clean((page.texts(selector) or [""])[index]) or None

    def extract_first_part(selector: str) -> str:
        return (page.pieces(selector) or [""])[0]

    def extract_items(selector: str, item_slice: slice = slice(None)) -> str | None:
        return (
            "//".join(
                [
                    item.strip()
                    for item in extract_first_part(selector).split("  ")
                    if item.strip()
                ][item_slice]
            )
            or None
        )

    salary_match = re.fullmatch(
        r"([0-9]+)(?:\s*[-–]\s*([0-9]+))?(.*)",
        extract_first_part(".salary").replace("\xa0", ""),
        re.S,
    )
    tag_translation = str.maketrans({" ": "", "#": "sharp", "+": "plus", ".": "dot"})
    return {
        "fetch_id": fetch["fetch_id"],
        "fetched_at": fetch["fetched_at"],
        "job_link": link,
        "job_id": link.split("-")[-1],
        "collect_date": fetch["fetched_at"].date(),
        "title": extract_text("h1"),
        "company": extract_text("#posting-header", -1),
        "category": extract_first_part("aside") or None,
        "seniority": "//".join(page.pieces("#posting-seniority .ng-star-inserted")[:2])
        or None,
        "salary_low": salary_match and float(salary_match[1]),
        "salary_high": salary_match and float(salary_match[2] or salary_match[1]),
        "salary_details": salary_match and salary_match[3].strip() or None,
        "methodology": extract_text("#posting-environment"),
        "details": extract_text("#posting-specs"),
        "requirements": extract_text("#posting-requirements"),
        "description": extract_text("#posting-description"),
        "tasks": extract_text("#posting-tasks"),
        "additional_info": extract_items("#posting-specs", slice(1, -1)),
        "extras": extract_items(".purple .tw-mt-[-10px]"),
        "benefits": extract_items(".success"),
        "job_location": extract_items(".p-4"),
        "tags": [
            tag.translate(tag_translation)
            for tag in page.pieces(".mb-0 .ng-star-inserted span")
        ],
        "equipment": extract_first_part("#posting-equipment").split()[1:-1],
    }


def parse_all(fetches: list[dict]) -> list[dict]:
    """Deduplicate fetches by ``fetch_id``, parse them and sort by ascending fetch time."""
    unique_fetches = {fetch["fetch_id"]: fetch for fetch in fetches}.values()
    return sorted(
        map(parse, unique_fetches),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    )


def get_earliest_titled_pages(pages: list[dict]) -> dict[str, dict]:
    return {page["job_link"]: page for page in reversed(pages) if page["title"]}
