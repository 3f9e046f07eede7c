"""The text of the elements that simple CSS selectors match.

Following nested elements takes a stack, which no built-in function offers. This helper does only
that; splitting, cleaning and typing the texts is left to column expressions.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

# Pattern parts that mean the same to Python and to Java. COMMENT follows an opening angle bracket.
COMMENT = r"!--(?:.*?-->|.*+)"
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# HTML elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is plain text, whatever it looks like.
RAW_TEXT_ELEMENTS = ("script", "style")
MAX_CACHED_TAGS = 50_000
MAX_CACHED_CHARS = 2**20

_RAW_TEXT = "|".join(
    rf"{name}(?=[\s>])(?:.*?(?=</{name}\s*>)|.*+)" for name in RAW_TEXT_ELEMENTS
)
_MARKUP = re.compile(
    rf"(<(?:/[^>]*+>|{_RAW_TEXT}|[a-z]{ATTRIBUTES}>?|{COMMENT}|[!?][^>]*+>))",
    re.I | re.S | re.A,
)
_RAW_TEXT_START = re.compile(
    rf"<(?:{'|'.join(RAW_TEXT_ELEMENTS)})(?=[\s>]){ATTRIBUTES}>", re.I
)
_SUPPORTED_SELECTOR = re.compile(r"(?:(?:[a-z][a-z0-9-]*|[#.][^\s#.>+~,]+)(?: +|$))+")
_NAME = re.compile(r"<(/?)([^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


class Selectors:
    """Selectors made of ``tag``, ``#id`` and ``.class`` steps, with a space meaning "inside".

    Every step has a bit. Walking down the page, a step is *awaited* once the step before it has
    matched an ancestor, so one pass serves all selectors.
    """

    def __init__(self, selectors: Sequence[str]):
        self._steps: list[str] = []
        self._first_steps = 0
        self._last_steps: list[int] = []
        self._tags: dict[str, tuple[str, bool, bool, int]] = {}
        self._remembered_chars = 0
        for selector in selectors:
            if not _SUPPORTED_SELECTOR.fullmatch(selector):
                raise ValueError(
                    f"{selector!r} is not a chain of lower-case tags, #ids and .classes"
                )
            self._first_steps |= 1 << len(self._steps)
            self._steps += selector.split()
            self._last_steps.append(1 << (len(self._steps) - 1))

    def texts(self, page: str | None) -> list[list[str]]:
        """For each selector, the text of its matches in document order."""
        parts = _MARKUP.split(page or "")
        texts = [html.unescape(text) if "&" in text else text for text in parts[::2]]
        matches = self._matches(parts[1::2], texts)
        return [
            [
                html.escape("".join(texts[start:end]), quote=False)
                for steps, start, end in matches
                if steps & last
            ]
            for last in self._last_steps
        ]

    def _matches(self, tags: list[str], texts: list[str]) -> list[list]:
        """The steps matched by each matching element, and the span of ``texts`` that it covers.

        Code comes in one piece with its start tag, and is moved to ``texts`` on the way.
        """
        matches, open_names, outer_states = [], [], []
        awaited = self._first_steps
        for position, tag in enumerate(tags, 1):
            described = self._tags.get(tag)
            if not described and (start := _RAW_TEXT_START.match(tag)):
                texts[position] = tag[start.end() :]
                continue
            name, opens, closes, steps = described or self._describe(tag)
            if opens:
                match = [steps & awaited, position, None] if steps & awaited else None
                open_names.append(name)
                outer_states.append((awaited, match))
                if match:
                    matches.append(match)
                    awaited |= match[0] << 1
            if closes and name in open_names:
                closed = None
                while closed != name:
                    closed = open_names.pop()
                    awaited, match = outer_states.pop()
                    if match:
                        match[2] = position
        return matches

    def _describe(self, tag: str) -> tuple[str, bool, bool, int]:
        """A tag's name, whether it opens and closes an element, and the steps that it satisfies."""
        head = _NAME.match(tag)
        name, is_end = head[2].lower(), bool(head[1])
        values = {
            key.lower(): html.unescape("".join(value))
            for key, *value in _ATTRIBUTE.findall(tag, head.end())
        }
        traits = {
            name,
            "#" + values.get("id", ""),
            *("." + item for item in values.get("class", "").split()),
        }
        steps = sum(1 << bit for bit, step in enumerate(self._steps) if step in traits)
        if (
            len(self._tags) >= MAX_CACHED_TAGS
            or self._remembered_chars > MAX_CACHED_CHARS
        ):
            self._tags, self._remembered_chars = {}, 0
        self._remembered_chars += len(tag)
        opens = name[:1].isalpha() and not is_end
        self._tags[tag] = (
            name,
            opens,
            is_end or name in VOID_ELEMENTS or tag.endswith("/>"),
            steps,
        )
        return self._tags[tag]
