"""Text cleaning for scraped fields and tags."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LIST_SEPARATOR = "//"
FLAG_PREFIX = "is_"
# Replacements for characters that the tag store does not preserve.
TAG_REPLACEMENTS = {" ": "", "#": "sharp", "+": "plus", ".": "dot"}


def replace_all(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    return reduce(
        lambda acc, old: F.replace(acc, F.lit(old), F.lit(replacements[old])),
        replacements,
        text,
    )


def trim_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def clean(text: Column) -> Column:
    """Remove square brackets, then trim whitespace."""
    return trim_white_space(replace_all(text, {"[": "", "]": ""}))


def remove_empty_strings(items: Column) -> Column:
    return F.array_remove(items, "")


def pieces(texts: Column) -> Column:
    """Split an array of strings on commas into a flat array of cleaned, non-empty tokens."""
    return remove_empty_strings(
        F.transform(F.split(F.array_join(texts, ","), ","), clean)
    )


def drop_first_and_last(items: Column) -> Column:
    """Drop the first and last items, which on the job board are a heading and a link."""
    return F.slice(items, 2, F.greatest(F.size(items) - 2, F.lit(0)))


def join_items(items: Column) -> Column:
    """Serialize an array for storage as a ``//``-delimited string, or null if it is empty."""
    return null_if_empty(F.array_join(items, LIST_SEPARATOR))


def stored_tag(text: Column) -> Column:
    """Convert a tag to the tag store's format, such as ``Csharp`` for ``C#``."""
    return replace_all(text, TAG_REPLACEMENTS)


def tag_key(tag: Column) -> Column:
    """Return the normalized key used to match tags to dictionary entries."""
    return replace_all(F.lower(tag), {";": LIST_SEPARATOR})


def flag_column(name: str) -> str:
    """Encode a string as a Parquet-safe flag column name that stays unique under case-insensitive comparison."""
    return FLAG_PREFIX + re.sub("[^A-Z0-9]", lambda match: f"_{ord(match[0]):x}_", name)


def parse_flag_column(column: str) -> str:
    """Decode a column name produced by ``flag_column`` back to the original string."""
    return re.sub(
        "_([0-9a-f]+)_",
        lambda match: chr(int(match[1], 16)),
        column.removeprefix(FLAG_PREFIX),
    )
