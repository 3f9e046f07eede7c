"""Benchmark decontamination as a prefix-filtered set similarity join, using only built-in expressions.

Each window of a benchmark item is represented as a set of shingles with offsets. A document span that
contains enough of them must contain at least one of the window's rarest shingles (its prefix), so only prefix
shingles are joined to the corpus. Each match determines a candidate span; if that span is within the document's
bounds, it is verified against the window word by word. The corpus is scanned but never shuffled.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    exclude_documents,
    workspace,
)
from skillharbor.operators.skew import lookup_join, spread
from skillharbor.runtime import materialize

# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BLOCK_BYTES = 32 * 2**20
# Estimated per-row and per-word overhead in the broadcast table, excluding the text itself.
ROW_OVERHEAD_BYTES, WORD_OVERHEAD_BYTES = 96, 16


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null text returns an empty array."""
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered)
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), 0)


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find documents that contain a window of a ``benchmark`` item.

    Returns one materialized row per ``document_key``, with ``hit_words`` (sorted 0-based positions of the words in
    any match) and ``items`` (sorted item ids, as strings). A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. It matches when the fraction of its shingles at the expected offsets is
    at least ``containment``; 1 requires an exact match. Items without words never match, rows sharing an
    ``item_id`` count as one item, and items with a null id contribute only to ``hit_words``. Windows are
    broadcast sequentially in blocks of about ``block_bytes``; the block size does not affect the result.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    corpus = spread(docs.select("doc_id", "text")).select(
        *document_key(), split_words(F.col("text")).alias("words")
    )
    with workspace(docs.sparkSession) as scratch:
        item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
        windows = (
            item_windows.select("window")
            .distinct()
            .withColumn("wanted", F.split("window", " "))
        )
        windows = windows.withColumn(
            "width", F.least(F.size("wanted"), F.lit(shingle_words))
        )
        windows = materialize(
            windows.withColumn("shingles", F.size("wanted") - F.col("width") + 1)
        )
        min_overlap = F.ceil(F.round(F.col("shingles") * containment, 9))
        row_bytes = (
            ROW_OVERHEAD_BYTES
            + WORD_OVERHEAD_BYTES * F.size("wanted")
            + 2 * F.octet_length("window")
        )
        total_bytes, widths = windows.agg(
            F.sum(row_bytes * (F.col("shingles") - min_overlap + 1)),
            F.collect_set("width"),
        ).first()
        n_blocks, widths, block_matches = (
            max(math.ceil((total_bytes or 0) / block_bytes), 1),
            widths or [shingle_words],
            [],
        )
        for block in range(n_blocks):
            block_windows = windows.filter(
                F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block
            ).withColumn("needed", min_overlap)
            prefixes = materialize(
                _select_prefix_shingles(block_windows, corpus, widths)
            )
            block_matches.append(
                materialize(
                    _find_window_matches(prefixes, corpus, widths, window_words)
                )
            )
        return scratch.keep(
            _aggregate_by_document(reduce(DataFrame.union, block_matches), item_windows)
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return doc_id, n_words, hit_words and items for each row of ``docs`` (see ``find_contaminated_documents``).

    Unmatched rows get empty arrays, and null text has zero words. Duplicate rows get identical results, a null or
    duplicate ``doc_id`` does not affect them, other columns are ignored, and an empty benchmark matches nothing.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    word_counts = docs.select("doc_id", *document_key(), n_words.alias("n_words"))
    report = lookup_join(
        word_counts,
        find_contaminated_documents(docs, benchmark, **settings),
        DOCUMENT_KEY,
        "left",
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "items")
    )
    return report.select("doc_id", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contaminated_documents``, preserving the input schema."""
    return exclude_documents(
        docs, find_contaminated_documents(docs, benchmark, **settings)
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        split_words(F.col("text")).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    return exploded.select(
        "item",
        F.array_join(F.slice("words", "start", window_words), " ").alias("window"),
    ).distinct()


def _hash_shingle(words_col: str, position_col: str, max_width: int) -> Column:
    """Hash the ``width`` words starting at the given position."""
    words = (
        F.when(F.col("width") > offset, F.get(words_col, F.col(position_col) + offset))
        for offset in range(max_width)
    )
    return F.xxhash64("width", *words)


def _explode_corpus_shingles(corpus: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word and width. ``posexplode_outer`` stops the optimizer from tokenizing each text twice."""
    exploded = corpus.select("*", F.posexplode_outer("words").alias("position", "word"))
    width = F.lit(widths[0]) if len(widths) == 1 else F.explode(F.lit(list(widths)))
    return exploded.withColumn("width", width).withColumn(
        "shingle", _hash_shingle("words", "position", max(widths))
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where k is the number of allowed mismatches."""
    shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1))
    )
    shingles = shingles.withColumn(
        "shingle", _hash_shingle("wanted", "offset", max(widths))
    )
    corpus_hits = _explode_corpus_shingles(corpus, widths).join(
        F.broadcast(shingles.select("shingle").distinct()), "shingle"
    )
    shingle_counts = shingles.join(
        corpus_hits.groupBy("shingle").count(), "shingle", "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    prefixes = shingle_counts.withColumn("rank", rank).filter(
        "rank <= shingles - needed + 1"
    )
    return prefixes.filter(F.isnotnull("count")).drop("count", "rank")


def _find_window_matches(
    prefixes: DataFrame, corpus: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    candidates = _explode_corpus_shingles(corpus, widths).join(
        F.broadcast(prefixes), ["shingle", "width"]
    )
    start = F.col("position") - F.col("offset")
    length = F.size("wanted")
    in_bounds = (start >= 0) & (start + length <= F.size("words"))
    shingle_matches = (
        (F.col("shingles") > offset)
        & (
            F.slice("words", start + offset + 1, "width")
            == F.slice("wanted", offset + 1, "width")
        )
        for offset in range(max(window_words - max(widths), 0) + 1)
    )
    is_match = F.when(
        in_bounds,
        reduce(operator.add, (match.cast("int") for match in shingle_matches))
        >= F.col("needed"),
    )
    return candidates.filter(is_match).select(
        *DOCUMENT_KEY, "window", start.alias("start"), length.alias("length")
    )


def _aggregate_by_document(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    hit_positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("position")
    items = lookup_join(
        matches.select(*DOCUMENT_KEY, "window"), item_windows, "window"
    ).drop("window")
    hits = matches.select(*DOCUMENT_KEY, hit_positions).unionByName(
        items, allowMissingColumns=True
    )
    return hits.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("position")).alias("hit_words"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
