"""Exact substring deduplication using a suffix array sorted only up to the match length.

A *window* is the first ``length`` bytes of a suffix. Spark partitions all suffixes into initial q-gram buckets
by their window's anchor (minimizer). A *stretch* of consecutive suffixes with the same anchor is shuffled as one
row, and identical stretches are aggregated map-side, so duplicates and common passages do not create hot keys.
A bucket with a single non-periodic stretch is resolved immediately. The others fetch their bytes and go through
bucket-pointer refinement inside tasks; oversized buckets are first repartitioned by longer q-grams. This yields
the windows that occur exactly once, and every other window is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.llm.arrays import (
    CHUNK_BYTES,
    chunked,
    ranges,
    find_true_runs,
    iter_tuples,
)
from skillharbor.llm.frames import DOCUMENT_KEY, document_key, map_rows, workspace
from skillharbor.llm.suffixes import AnchorFinder, compute_bucket_pointers
from skillharbor.operators.skew import lookup_join, spread
from skillharbor.runtime import materialize

MAX_BUCKET_STRETCHES = 2048
_PIECE_KEY = [*DOCUMENT_KEY, "origin"]
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "windows"]


def remove_repeats(
    docs: DataFrame, length: int = 200, max_bucket_stretches: int = MAX_BUCKET_STRETCHES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Returns one row per row of ``docs``: doc_id, n_bytes, ``spans`` (the maximal removed ranges, as start and
    exclusive end in UTF-8 bytes) and ``kept`` (the remaining bytes, which may be cut mid-character). Matches
    never cross document boundaries, may overlap, and are evaluated on the input, so all occurrences are removed.
    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as repeats
    of each other; a null or reused ``doc_id`` has no effect. Other columns are ignored, and empty input returns
    no rows. ``max_bucket_stretches`` bounds task memory and does not affect the result.
    """
    if length < 2:
        raise ValueError("A repeated string must have at least two bytes")
    texts = docs.select(
        "doc_id",
        *document_key(),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    with workspace(docs.sparkSession) as scratch:
        pieces = texts.select(
            *DOCUMENT_KEY,
            F.lit(0).alias("origin"),
            F.lit(False).alias("copied"),
            "bytes",
        )
        runs = _find_unique_runs(
            pieces.filter(F.length("bytes") >= length), length, max_bucket_stretches
        )
        by_document = runs.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
        starts = F.collect_list("start")
        ends = F.collect_list(F.col("start") + F.col("windows"))
        # Merge adjacent runs by dropping their shared boundary.
        boundaries = F.sort_array(
            F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
        )
        unique_runs = scratch.keep(by_document.agg(boundaries.alias("edges")))
    return _remove_repeated_windows(
        lookup_join(texts, unique_runs, DOCUMENT_KEY, "left").select(
            "doc_id", "bytes", "edges"
        ),
        length,
    )


def _find_unique_runs(
    pieces: DataFrame, length: int, max_bucket_stretches: int
) -> DataFrame:
    """Return the runs of windows that occur exactly once. When q reaches ``length``, no bucket counts as oversized."""
    run_dfs = []
    for q in sorted({max(length // 3, 1), length * 4 // 5, length}):
        stretches = materialize(_deduplicate_stretches(spread(pieces), length, q))
        buckets = stretches.groupBy("anchor").agg(
            F.count("*").alias("size"),
            F.bool_and("copied").alias("settled"),
            F.bool_or("periodic").alias("periodic"),
        )
        unresolved = materialize(
            buckets.filter("(size > 1 or periodic) and not settled").select(
                "anchor", "size"
            )
        )
        run_dfs.append(
            lookup_join(
                stretches.filter("not copied"), unresolved, "anchor", "left_anti"
            ).select(*_RUN_COLUMNS)
        )
        fetched = materialize(
            _with_bytes(lookup_join(stretches, unresolved, "anchor"), pieces, length)
        )
        is_oversized = (F.col("size") > max_bucket_stretches) & F.lit(q < length)
        run_dfs.append(_refine_buckets(fetched.filter(~is_oversized), length))
        pieces = fetched.filter(is_oversized).select(
            *DOCUMENT_KEY, F.col("start").alias("origin"), "copied", "bytes"
        )
        if pieces.isEmpty():
            break
    return reduce(DataFrame.unionByName, run_dfs)


def _deduplicate_stretches(pieces: DataFrame, length: int, q: int) -> DataFrame:
    """Return one occurrence of each distinct stretch, with ``copied`` and ``periodic`` flags.

    Stretches are considered duplicates if their anchor, size and 64-bit digest match. Two windows in a stretch
    can be equal only if the same q-gram occurs at two positions; such a stretch is flagged as periodic.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc, version, origin, copied, data in iter_tuples(batches):
            for offset in range(0, len(data) - length + 1, CHUNK_BYTES):
                yield doc, version, origin, origin + offset, copied, data[
                    offset : offset + CHUNK_BYTES + length - 1
                ]

    def extract_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(length, q, 2 * CHUNK_BYTES + length)
        for chunk in chunked(iter_blocks(batches), lambda block: len(block[-1])):
            docs, versions, origins, block_starts, copied, texts = zip(*chunk)
            data, offsets = b"".join(texts), np.cumsum([0, *map(len, texts)])
            anchors, block_indices, starts, windows = finder.stretches(data, offsets)
            contents = [
                data[a:b]
                for a, b in zip(
                    starts.tolist(), (starts + windows + length - 1).tolist()
                )
            ]
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    "digest": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, contents), np.uint64
                    ).view(np.int64),
                    "windows": windows.astype(np.int32),
                    "doc": np.array(docs, np.int64)[block_indices],
                    "version": np.array(versions, np.int32)[block_indices],
                    "origin": np.array(origins, np.int32)[block_indices],
                    "start": (
                        starts + (block_starts - offsets[:-1])[block_indices]
                    ).astype(np.int32),
                    "copied": np.array(copied)[block_indices],
                    "periodic": [
                        _may_be_periodic(content, length) for content in contents
                    ],
                }
            )

    schema = "anchor long, digest long, windows int, doc long, version int, origin int, start int"
    stretches = pieces.mapInArrow(
        extract_stretches, f"{schema}, copied boolean, periodic boolean"
    )
    first_occurrence = (
        F.first(name).alias(name) for name in (*_PIECE_KEY, "start", "periodic")
    )
    is_duplicated = (F.bool_or("copied") | (F.count("*") > 1)).alias("copied")
    return (
        stretches.groupBy("anchor", "digest", "windows")
        .agg(*first_occurrence, is_duplicated)
        .drop("digest")
    )


def _may_be_periodic(stretch: bytes, length: int) -> bool:
    """Check whether the bytes shared by all windows in a stretch recur, which is necessary for two to be equal."""
    last_window = len(stretch) - length
    return stretch.find(stretch[last_window:length], last_window + 1) >= 0


def _with_bytes(stretches: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Add each stretch's bytes. Stretches are grouped by piece before the join, so its text is moved only once."""

    def fetch_bytes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, version, origin, data, requested in rows:
            for anchor, size, copied, start, windows in map(dict.values, requested):
                offset = start - origin
                yield anchor, size, copied, doc, version, start, data[
                    offset : offset + windows + length - 1
                ]

    requested = F.collect_list(
        F.struct("anchor", "size", "copied", "start", "windows")
    ).alias("wanted")
    requests = materialize(stretches.groupBy(*_PIECE_KEY).agg(requested))
    # Rows with the same piece key are duplicates, so the stretches only need to be fetched from one of them.
    joined = lookup_join(
        pieces.select(*_PIECE_KEY, "bytes"), requests, _PIECE_KEY
    ).dropDuplicates(_PIECE_KEY)
    schema = "anchor long, size long, copied boolean, doc long, version int, start int, bytes binary"
    return map_rows(joined, fetch_bytes, schema)


def _refine_buckets(stretches: DataFrame, length: int) -> DataFrame:
    """Sort batches of complete buckets to the full window length and return the runs of unique windows."""

    def refine_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        buckets = (list(members) for _, members in groupby(rows, lambda row: row[0]))
        for chunk in chunked(
            buckets,
            lambda bucket: sum(len(row[-1]) for row in bucket),
            CHUNK_BYTES // 8,
        ):
            _, copied, docs, versions, stretch_starts, texts = zip(
                *(row for bucket in chunk for row in bucket)
            )
            data = b"".join(texts)
            offsets = np.cumsum([0, *map(len, texts)])
            windows = np.diff(offsets) - length + 1
            suffixes = ranges(offsets[:-1], windows)
            pointers = compute_bucket_pointers(data, length)[suffixes]
            is_unique = np.zeros(len(data), bool)
            is_unique[suffixes] = (np.bincount(pointers)[pointers] == 1) & ~np.repeat(
                copied, windows
            )
            starts, ends = find_true_runs(is_unique)
            indices = np.searchsorted(offsets, starts, "right") - 1
            for i, offset, count in np.column_stack(
                (indices, starts - offsets[indices], ends - starts)
            ).tolist():
                yield docs[i], versions[i], stretch_starts[i] + offset, count

    partitioned = stretches.select(
        "anchor", "copied", *DOCUMENT_KEY, "start", "bytes"
    ).repartition("anchor")
    schema = "doc long, version int, start int, windows int"
    return map_rows(
        partitioned.sortWithinPartitions("anchor"), refine_partition, schema
    )


def _remove_repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Remove all windows outside the unique runs, whose starts and ends alternate in the ``edges`` column."""

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data, edges in rows:
            bounds, cuts = [
                0,
                *([] if edges is None else edges.tolist()),
                len(data) - length + 1,
            ], []
            for run_start, run_end in zip(bounds[::2], bounds[1::2]):
                if run_start < run_end and cuts and run_start <= cuts[-1]:
                    cuts[-1] = run_end + length - 1
                elif run_start < run_end:
                    cuts += [run_start, run_end + length - 1]
            remaining = b"".join(
                data[start:end]
                for start, end in zip([0, *cuts[1::2]], [*cuts[::2], len(data)])
            )
            yield doc_id, len(data), list(zip(cuts[::2], cuts[1::2])), remaining

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_rows(texts, remove_spans, schema)
