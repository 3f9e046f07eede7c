"""Byte and hash helpers for the work that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash

from skillharbor.functions.hashing import GOLDEN_GAMMA, mix64

Item = TypeVar("Item")

# Texts are worked on in runs of about this many bytes, whose arrays stay in the processor's cache.
CHUNK_BYTES = 2**17
CONVERSION_BATCH_ROWS = 512
LANE_BYTES = 8
LANE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)
LONG_SPAN_BYTES = 32


def _column_to_list(column: pa.Array) -> list:
    is_number_lists = pa.types.is_list(column.type) and pa.types.is_primitive(
        column.type.value_type
    )
    return (
        list(column.to_numpy(zero_copy_only=False))
        if is_number_lists
        else column.to_pylist()
    )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, converted a few at a time. Lists of numbers become NumPy arrays."""
    for batch in batches:
        for start in range(0, len(batch), CONVERSION_BATCH_ROWS):
            yield from zip(
                *map(_column_to_list, batch.slice(start, CONVERSION_BATCH_ROWS).columns)
            )


def strings(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column, converted a few at a time. Null is the empty text."""
    for start in range(0, len(column), CONVERSION_BATCH_ROWS):
        yield from (
            text or ""
            for text in column.slice(start, CONVERSION_BATCH_ROWS).to_pylist()
        )


def chunked(
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int = CHUNK_BYTES
) -> Iterator[list[Item]]:
    """Consecutive items in lists that end as soon as their sizes add up to the limit."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item) + 1
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start .. start + length - 1`` in one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``. Short spans, such as words, are hashed side by side."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(LANE_BYTES), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (lanes[starts] & LANE_MASKS[np.minimum(lengths, LANE_BYTES)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    longer = np.flatnonzero(lengths > LANE_BYTES)
    for done in range(LANE_BYTES, LONG_SPAN_BYTES, LANE_BYTES):
        rest = lengths[longer] - done
        lane = lanes[starts[longer] + done] & LANE_MASKS[np.minimum(rest, LANE_BYTES)]
        hashes[longer] = mix64(hashes[longer] ^ lane)
        longer = longer[rest > LANE_BYTES]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes
