"""Sets of word shingles, worked out inside tasks for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from skillharbor.functions.hashing import GOLDEN_GAMMA, mix64
from skillharbor.llm.arrays import chunked, hash_spans, find_true_runs


def compute_shingle_sets(rows: Iterable[tuple], width: int) -> Iterator[tuple]:
    """Replace each row's last value, a text as bytes, by the sorted 64-bit hashes of its distinct shingles.

    Words are parted by ASCII white space, and A to Z are lower-cased. A text of fewer than ``width``
    words is one shingle, and a null or blank text has none.
    """
    for chunk in chunked(rows, lambda row: len(row[-1] or b"")):
        texts = [row[-1] or b"" for row in chunk]
        data = b" ".join(texts).lower()
        codes = np.frombuffer(data, np.uint8)
        starts, ends = find_true_runs(
            (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        )
        words = hash_spans(data, starts, ends)
        shingles = words
        for offset in range(1, width):
            shingles = shingles[:-1] * GOLDEN_GAMMA + words[offset:]
        shingles = mix64(shingles)
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        ).tolist()
        for row, first, stop in zip(chunk, bounds, bounds[1:]):
            if stop - first >= width:
                own = np.sort(shingles[first : stop - width + 1])
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            else:
                whole = (
                    [xxhash.xxh3_64_intdigest(words[first:stop].tobytes())]
                    if stop > first
                    else []
                )
                own = np.array(whole, np.uint64)
            yield *row[:-1], own
