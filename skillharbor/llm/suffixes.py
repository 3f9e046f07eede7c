"""The two per-task steps of substring deduplication: computing suffix anchors and refining suffix buckets."""

from __future__ import annotations

import numpy as np

from skillharbor.functions.hashing import GOLDEN_GAMMA, mix64
from skillharbor.llm.arrays import LANE_BYTES, ranges


class AnchorFinder:
    """Finds the anchor (minimizer) of every window of ``length`` bytes: the smallest hash among its q-grams.

    An anchor depends only on the window's bytes, so equal windows have equal anchors regardless of
    position. Consecutive windows usually share an anchor and are reported together as one stretch.
    """

    def __init__(self, length: int, q: int, max_bytes: int):
        self.length, self.q = length, q
        self.byte_values = mix64(np.arange(1, 257, dtype=np.uint64))
        self.powers = np.cumprod(np.full(max_bytes, GOLDEN_GAMMA))
        self.inverse_powers = np.cumprod(
            np.full(max_bytes, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
        )

    def of_windows(self, data: bytes) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self.byte_values.take(np.frombuffer(data, np.uint8))
            * self.powers[: len(data)],
            out=prefix_sums[1:],
        )
        min_hashes = (
            prefix_sums[self.q :] - prefix_sums[: -self.q]
        ) * self.inverse_powers[: len(data) - self.q + 1]
        covered, num_qgrams = 1, self.length - self.q + 1
        while covered < num_qgrams:
            step = min(covered, num_qgrams - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def stretches(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, text index, start position and window count of each stretch.

        ``data`` holds concatenated texts of at least ``length`` bytes each, with boundaries at ``offsets``.
        """
        anchors = self.of_windows(data)
        max_windows = self.length - self.q + 1
        stops = offsets[1:] - self.length + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        # Periodic text can keep the same anchor indefinitely, so split long runs to bound the stretch size.
        num_parts = -(-np.diff(boundaries) // max_windows)
        starts = (
            np.repeat(boundaries[:-1], num_parts)
            + ranges(np.zeros_like(num_parts), num_parts) * max_windows
        )
        window_counts = np.diff(starts, append=boundaries[-1])
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < stops[text_indices]
        return (
            anchors[starts[in_bounds]],
            text_indices[in_bounds],
            starts[in_bounds],
            window_counts[in_bounds],
        )


def compute_bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Suffixes are first bucketed by their
    leading bytes. Every bucket with multiple suffixes is then sorted by the pointers of the suffixes
    at later offsets, and the updated pointers become the sort keys of the next, deeper pass. Two suffixes
    of at least ``depth`` bytes get the same pointer if and only if their first ``depth`` bytes are equal.
    """
    size, sorted_depth = len(data), min(LANE_BYTES, depth)
    pointer_bits = size.bit_length()
    prefixes = np.ndarray(size, ">u8", data + bytes(LANE_BYTES), strides=(1,))
    keys = prefixes.astype(np.uint64) >> np.uint64(8 * (LANE_BYTES - sorted_depth))
    pointers = np.zeros(size + depth, np.int64)
    suffixes = slots = np.arange(size)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        pointers[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        if sorted_depth == depth:
            break
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[unresolved]
        slots = slots[unresolved]
        offsets = sorted(
            {
                min(sorted_depth * lane, depth - sorted_depth)
                for lane in range(1, 63 // pointer_bits)
            }
        )
        keys = pointers[suffixes]
        for offset in offsets:
            keys = keys << pointer_bits | pointers[offset:][suffixes]
        sorted_depth += offsets[-1]
    return pointers[:size]
