"""Exact Jaccard similarity search over a bounded list of sets, using an R-tree of their count vectors.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The overlap of two
sets is at most the sum of their element-wise minima. The same sum against a bounding box's upper corner bounds
the overlap with every set in that box (Zhang et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from skillharbor.llm.arrays import ranges

FAN_OUT = 16
MIN_GROUPS = 16
# Bounds stay tight only if few tokens share a group, so the dimension scales with the mean set size.
GROUPS_PER_TOKEN = 2


@dataclass(frozen=True)
class _Node:
    """An R-tree node with a bounding box per entry. An entry without a child node is a single set."""

    members: list[np.ndarray]
    children: list[_Node | None]
    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountVectorTree:
    """An R-tree, bulk-loaded top-down, over sets represented as sorted arrays of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        num_groups = max(MIN_GROUPS, GROUPS_PER_TOKEN * int(self.sizes.mean()))
        counts = (
            np.bincount(
                (tokens % np.uint64(num_groups)).view(np.int64), minlength=num_groups
            )
            for tokens in sets
        )
        self.points = np.array(list(counts), np.min_scalar_type(self.sizes.max()))
        self.root = self._pack(np.arange(len(sets)))

    def _pack(self, members: np.ndarray) -> _Node:
        points = self.points[members]
        sizes = self.sizes[members]
        if len(members) <= FAN_OUT:
            return _Node(
                list(members[:, None]), [None] * len(members), points, sizes, sizes
            )
        coordinates = np.column_stack((sizes, points))
        order = np.argsort(
            coordinates[:, coordinates.var(axis=0).argmax()], kind="stable"
        )
        parts = np.array_split(order, min(FAN_OUT, -(-len(members) // FAN_OUT)))
        return _Node(
            [members[part] for part in parts],
            [self._pack(members[part]) for part in parts],
            np.array([points[part].max(axis=0) for part in parts]),
            np.array([sizes[part].min() for part in parts]),
            np.array([sizes[part].max() for part in parts]),
        )

    def candidates(
        self,
        query: int,
        threshold: Fraction,
        should_visit: Callable[[np.ndarray], bool],
    ) -> Iterator[int]:
        """Yield indices of sets that may meet ``threshold`` with ``query``, pruning entries that fail ``should_visit``."""
        point = self.points[query]
        size = self.sizes[query]
        stack = [(None, self.root)]
        while stack:
            members, node = stack.pop()
            if members is not None and not should_visit(members):
                continue
            if node is None:
                yield int(members[0])
                continue
            overlap = np.minimum(
                np.minimum(node.corners, point).sum(axis=1, dtype=np.int64),
                node.largest,
            )
            union = size + np.maximum(node.smallest, overlap) - overlap
            candidate_entries = np.flatnonzero(
                overlap * threshold.denominator >= union * threshold.numerator
            )
            stack += [
                (node.members[entry], node.children[entry])
                for entry in candidate_entries
            ]


class OverlapCounter:
    """Computes intersection sizes between one set in a list and many others."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        vocabulary, self.numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.last_query = np.full(len(vocabulary), -1, np.int32)

    def between(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self.last_query[
            self.numbers[self.starts[query] : self.starts[query] + self.sizes[query]]
        ] = query
        token_ids = self.numbers[
            ranges(self.starts[candidates], self.sizes[candidates])
        ]
        match_positions = np.flatnonzero(self.last_query[token_ids] == query)
        return np.diff(
            match_positions.searchsorted(np.cumsum(self.sizes[candidates])), prepend=0
        )


def are_similar(first: np.ndarray, second: np.ndarray, threshold: Fraction) -> bool:
    overlap = np.count_nonzero(
        second.take(np.searchsorted(second, first), mode="clip") == first
    )
    return (
        overlap * threshold.denominator
        >= (len(first) + len(second) - overlap) * threshold.numerator
    )


def merge_similarity_classes(
    sets: Sequence[np.ndarray], threshold: Fraction, initial_labels: np.ndarray
) -> np.ndarray:
    """Merge the classes of similar non-empty sets, starting from ``initial_labels`` and keeping the smaller label.

    Subtrees whose sets are all already in the query's class are pruned, so a cluster of near-duplicates
    costs about one verification per set.
    """
    tree = CountVectorTree(sets)
    labels = initial_labels.copy()
    for query in range(1, len(sets)):

        def should_visit(members: np.ndarray, query: int = query) -> bool:
            return ((members < query) & (labels[members] != labels[query])).any()

        if (labels[:query] == labels[query]).all():
            continue
        for candidate in tree.candidates(query, threshold, should_visit):
            if are_similar(sets[query], sets[candidate], threshold):
                min_label, max_label = sorted((labels[query], labels[candidate]))
                labels[labels == max_label] = min_label
    return labels


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction, ends: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each index ``i`` where ``ends[i] > 0``, with the indices of similar sets below it. Sets must be non-empty."""
    tree = CountVectorTree(sets)
    overlap_counter = OverlapCounter(sets)
    for query in np.flatnonzero(ends):
        candidate_iter = tree.candidates(
            query, threshold, lambda members, end=ends[query]: members.min() < end
        )
        candidates = np.fromiter(candidate_iter, np.intp)
        overlap = overlap_counter.between(query, candidates)
        union = tree.sizes[query] + tree.sizes[candidates] - overlap
        yield query, candidates[
            overlap * threshold.denominator >= union * threshold.numerator
        ]
