"""Distributed tree training with at most one Spark aggregation per level, as in PLANET (Panda et al., 2009).

Tasks send only aggregates per node and question (a candidate split), so rows are never shuffled. Any number of trees
share the same jobs. This builds a tree's *trunk*: the top levels for a forest, or the whole tree for boosting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD

from skillharbor.functions.hashing import GOLDEN_GAMMA, sample_poisson, derive_subkeys
from skillharbor.models.blocks import Block, Route, group_indices_by_value, build_routes
from skillharbor.models.questions import quantize_amounts
from skillharbor.models.splitting import (
    SIDES,
    Splitter,
    TreeSettings,
    derive_child_keys,
    leaves,
)

MAX_TRUNK_NODES = 4_000_000
# Precompute the next level only while that is cheaper than another job. Limits: aggregate cells, and rows x fits per core.
LOOKAHEAD_CELLS = 2**17
LOOKAHEAD_ROWS = 1_000_000
# Above this many aggregate cells across all tasks, reduce on the executors before collecting.
COLLECTED_CELLS = 2**23
ROOTS_AT_ONCE = 64
SEED = 10

# The trunks of all fits share one node array, with fit n rooted at index n. ``child`` is the index of the "no" child
# (the "yes" child is next), or 0 for a leaf. ``rows`` includes held-out rows; ``weight`` and ``total`` do not.
NODE = np.dtype(
    [(name, "i4") for name in ("fit", "depth", "parent", "question", "child")]
    + [("key", "u8"), ("rows", "i8"), ("weight", "f8"), ("total", "f8"), ("gain", "f8")]
)
_SUMS = ("weight", "total", "rows")

# Maps (block, fit index, row selection) to per-row weights and totals. An optional third array of ones
# enables row counts; without it, every node inherits the ``rows`` of its root.
RowSums = Callable[[Block, int, np.ndarray | slice], Sequence[np.ndarray]]
# Branch indices within an aggregation pass, and a block's partial sums for those branches.
_SideSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FitSpec:
    """Trees to train, numbered from ``first_tree``, with an optional ``features`` subset and ``held_out`` part."""

    settings: TreeSettings
    held_out: int | None = None
    features: tuple[int, ...] | None = None
    seed: int = SEED
    first_tree: int = 0

    @property
    def trees(self) -> np.ndarray:
        return self.first_tree + np.arange(self.settings.trees)

    def splitter(self, question_features: np.ndarray) -> Splitter:
        return Splitter(
            self.settings,
            question_features,
            np.unique(question_features) if self.features is None else self.features,
        )

    def root_keys(self, trees: np.ndarray | int) -> np.ndarray:
        return derive_subkeys(derive_subkeys(GOLDEN_GAMMA, self.seed), trees)

    def row_sums(
        self, rows: Mapping | np.ndarray, trees: np.ndarray | int
    ) -> np.ndarray:
        """Return the weight and total per tree and ``aggregate_training_rows`` row; both are 0 for held-out rows."""
        part, weight, total = (
            np.asarray(rows[name]) for name in ("part", "weight", "total")
        )
        keys = self.root_keys(trees)
        sample_weights = np.tile(weight * (part != self.held_out), (len(keys), 1))
        if self.settings.bootstrap:
            sample_keys = derive_subkeys(keys[:, None], np.asarray(rows["draw"]))
            sample_weights = sample_poisson(
                sample_keys.ravel(), sample_weights.ravel()
            ).reshape(sample_weights.shape)
        return np.array(
            [sample_weights, quantize_amounts(total * (sample_weights / weight))]
        )


def build_root_nodes(fits: Sequence[FitSpec], num_rows: int) -> np.ndarray:
    """Return a trunk containing only the root node of each fit's first tree."""
    trunk = np.zeros(len(fits), NODE)
    trunk["fit"], trunk["rows"] = range(len(fits)), num_rows
    trunk["key"] = np.concatenate([fit.root_keys(fit.first_tree) for fit in fits])
    return trunk


def find_trunk_leaves(trunk: np.ndarray, answers: np.ndarray) -> Iterator[np.ndarray]:
    """For each fit, yield the index of the trunk leaf that each row of ``answers`` reaches."""
    questions = trunk["question"].astype(np.intp)
    children = trunk["child"].astype(np.intp)
    for root in np.flatnonzero(trunk["depth"] == 0):
        yield leaves(questions, children, answers, [root])[0]


def compute_node_means(nodes: np.ndarray | np.void) -> np.ndarray:
    return nodes["total"] / np.maximum(nodes["weight"], 1)


def grow_trunks(
    blocks: RDD,
    trunk: np.ndarray,
    question_features: np.ndarray,
    fits: Sequence[FitSpec],
    row_sums: RowSums,
    max_leaf_rows: int,
    fit_groups: Sequence[int] | None = None,
) -> np.ndarray:
    """Split the roots, and every node with more than ``max_leaf_rows`` rows, as far as each fit's settings allow.

    Only "yes" children are aggregated; "no" children are derived by subtraction from the parent. While there are few
    nodes, a pass also aggregates the "yes" branch of each child's candidate questions, covering two levels. Roots
    that sample mostly the same questions look ahead regardless of row count, since they share the work per question.

    Fits with the same id in ``fit_groups`` have the same ``row_sums``, so identical paths are aggregated only once.
    """
    rules, width, nodes = (
        _SplitRules(fits, question_features, max_leaf_rows),
        len(question_features),
        np.arange(len(trunk)),
    )
    can_look_ahead = (
        trunk["rows"].sum() <= LOOKAHEAD_ROWS * blocks.context.defaultParallelism
    )
    cached_branches, cached_sums, canonical_nodes = (
        np.zeros(0, int),
        None,
        nodes if fit_groups is None else _first_occurrence_indices(fit_groups),
    )

    def canonicalize(branches: np.ndarray) -> np.ndarray:
        return canonical_nodes[branches // (width + 1)] * (width + 1) + branches % (
            width + 1
        )

    def get_yes_sums(
        branches: np.ndarray, next_nodes: np.ndarray, look_ahead: bool = can_look_ahead
    ) -> np.ndarray:
        nonlocal cached_branches, cached_sums
        if not np.isin(branches := canonicalize(branches), cached_branches).all():
            next_branches = (
                canonicalize(rules.possible_sides(trunk, next_nodes))
                if look_ahead
                else branches[:0]
            )
            cached_branches = np.union1d(
                branches,
                (
                    next_branches
                    if len(next_branches) * width <= LOOKAHEAD_CELLS
                    else branches
                ),
            )
            cached_sums = _sum_sides(
                blocks, trunk, *np.divmod(cached_branches, width + 1), width, row_sums
            )
        return cached_sums[:, np.searchsorted(cached_branches, branches)]

    roots_share_questions = len(
        np.unique(rules.possible_sides(trunk, nodes) % (width + 1))
    ) <= len(np.unique(canonical_nodes))
    sums = get_yes_sums(
        nodes * (width + 1) + width, nodes, can_look_ahead or roots_share_questions
    )
    while True:
        if len(trunk) + 2 * len(nodes) > MAX_TRUNK_NODES:
            raise ValueError(
                f"The trunks outgrow {MAX_TRUNK_NODES} nodes; grow fewer fits at a time"
            )
        (questions, gains), first_child = rules.choose(trunk[nodes], sums), len(trunk)
        trunk = _append_child_nodes(trunk, nodes, questions, gains, sums)
        splittable = np.flatnonzero(rules.can_split(trunk[first_child:]))
        if not len(splittable):
            return trunk
        chosen_branches = canonicalize(nodes * (width + 1) + questions)[gains > 0]
        canonical_nodes = np.append(
            canonical_nodes,
            first_child
            + 2 * _first_occurrence_indices(chosen_branches)[:, None]
            + SIDES,
        )
        parents, parent_indices = np.unique(
            np.flatnonzero(gains)[splittable // 2], return_inverse=True
        )
        yes_sums = get_yes_sums(
            nodes[parents] * (width + 1) + questions[parents], first_child + splittable
        )[:, parent_indices]
        nodes, sums = first_child + splittable, np.where(
            splittable[:, None] % 2,
            yes_sums,
            sums[:, parents[parent_indices]] - yes_sums,
        )


def _first_occurrence_indices(values: Sequence[int]) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


class _SplitRules:
    """Split constraints and split selection for several fits. Fits with equivalent settings share a splitter."""

    def __init__(
        self, fits: Sequence[FitSpec], question_features: np.ndarray, max_leaf_rows: int
    ):
        splitter_ids = {}
        normalized_fits = (
            FitSpec(
                replace(fit.settings, trees=0, learning_rate=None),
                features=fit.features,
            )
            for fit in fits
        )
        self._kinds = np.array(
            [splitter_ids.setdefault(fit, len(splitter_ids)) for fit in normalized_fits]
        )
        self._splitters = [fit.splitter(question_features) for fit in splitter_ids]
        self._width = len(question_features)
        self._most_rows = max_leaf_rows
        self._depths, self._least = np.array(
            [(fit.settings.max_depth, fit.settings.least_split) for fit in fits]
        ).T

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        is_large = (nodes["rows"] > self._most_rows) & (
            nodes["weight"] >= self._least[nodes["fit"]]
        )
        return is_large & (nodes["depth"] < self._depths[nodes["fit"]])

    def choose(
        self, nodes: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best question and its gain, which is 0 if the node should not be split."""
        questions = np.zeros(len(nodes), int)
        gains = np.zeros(len(nodes))
        for splitter_id, indices in group_indices_by_value(self._kinds[nodes["fit"]]):
            best_splits = self._splitters[splitter_id].choose(
                nodes["key"][indices], sums[:2, indices, -1], sums[:2, indices, :-1]
            )
            questions[indices], gains[indices] = best_splits
        return questions, gains * (self._depths[nodes["fit"]] > 0)

    def possible_sides(self, trunk: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return candidate (node, question) pairs encoded as integers, for nodes whose children may also be split."""
        nodes = nodes[trunk["depth"][nodes] + 1 < self._depths[trunk["fit"][nodes]]]
        is_candidate = np.zeros((len(nodes), self._width), bool)
        for splitter_id, indices in group_indices_by_value(
            self._kinds[trunk["fit"][nodes]]
        ):
            is_candidate[indices] = self._splitters[splitter_id].candidates(
                trunk["key"][nodes[indices]]
            )
        node_indices, questions = np.nonzero(is_candidate)
        return nodes[node_indices] * (self._width + 1) + questions


def _sum_sides(
    blocks: RDD,
    trunk: np.ndarray,
    nodes: np.ndarray,
    questions: np.ndarray,
    width: int,
    row_sums: RowSums,
) -> np.ndarray:
    """Compute per-question sums over the rows in the "yes" branch of each (node, question) pair."""
    if (questions == width).any():
        sum_block = partial(_sum_roots, nodes, questions, row_sums)
    else:
        sum_block = partial(
            _sum_routes, build_routes(trunk, nodes), questions, row_sums
        )
    partial_sums = blocks.mapPartitions(
        partial(_sum_partition, sum_block, shape := (len(nodes), width + 1))
    )
    if blocks.getNumPartitions() * np.prod(shape) > COLLECTED_CELLS:
        return partial_sums.treeReduce(np.add, depth=3)
    packed_sums = partial_sums.map(_pack_sparse_sums).collect()
    cell_indices = np.concatenate(
        [
            np.flatnonzero(np.unpackbits(bitmask).view(bool))
            for bitmask, _ in packed_sums
        ]
    )
    cell_stats = np.concatenate([values for _, values in packed_sums], axis=1)
    return np.array(
        [
            np.bincount(cell_indices, stat, np.prod(shape)).reshape(shape)
            for stat in cell_stats
        ],
        float,
    )


def _sum_roots(
    fits: np.ndarray, questions: np.ndarray, row_sums: RowSums, block: Block
) -> Iterator[_SideSums]:
    """Yield a block's sums for root branches. Every root covers all rows, so fits are stacked and summed in batches."""

    def stack_row_sums(fit_ids: np.ndarray, row_slice: slice) -> np.ndarray:
        return np.array(
            [stat for fit in fit_ids for stat in row_sums(block, fit, row_slice)]
        )

    for _, indices in group_indices_by_value(
        np.unique(fits, return_inverse=True)[1] // ROOTS_AT_ONCE
    ):
        (fit_ids, fit_inverse), (question_ids, question_inverse) = (
            np.unique(ids[indices], return_inverse=True) for ids in (fits, questions)
        )
        sums = block.sum_pairs(question_ids, partial(stack_row_sums, fit_ids)).reshape(
            len(question_ids), len(fit_ids), -1, block.width + 1
        )
        yield indices, sums[question_inverse, fit_inverse].swapaxes(0, 1)


def _sum_routes(
    routes: Sequence[Route], questions: np.ndarray, row_sums: RowSums, block: Block
) -> Iterator[_SideSums]:
    for route in routes:
        groups, rows = block.reach(route, questions[route.asked])
        yield route.asked, block.sum_groups(
            groups, len(route.asked), rows, row_sums(block, route.fit, rows)
        )


def _sum_partition(
    sum_block: Callable[[Block], Iterator[_SideSums]],
    shape: tuple[int, int],
    partition: Iterator,
) -> list[np.ndarray]:
    sums = None
    for block in map(Block, partition):
        for indices, block_sums in sum_block(block):
            if sums is None:
                sums = np.zeros((len(block_sums), *shape))
            sums[:, indices] += block_sums
    return [] if sums is None else [sums]


def _pack_sparse_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nonzero_mask = sums.any(axis=0).ravel()
    return np.packbits(nonzero_mask), sums.reshape(len(sums), -1).compress(
        nonzero_mask, axis=1
    )


def _append_child_nodes(
    trunk: np.ndarray,
    nodes: np.ndarray,
    questions: np.ndarray,
    gains: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    parents = nodes[gains > 0]
    new_trunk = np.concatenate([trunk, np.repeat(trunk[parents], 2)])
    children = new_trunk[len(trunk) :]
    children["depth"] += 1
    children["parent"], children["key"] = np.repeat(parents, 2), derive_child_keys(
        trunk["key"][parents]
    )
    for name, node_sums, yes_sums in zip(
        _SUMS, sums[:, :, -1], sums[:, np.arange(len(nodes)), questions], strict=False
    ):
        new_trunk[name][nodes] = node_sums
        children[name] = np.column_stack([node_sums - yes_sums, yes_sums])[
            gains > 0
        ].ravel()
    new_trunk["question"][nodes], new_trunk["gain"][nodes] = questions, gains
    new_trunk["child"][parents] = len(trunk) + 2 * np.arange(len(parents))
    return new_trunk
