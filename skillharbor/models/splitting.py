"""Squared-error tree splits on binary conditions.

Each row aggregates all offers with the same condition values: ``weight`` is their count and ``total`` is the sum
of their salaries. These sums are exact, and each node samples features using a *key* derived from the seed, the
tree and the node's path. A node therefore gets the same split whether its rows are aggregated across the cluster
or in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skillharbor.functions.batches import IdLists, gather
from skillharbor.functions.hashing import GOLDEN_GAMMA, derive_subkeys

MIN_GAIN = 1e-6
SIDES = np.arange(2)
# Filtering out finished traversals costs more than a step, so it only runs once per this many steps.
STEPS_PER_BATCH = 5
# Sum rows in batches of this size to keep their condition values in the CPU cache.
SUM_BATCH_ROWS = 4096
TREE_SCHEMA = "questions array<int>, children array<int>, values array<double>, gains array<double>"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a random forest, or for gradient-boosted trees if ``learning_rate`` is set.

    ``split_features`` is the number of candidate features sampled per split; if unset, all are considered.
    """

    trees: int
    max_depth: int
    split_features: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    bootstrap: bool = False
    learning_rate: float | None = None

    @property
    def is_boosted(self) -> bool:
        return self.learning_rate is not None

    @property
    def least_split(self) -> int:
        """The minimum number of offers required to split a node."""
        return max(self.min_split, 2 * self.min_leaf)


class Nodes(NamedTuple):
    """Tree nodes in level order. ``children`` is the false child's index (the true child is next), or 0 for a leaf."""

    roots: np.ndarray
    depths: np.ndarray
    questions: np.ndarray
    children: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    def by_tree(self, feature_ids: np.ndarray) -> dict[str, pa.Array]:
        """Return the TREE_SCHEMA columns with one row per tree and ``gains`` summed by feature."""
        order = np.argsort(self.roots, kind="stable")
        offsets = np.append(0, np.bincount(self.roots).cumsum())
        local_indices = np.argsort(order) - offsets[self.roots]
        num_features = feature_ids.max() + 1
        num_trees = len(offsets) - 1
        gains = np.bincount(
            self.roots * num_features + feature_ids[self.questions],
            self.gains,
            num_trees * num_features,
        )
        return {
            "questions": pa.ListArray.from_arrays(
                offsets, self.questions[order].astype(np.int32)
            ),
            "children": pa.ListArray.from_arrays(
                offsets, local_indices[self.children[order]].astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, self.values[order]),
            "gains": pa.ListArray.from_arrays(
                np.arange(num_trees + 1) * num_features, gains
            ),
        }


def derive_child_keys(keys: np.ndarray) -> np.ndarray:
    return derive_subkeys(keys[:, None], SIDES).ravel()


def leaves(
    conditions: np.ndarray, children: np.ndarray, answers: np.ndarray, starts: Sequence
) -> np.ndarray:
    """Return the leaf each row reaches from each start, given as one node for all rows or one node per row.

    Children must have higher indices than their parents, so a step from a leaf would go backwards and is skipped.
    """
    starts = np.asarray(starts, np.intp)
    leaf_ids = np.repeat(starts, len(answers)) if starts.ndim == 1 else starts.flatten()
    cells = answers.ravel()
    active = np.flatnonzero(children.take(leaf_ids) > 0)
    node_ids, row_offsets = (
        leaf_ids.take(active),
        np.tile(np.arange(len(answers)) * answers.shape[1], len(starts))[active],
    )
    while len(active):
        for _ in range(STEPS_PER_BATCH):
            np.maximum(
                node_ids,
                gather(children, node_ids)
                + gather(cells, row_offsets + gather(conditions, node_ids)),
                out=node_ids,
            )
        leaf_ids[active] = node_ids
        non_leaf = np.flatnonzero(gather(children, node_ids) > 0)
        active, node_ids, row_offsets = (
            gather(values, non_leaf) for values in (active, node_ids, row_offsets)
        )
    return leaf_ids.reshape(len(starts), len(answers))


class Splitter:
    """Selects each node's best split condition from the features sampled with its key."""

    def __init__(
        self, settings: TreeSettings, feature_ids: np.ndarray, features: Sequence[int]
    ):
        self.settings = settings
        self._allowed = np.isin(feature_ids, features)
        features = np.sort(features)
        self._columns = np.searchsorted(features, feature_ids).clip(
            max=len(features) - 1
        )
        self._multipliers = derive_subkeys(GOLDEN_GAMMA, features) | np.uint64(1)

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate split conditions for each key."""
        sample_size = self.settings.split_features
        if not sample_size or sample_size >= len(self._multipliers):
            return self._allowed[None]
        hashes = keys[:, None] * self._multipliers
        is_sampled = (
            hashes < np.partition(hashes, sample_size, axis=1)[:, sample_size, None]
        )
        return is_sampled.take(self._columns, axis=1) & self._allowed

    def choose(
        self, keys: np.ndarray, sums: np.ndarray, true_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best condition and its gain (error reduction), which is 0 if no split is valid.

        ``sums`` holds weight and total per node; ``true_sums`` holds them per node and condition, over matching rows.
        """
        min_leaf = self.settings.min_leaf
        gains = np.zeros(true_sums.shape[1:])
        is_valid = (true_sums[0] >= min_leaf) & (
            true_sums[0] <= sums[0, :, None] - min_leaf
        )
        flat_indices = np.flatnonzero(is_valid & self.candidates(keys))
        weight, total = sums.take(flat_indices // gains.shape[1], axis=1)
        true_weight = true_sums[0].take(flat_indices)
        true_total = true_sums[1].take(flat_indices)
        gains.ravel()[flat_indices] = (
            weight * true_total - true_weight * total
        ) ** 2 / (true_weight * (weight - true_weight))
        best = gains.argmax(axis=1)
        gain = gains[np.arange(len(best)), best] / np.maximum(sums[0], 1)
        return best, gain * (gain > MIN_GAIN)


class _NodeRowGroups:
    """Rows with nonzero weight in a batch of trees, with one group ID per node. Starts with one group per tree."""

    def __init__(self, yes: IdLists, answers: np.ndarray, row_sums: np.ndarray):
        entries = np.flatnonzero(row_sums[0] != 0)
        bitmaps = np.packbits(answers, axis=1)
        # Each row stores a bitmap of its false conditions followed by a bitmap of its true conditions.
        self._yes = yes
        self._octets = np.hstack([~bitmaps, bitmaps])
        self.count = row_sums.shape[1]
        self._groups, self._rows = np.divmod(entries, max(len(answers), 1))
        self._starts = self._rows * self._octets.shape[1]
        # The view restores NumPy's built-in float dtype; ``add.at`` is many times slower with an unpickled copy of it.
        self._sums = (
            row_sums.reshape(2, -1)
            .take(entries, axis=1)
            .astype(float, copy=False)
            .view(float)
        )

    def split_off(
        self, groups: np.ndarray, conditions: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move the rows on the given side of each group's split to a new group, leaving the rest unchanged.

        Returns the indices of the moved rows and, for each, the index in ``groups`` of its previous group.
        """
        (byte_offsets, group_positions), bit_masks = np.zeros(
            (2, self.count), np.intp
        ), np.zeros(self.count, np.uint8)
        byte_offsets[groups] = (conditions >> 3) + sides * (self._octets.shape[1] // 2)
        bit_masks[groups], group_positions[groups] = 128 >> (conditions & 7), np.arange(
            len(groups)
        )
        matches = gather(
            self._octets, self._starts + gather(byte_offsets, self._groups)
        ) & gather(bit_masks, self._groups)
        moved = np.flatnonzero(matches > 0)
        parent_indices = gather(group_positions, gather(self._groups, moved))
        self._groups[moved], self.count = self.count + parent_indices, self.count + len(
            groups
        )
        return moved, parent_indices

    def narrow_to(self, groups: np.ndarray, num_rows: int) -> None:
        """Keep only the ``num_rows`` rows in ``groups``, if that drops enough rows to justify a copy."""
        if 3 * num_rows < 2 * len(self._rows):
            active_indices = np.flatnonzero(
                (np.bincount(groups, minlength=self.count) > 0).take(self._groups)
            )
            self._groups, self._rows, self._starts, self._sums = (
                values.take(active_indices, axis=-1)
                for values in (self._groups, self._rows, self._starts, self._sums)
            )

    def every_row(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and group ID of each row."""
        return np.arange(len(self._rows)), self._groups

    def add_up(
        self, indices: np.ndarray, slots: np.ndarray, num_slots: int
    ) -> np.ndarray:
        """Sum weight and total per output slot and condition, over the given rows that satisfy the condition."""
        sums = np.zeros((2, num_slots, self._yes.width))
        for start in range(0, len(indices), SUM_BATCH_ROWS):
            batch = indices[start : start + SUM_BATCH_ROWS]
            flat_indices, row_indices = self._yes.entries(self._rows.take(batch))
            flat_indices += gather(
                slots[start : start + SUM_BATCH_ROWS] * self._yes.width, row_indices
            )
            for acc, values in zip(sums, self._sums, strict=True):
                np.add.at(
                    acc.ravel(),
                    flat_indices,
                    gather(gather(values, batch), row_indices),
                )
        return sums


def grow_trees(
    yes: IdLists,
    answers: np.ndarray,
    row_sums: np.ndarray,
    keys: np.ndarray,
    splitter: Splitter,
    max_depth: int,
) -> Nodes:
    """Grow one tree per key in a vectorized batch. ``row_sums`` holds weight and total for each tree and row.

    Uses histogram subtraction: only the lower-weight child's rows are moved and re-aggregated, and its
    sibling's sums are derived from the parent's.
    """
    row_groups = _NodeRowGroups(yes, answers, row_sums)
    sums = row_sums.sum(axis=2)
    levels = []
    node_offset = 0
    roots = active = groups = np.arange(len(keys))
    true_sums = row_groups.add_up(*row_groups.every_row(), len(keys))
    sizes = np.count_nonzero(row_sums[0], axis=1)
    while len(roots):
        conditions = np.zeros(len(roots), np.intp)
        gains = np.zeros(len(roots))
        if len(levels) < max_depth:
            conditions[active], gains[active] = splitter.choose(
                keys[active], sums.take(active, axis=1), true_sums
            )
        split_positions = np.flatnonzero(gains[active])
        parents = active[split_positions]
        node_offset = node_offset + len(roots)
        children = np.zeros(len(roots), np.intp)
        children[parents], values = np.arange(
            node_offset, node_offset + 2 * len(parents), 2
        ), sums[1] / np.maximum(sums[0], 1)
        levels.append(
            (
                roots,
                np.full(len(roots), len(levels)),
                conditions,
                children,
                values,
                gains,
            )
        )

        true_child_sums = true_sums[:, split_positions, conditions[parents]]
        sums = np.repeat(sums.take(parents, axis=1) - true_child_sums, 2, axis=1)
        sums[:, 1::2], roots, keys = (
            true_child_sums,
            np.repeat(roots[parents], 2),
            derive_child_keys(keys[parents]),
        )
        if len(levels) >= max_depth or not len(parents):
            active = active[:0]
            continue
        sides = sums[0, 1::2] <= sums[0, ::2]
        first_new_group = row_groups.count
        moved, parent_indices = row_groups.split_off(
            groups[split_positions], conditions[parents], sides
        )
        smaller_children = np.arange(0, len(roots), 2) + sides
        moved_sizes = np.bincount(parent_indices, minlength=len(parents))
        meets_min_split = sums[0] >= splitter.settings.least_split
        sibling_sizes = sizes[split_positions] - moved_sizes
        can_split = meets_min_split[smaller_children] & (moved_sizes > 1)
        direct = np.flatnonzero(can_split)
        derived = np.flatnonzero(
            meets_min_split[smaller_children ^ 1] & (sibling_sizes > 1)
        )

        slots = np.empty(len(parents), np.intp)
        slots[np.concatenate([direct, np.flatnonzero(~can_split)])] = len(
            derived
        ) + np.arange(len(parents))
        parent_sums = true_sums
        true_sums = row_groups.add_up(
            moved, slots.take(parent_indices), len(derived) + len(parents)
        )
        for parent_hist, child_hist in zip(parent_sums, true_sums, strict=True):
            np.subtract(
                parent_hist.take(split_positions[derived], 0),
                child_hist.take(slots[derived], 0),
                out=child_hist[: len(derived)],
            )
        active = np.concatenate(
            [smaller_children[derived] ^ 1, smaller_children[direct]]
        )
        groups = np.concatenate(
            [groups[split_positions[derived]], first_new_group + direct]
        )
        sizes = np.concatenate([sibling_sizes[derived], moved_sizes[direct]])
        true_sums = true_sums[:, : len(active)]
        row_groups.narrow_to(groups, sizes.sum())
    return Nodes(*map(np.concatenate, zip(*levels, strict=True)))
