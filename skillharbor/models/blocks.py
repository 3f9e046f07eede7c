"""Row blocks with one bitset per question (split condition), so tree traversal handles 64 rows per instruction."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from math import ceil
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from skillharbor.functions.batches import IdLists, gather
from skillharbor.models.splitting import SIDES

# Maximum number of cells (rows x questions) per block.
BLOCK_CELLS = 2**23
# Number of cells (rows x questions) unpacked at a time for a matrix product.
PRODUCT_CELLS = 2**19
PARTITION_ROWS = 1_000_000
WORD_BITS = 64


class Route(NamedTuple):
    """A traversal plan from the root of one fit's tree to the requested nodes in that tree.

    ``asked`` holds these target nodes' indices in the request, and ``ends`` the steps that reach them.
    Each step is a pair of its parent step (0 for the root) and ``2 * question + answer``.
    """

    fit: int
    steps: np.ndarray
    asked: np.ndarray
    ends: np.ndarray


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value in sorted order, with the indices where it occurs."""
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def build_routes(nodes: np.ndarray, targets: np.ndarray) -> list[Route]:
    split_ids = np.flatnonzero(nodes["child"])[:, None]
    parents, branch_codes, step_ids = np.arange(len(nodes)), *np.zeros(
        (2, len(nodes)), np.int32
    )
    parents[nodes["child"][split_ids] + SIDES] = split_ids
    branch_codes[nodes["child"][split_ids] + SIDES] = (
        2 * nodes["question"][split_ids] + SIDES
    )
    is_visited = np.zeros(len(nodes), bool)
    frontier = targets
    routes = []
    while len(frontier := frontier[~is_visited[frontier]]):
        is_visited[frontier], frontier = True, parents[frontier]
    visited = np.flatnonzero(is_visited)
    for (fit, fit_indices), (_, target_indices) in zip(
        *(group_indices_by_value(nodes["fit"][ids]) for ids in (visited, targets)),
        strict=True,
    ):
        step_ids[visited[fit_indices]], descendants = (
            np.arange(len(fit_indices)),
            visited[fit_indices[1:]],
        )
        routes.append(
            Route(
                fit,
                np.column_stack(
                    [step_ids[parents[descendants]], branch_codes[descendants]]
                ),
                target_indices,
                step_ids[targets[target_indices]],
            )
        )
    return routes


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and row index of every set bit, in order."""
    raw_bytes = bitsets.view(np.uint8).ravel()
    bits_per_set = bitsets.shape[1] * WORD_BITS
    nonzero_indices = np.flatnonzero(raw_bytes != 0)
    bits = np.flatnonzero(np.unpackbits(raw_bytes.take(nonzero_indices)).view(bool))
    bit_offsets = gather(nonzero_indices << 3, bits >> 3) + (bits & 7)
    bitset_indices = bit_offsets // bits_per_set
    return bitset_indices, bit_offsets - bitset_indices * bits_per_set


def to_compact_block(rows: pa.Table, width: int) -> SimpleNamespace:
    """Encode the rows' ``yes`` answers and remaining ``columns`` as plain arrays that any process can unpickle."""
    yes_lists = IdLists(rows["yes"], width)
    answers = np.zeros((width + 1, ceil(len(rows) / WORD_BITS) * WORD_BITS), bool)
    answers[yes_lists.ids, np.repeat(np.arange(len(rows)), yes_lists.lengths)] = (
        answers[width, : len(rows)]
    ) = True
    min_dtype = np.min_scalar_type(max(width, yes_lists.lengths.max()))
    return SimpleNamespace(
        bits=np.packbits(answers, axis=1).view(np.uint64),
        ids=yes_lists.ids.astype(min_dtype),
        lengths=yes_lists.lengths.astype(min_dtype),
        columns={
            name: np.array(rows[name]) for name in rows.column_names if name != "yes"
        },
    )


class Block:
    """Routes and aggregates rows encoded by ``to_compact_block``. Question ``width`` is true for every row."""

    def __init__(self, rows: SimpleNamespace):
        self.rows, self.width = rows, len(rows.bits) - 1
        self._bits = rows.bits
        self._ids = rows.ids
        self._lengths = rows.lengths
        self._turns = [mask for masks in zip(~rows.bits, rows.bits) for mask in masks]
        self._ends = rows.lengths.cumsum(dtype=np.intp)
        self._room, self._slots = rows.bits[:0], []

    def _sets(self, route: Route, questions: np.ndarray | int = -1) -> np.ndarray:
        """Return a bitset per target node of the rows that reach it and satisfy its entry in ``questions``.

        The result is a view of a shared buffer, which the next call overwrites.
        """
        steps = np.vstack(
            [
                route.steps,
                np.column_stack(np.broadcast_arrays(route.ends, 2 * questions + 1)),
            ]
        )
        if len(steps) > len(self._room):
            self._room = np.empty((2 * len(steps), self._bits.shape[1]), np.uint64)
            self._slots = [self._bits[-1], *self._room]
        for parent, branch_code, out in zip(*steps.T.tolist(), self._slots[1:]):
            np.bitwise_and(self._slots[parent], self._turns[branch_code], out)
        return self._room[len(route.steps) : len(steps)]

    def count(self, route: Route) -> np.ndarray:
        """Count the rows that reach each target node of a route."""
        return np.bincount(self.reach(route)[0], minlength=len(route.ends))

    def reach(
        self, route: Route, questions: np.ndarray | int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (target, row) indices for rows that reach a target and satisfy its entry in ``questions``."""
        return _find_set_bits(self._sets(route, questions))

    def leaf_numbers(self, route: Route) -> np.ndarray:
        """Compute each row's leaf index one bit at a time. ``route`` must target all leaves of a tree."""
        bitsets = self._sets(route)
        leaf_indices = np.zeros(len(self._lengths), np.min_scalar_type(len(route.ends)))
        for bit in reversed(range((len(bitsets) - 1).bit_length())):
            bitsets, upper = bitsets[: 2**bit], bitsets[2**bit :]
            leaf_indices += leaf_indices + np.unpackbits(
                np.bitwise_or.reduce(upper).view(np.uint8), count=len(leaf_indices)
            )
            bitsets[: len(upper)] |= upper
        return leaf_indices

    def sum_pairs(
        self, questions: np.ndarray, get_row_stats: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        """Pair each of ``questions`` with every question, and sum each statistic over the rows that satisfy both.

        The result is indexed by (question, statistic, paired question). One matrix product covers all statistics,
        so additional ones are cheap.
        """
        raw_bytes = self._bits.view(np.uint8)
        chunk_size = max(PRODUCT_CELLS // (8 * len(self._bits)), 1)
        sums = np.zeros((len(questions), len(get_row_stats(slice(0))), self.width + 1))
        for start in range(0, ceil(len(self._lengths) / 8), chunk_size):
            stats = get_row_stats(slice(8 * start, 8 * (start + chunk_size)))
            answers = np.unpackbits(
                raw_bytes[:, start : start + chunk_size], axis=1, count=stats.shape[1]
            )
            for out, question in zip(sums, questions, strict=True):
                rows = (
                    slice(None)
                    if question == self.width
                    else np.flatnonzero(answers[question].view(bool))
                )
                out += stats[:, rows] @ answers[:, rows].astype(float).T
        return sums

    def sum_groups(
        self, groups: np.ndarray, count: int, rows: np.ndarray, row_stats: np.ndarray
    ) -> np.ndarray:
        """Sum each statistic in ``row_stats`` over the rows satisfying each question, for each of ``count`` groups."""
        lengths = np.multiply(
            gather(self._lengths, rows), np.any(row_stats, axis=0), dtype=np.intp
        )
        row_indices = np.repeat(np.arange(len(rows)), lengths)
        sums = np.empty((len(row_stats), count, self.width + 1))
        offsets = gather(gather(self._ends, rows) - lengths.cumsum(), row_indices)
        offsets += np.arange(len(offsets))
        bins = gather(groups * (self.width + 1), row_indices)
        bins += gather(self._ids, offsets)
        for out, stat in zip(sums, row_stats, strict=True):
            out.ravel()[:] = np.bincount(bins, gather(stat, row_indices), out.size)
            out[:, -1] = np.bincount(groups, stat, count)
        return sums


def rebatch_tables(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        pending = table.to_batches() if len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)


def compute_num_partitions(df: DataFrame, count: int) -> int:
    """Return the number of partitions for ``count`` rows, as a multiple of the default parallelism."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * (count // (cores * PARTITION_ROWS) + 1)


def to_block_rdd(df: DataFrame, count: int, width: int) -> RDD[SimpleNamespace]:
    """Repartition the rows evenly and encode them with ``to_compact_block``.

    Once the blocks are cached, a pass over them needs no query planning or shuffle.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_tables(batches, BLOCK_CELLS // max(width, WORD_BITS)):
            yield pa.record_batch(
                {"block": [pickle.dumps(to_compact_block(table, width))]}
            )

    serialized = df.repartition(compute_num_partitions(df, count)).mapInArrow(
        serialize_blocks, "block binary"
    )
    return serialized.rdd.map(lambda row: pickle.loads(row.block))
