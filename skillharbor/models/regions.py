"""Distributed random forest training, partitioned by tree region.

Trees with a few offers per leaf are as large as their training data, so neither can be collected on one
machine. Spark splits each tree's top levels (its *trunk*) until a node's rows fit in a task. Those rows form a
*region*: they are shuffled to one task, which grows the subtrees (*branches*) below that node. The resulting
trees do not depend on where the trunk ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.batches import IdLists
from skillharbor.models.blocks import (
    WORD_BITS,
    Block,
    to_block_rdd,
    to_compact_block,
    build_routes,
    rebatch_tables,
)
from skillharbor.models.packing import (
    RUN_SCHEMA,
    to_records,
    iter_runs,
    pack_runs,
    unpack_runs,
)
from skillharbor.models.splitting import Nodes, grow_trees
from skillharbor.models.trunks import (
    FitSpec,
    grow_trunks,
    compute_node_means,
    build_root_nodes,
)
from skillharbor.operators.skew import spread

REGION_ROWS = 50_000
# With billions of distinct rows, the region size grows up to MAX_REGION_ROWS to keep the region count near this target.
PREFERRED_REGIONS = 500_000
MAX_REGION_ROWS = 2_000_000
PLACED_ROWS_PER_TASK = 1_000_000
# Maximum cells (rows x conditions) that a task unpacks at once, unless a single region is larger.
TASK_CELLS = 2**25
# Maximum cells (rows x conditions x trees) per shuffle, unless a single forest is larger.
SHUFFLED_CELLS = 2**33
# Approximate number of tasks per core, to balance skewed workloads.
WAVES = 4
# Trees are grown in batches of up to about this many cells (trees x rows x conditions).
CELLS_AT_ONCE = 6_000_000

_NUMBER_KINDS = {"int": "i4", "bigint": "i8", "double": "f8"}


class Region(NamedTuple):
    """Task-local view of a region for one or more trees of a forest.

    ``means`` holds the means of its ancestor trunk nodes, root first. ``branches`` yields batches of tree IDs
    with the nodes of their subtrees rooted at this region.
    """

    number: int
    forest: int
    means: list[float]
    rows: np.ndarray
    branches: Iterator[tuple[np.ndarray, Nodes]]


def record_dtype(rows: DataFrame, width: int) -> np.dtype:
    """Return the record dtype used by ``place``: bit-packed ``answers`` followed by the remaining columns."""
    other_fields = [
        (name, _NUMBER_KINDS[spark_type])
        for name, spark_type in rows.dtypes
        if name != "yes"
    ]
    return np.dtype([("answers", "u1", (ceil(width / 8),)), *other_fields])


def unpack_conditions(records: np.ndarray, width: int) -> np.ndarray:
    return np.unpackbits(records["answers"], axis=1, count=width).view(bool)


def place(
    rows: DataFrame, trunk: np.ndarray, width: int, wanted: np.ndarray | bool = True
) -> DataFrame:
    """Route each row through every trunk and emit packed runs by ``region``, filtered by the ``wanted`` mask."""
    region_ids = np.flatnonzero((trunk["child"] == 0) & wanted).astype(np.int32)
    routes = build_routes(trunk, region_ids)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_tables(batches, TASK_CELLS // max(width, WORD_BITS)):
            block = Block(to_compact_block(table, width))
            bitmaps = np.packbits(IdLists(table["yes"], width).dense(), axis=1)
            records = to_records({"answers": bitmaps, **block.rows.columns})
            for route in routes:
                leaf_indices, row_indices = block.reach(route)
                run_starts = np.flatnonzero(np.diff(leaf_indices, prepend=-1) > 0)
                runs = pack_runs(records, np.split(row_indices, run_starts[1:]))
                yield pa.record_batch(
                    {"region": region_ids[route.asked[leaf_indices[run_starts]]]} | runs
                )

    return rows.mapInArrow(route_rows, f"region int, {RUN_SCHEMA}")


def compute_region_sizes(rows: DataFrame, trunk: np.ndarray, width: int) -> DataFrame:
    """Return the row count (``size``) of each ``region`` within each partition."""
    region_ids = np.flatnonzero(trunk["child"] == 0).astype(np.int32)
    routes = build_routes(trunk, region_ids)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(region_ids), np.int64)
        for table in rebatch_tables(batches, TASK_CELLS // max(width, WORD_BITS)):
            block = Block(to_compact_block(table, width))
            for route in routes:
                sizes[route.asked] += block.count(route)
        yield pa.record_batch({"region": region_ids, "size": sizes})

    return rows.select("yes").mapInArrow(count_rows, "region int, size bigint")


def by_region(
    placed: DataFrame,
    sizes: np.ndarray,
    kind: np.dtype,
    work: Callable[[int, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition regions of the given ``sizes`` evenly across tasks and apply ``work`` to each one's ID and records."""
    cores = placed.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        len(sizes), max(2 * WAVES * cores, int(sizes.sum()) // PLACED_ROWS_PER_TASK)
    )
    grouped = placed.repartitionById(num_partitions, "region").groupBy("region")
    return grouped.applyInArrow(
        lambda key, runs: work(key[0].as_py(), unpack_runs(runs, kind)), schema
    )


def _choose_region_rows(count: int, width: int, trees: int, preferred_rows: int) -> int:
    """Choose the region size, using one region if the rows fit in a task and per-tree copies are too large to shuffle."""
    if count * width <= TASK_CELLS and count * width * trees > SHUFFLED_CELLS:
        return max(preferred_rows, count)
    return min(max(preferred_rows, count * trees // PREFERRED_REGIONS), MAX_REGION_ROWS)


def batch_forests(
    forests: Sequence[FitSpec], count: int, width: int, region_rows: int
) -> list[Sequence[FitSpec]]:
    """Group forests into sequential batches to limit how many copies of the ``count`` rows are shuffled at once."""
    tree_counts = [forest.settings.trees for forest in forests]
    if count <= _choose_region_rows(count, width, sum(tree_counts), region_rows):
        return [forests]
    batch_size = max(SHUFFLED_CELLS // (count * width * max(tree_counts)), 1)
    return [
        forests[start : start + batch_size]
        for start in range(0, len(forests), batch_size)
    ]


def _chunk_forests(
    forests: Sequence[FitSpec], max_trees: int
) -> list[tuple[int, FitSpec]]:
    """Split forests into chunks of at most ``max_trees`` trees, each paired with its forest ID."""
    return [
        (
            forest_id,
            replace(
                forest,
                settings=replace(forest.settings, trees=len(tree_ids)),
                first_tree=int(tree_ids[0]),
            ),
        )
        for forest_id, forest in enumerate(forests)
        for tree_ids in np.array_split(
            forest.trees, ceil(forest.settings.trees / max_trees)
        )
    ]


def _fit_trunks(
    rows: DataFrame,
    count: int,
    feature_ids: np.ndarray,
    fits: Sequence[FitSpec],
    region_rows: int,
) -> np.ndarray:
    def compute_row_sums(
        block: Block, fit_id: int, selection: np.ndarray | slice
    ) -> Sequence[np.ndarray]:
        columns = {
            name: column[selection] for name, column in block.rows.columns.items()
        }
        weight, total = fits[fit_id].row_sums(columns, fits[fit_id].first_tree)[:, 0]
        return weight, total, np.ones(len(weight))

    # Without bootstrap sampling, trees that hold out the same fold have identical row weights.
    first_by_fold = {}
    canonical_fit_ids = [
        i if fit.settings.bootstrap else first_by_fold.setdefault(fit.held_out, i)
        for i, fit in enumerate(fits)
    ]
    blocks = to_block_rdd(rows.drop("row"), count, len(feature_ids)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return grow_trunks(
            blocks,
            build_root_nodes(fits, count),
            feature_ids,
            fits,
            compute_row_sums,
            region_rows,
            canonical_fit_ids,
        )
    finally:
        blocks.unpersist()


def grow_regions(
    rows: DataFrame,
    feature_ids: np.ndarray,
    forests: Sequence[FitSpec],
    region_fn: Callable[[Region], pa.Table],
    schema: str,
    region_rows: int = REGION_ROWS,
) -> tuple[np.ndarray, DataFrame]:
    """Train forests on ``aggregate_training_rows`` output. Return the trunks and each region's ``region_fn`` result.

    If no trunk needs a split, several trees share one copy of the rows. An oversized region that cannot be
    split is a leaf; ``region_fn`` is applied to each of its packed runs and the results are deduplicated.
    """
    num_rows = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_trees = sum(forest.settings.trees for forest in forests)
    rows = rows.drop(
        "squares",
        *([] if any(forest.settings.bootstrap for forest in forests) else ["draw"]),
    )
    region_rows, dtype = _choose_region_rows(
        num_rows, len(feature_ids), num_trees, region_rows
    ), record_dtype(rows, len(feature_ids))
    trees_per_copy = (
        1
        if num_rows > region_rows
        else ceil(num_trees / cores / min(len(forests), WAVES))
    )
    forest_ids, fits = zip(*_chunk_forests(forests, trees_per_copy))
    trunk = (
        _fit_trunks(rows, num_rows, feature_ids, fits, region_rows)
        if num_rows > region_rows
        else build_root_nodes(fits, num_rows)
    )
    is_region = trunk["child"] == 0
    fits_in_task = trunk["rows"] <= region_rows

    def grow_branches(
        node: np.void, records: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Nodes]]:
        fit = fits[node["fit"]]
        if node["rows"] > region_rows:
            yield fit.trees, Nodes(
                *np.zeros((4, 1), int),
                np.array([compute_node_means(node)]),
                np.zeros(1),
            )
            return
        condition_matrix = unpack_conditions(records, len(feature_ids))
        remaining_depth = fit.settings.max_depth - node["depth"]
        true_conditions = IdLists.of_dense(condition_matrix)
        splitter = fit.splitter(feature_ids)
        for tree_ids in np.array_split(
            fit.trees,
            min(
                fit.trees.size * condition_matrix.size // CELLS_AT_ONCE + 1,
                fit.trees.size,
            ),
        ):
            keys = np.array([node["key"]]) if node["depth"] else fit.root_keys(tree_ids)
            yield tree_ids, grow_trees(
                true_conditions,
                condition_matrix,
                fit.row_sums(records, tree_ids),
                keys,
                splitter,
                remaining_depth,
            )

    def process_region(region_id: int, records: np.ndarray) -> pa.Table:
        node = ancestor = trunk[region_id]
        means = [
            compute_node_means(ancestor := trunk[ancestor["parent"]])
            for _ in range(node["depth"])
        ]
        return region_fn(
            Region(
                region_id,
                forest_ids[node["fit"]],
                means[::-1],
                records,
                grow_branches(node, records),
            )
        )

    def process_without_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region_id, records in zip(
                batch["region"].to_pylist(), iter_runs(batch, dtype), strict=True
            ):
                yield from process_region(region_id, records).to_batches()

    routed_df = place(spread(rows), trunk, len(feature_ids), fits_in_task)
    results_df = by_region(
        routed_df, trunk["rows"][is_region], dtype, process_region, schema
    )
    if (is_region & ~fits_in_task).any():
        large_leaves_df = place(
            rows, trunk, len(feature_ids), ~fits_in_task
        ).mapInArrow(process_without_shuffle, schema)
        results_df = results_df.union(large_leaves_df.distinct())
    return trunk, results_df
