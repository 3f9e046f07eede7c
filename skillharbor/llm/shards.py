"""Partition vectors into overlapping, size-bounded cluster shards by recursively splitting oversized cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.functions.hashing import mix64, derive_subkeys, uniform
from skillharbor.llm.frames import map_groups
from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import materialize

# A vector has one primary cell (HOME), is replicated to a few more (MEMBER), and probes others as a query (VISITOR).
HOME, MEMBER, VISITOR = range(3)
MAX_BRANCHES = 64
SAMPLE_PER_BRANCH = 32
LLOYD_ITERATIONS = 4
ROUTING_BATCH_ROWS = 1024
# Noise far smaller than any real difference, used to split vectors that the centroids cannot distinguish.
TIE_BREAK_JITTER = 1e-12


def l2_normalize(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in double precision. Shuffled vectors keep their input precision."""
    matrix = np.array(vectors, np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_shards(
    points: DataFrame, shard_size: int, radius: float, margin_factor: float
) -> DataFrame:
    """Assign ``points`` (cell, node, copies, vector) to cells of at most ``shard_size`` members, adding a ``role``.

    A vector probes every cell whose boundary is within ``margin_factor`` times the typical per-axis displacement
    of a random step of length ``radius``. This margin is capped at ``radius``. Centroids are fitted on
    about SAMPLE_PER_BRANCH members each.
    """
    assignments = points.withColumn("role", F.lit(HOME))
    finalized = []
    member_count = F.count_if(F.col("role") < VISITOR).alias("members")
    while True:
        cell_sizes = assignments.groupBy("cell").agg(
            member_count, F.count("*").alias("rows")
        )
        oversized = materialize(cell_sizes.filter(F.col("members") > shard_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, assignments)
        finalized.append(lookup_join(assignments, oversized, "cell", "left_anti"))
        assignments = materialize(
            _split_cells(
                lookup_join(assignments, oversized, "cell"),
                shard_size,
                radius,
                margin_factor,
            )
        )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split_cells(
    points: DataFrame, shard_size: int, radius: float, margin_factor: float
) -> DataFrame:
    """Fit centroids per cell, replicate them to each bounded batch of its rows, and route the rows to child cells."""

    def fit_centroids(key: tuple, sample: list[tuple]) -> Iterator[tuple]:
        cell, num_branches, num_batches = key
        vectors = l2_normalize([vector for _, vector in sorted(sample)])
        centroids = np.resize(vectors, (num_branches, vectors.shape[1]))
        for _ in range(LLOYD_ITERATIONS):
            sums = (
                np.eye(num_branches)[
                    _squared_distances(vectors, centroids).argmin(axis=1)
                ].T
                @ vectors
                + centroids / 2
            )
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        flat_centroids = centroids.ravel().astype(sample[0][1].dtype)
        yield from (
            (cell, batch, None, None, flat_centroids, None)
            for batch in range(num_batches)
        )

    def route_batch(key: tuple, batch: list[tuple]) -> Iterator[tuple]:
        point_rows = sorted(row for row in batch if row[0] is not None)
        if not point_rows:
            return
        nodes, copies, raw_vectors, roles = zip(*point_rows)
        vectors = l2_normalize(raw_vectors)
        centroids = l2_normalize(
            next(row[2] for row in batch if row[0] is None).reshape(
                -1, vectors.shape[1]
            )
        )
        jitter_keys = derive_subkeys(
            mix64((np.array(nodes) ^ key[0]).view(np.uint64))[:, None],
            np.arange(len(centroids)),
        )
        distances = _squared_distances(vectors, centroids) + TIE_BREAK_JITTER * uniform(
            jitter_keys
        )
        nearest, second_nearest = np.argsort(distances, axis=1)[:, :2].T
        centroid_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)[
            nearest
        ]
        margin = radius * min(margin_factor / np.sqrt(vectors.shape[1]), 1)
        in_margin = distances - distances.min(axis=1, keepdims=True) <= 2 * (
            margin * centroid_distances + TIE_BREAK_JITTER
        )
        for row, branch in np.argwhere(in_margin).tolist():
            is_replica = roles[row] == HOME and branch == second_nearest[row]
            role = (
                roles[row]
                if branch == nearest[row]
                else MEMBER if is_replica else VISITOR
            )
            yield key[0], branch, nodes[row], copies[row], raw_vectors[row], role

    num_branches = F.least(
        F.ceil(3 * F.col("members") / shard_size), F.lit(MAX_BRANCHES)
    )
    num_batches = F.ceil(F.col("rows") / ROUTING_BATCH_ROWS)
    row_hash = F.xxhash64("cell", "node")
    sampled_points = points.filter(
        (F.col("role") < VISITOR)
        & (F.pmod(row_hash, F.col("members")) < num_branches * SAMPLE_PER_BRANCH)
    )
    sample = sampled_points.select(
        "cell",
        num_branches.alias("branches"),
        num_batches.alias("batches"),
        row_hash.alias("draw"),
        "vector",
    )
    point_schema = (
        f"node long, copies long, vector {dict(points.dtypes)['vector']}, role int"
    )
    centroids = map_groups(
        sample,
        ["cell", "branches", "batches"],
        fit_centroids,
        f"cell long, batch long, {point_schema}",
    )
    batched = points.select(
        "cell",
        F.pmod(row_hash, num_batches).alias("batch"),
        "node",
        "copies",
        "vector",
        "role",
    )
    routed = map_groups(
        batched.union(centroids),
        ["cell", "batch"],
        route_batch,
        f"cell long, branch int, {point_schema}",
    )
    return routed.withColumn("cell", F.xxhash64("cell", "branch")).drop("branch")
