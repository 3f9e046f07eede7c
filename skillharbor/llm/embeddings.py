"""Near-duplicate embedding detection using a robust-pruned proximity graph over overlapping cluster shards.

A graph is built per shard, and each vector's adjacency lists are merged across shards. Every vector is then run as
a range query against nearby shards. A pair is counted only in its second vector's home shard, so links are counted
exactly once and never materialized: each shard emits counts, plus one edge per vector for connected components.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillharbor.llm.arrays import chunked
from skillharbor.llm.components import connected_components, with_roots
from skillharbor.llm.frames import map_groups, map_rows, workspace
from skillharbor.llm.graph import build_graph, label_bipartite_components, range_search
from skillharbor.llm.shards import HOME, VISITOR, make_shards, l2_normalize
from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import materialize

MAX_ATTEMPTS = 4
AUDITED_COMPONENTS = 2**17


@dataclass(frozen=True)
class GraphSettings:
    """Shard size, query batch size, and graph construction and search parameters.

    See ``make_shards`` for ``spread``. Recall is measured by comparing ``audit_size`` vectors against all others;
    if it is below ``min_recall``, the search is retried with double the degree, beam and spread.
    """

    shard_size: int = 512
    batch_queries: int = 2048
    degree: int = 12
    beam: int = 12
    spread: float = 2.0
    audit_size: int = 1024
    min_recall: float = 0.95

    def widened(self) -> GraphSettings:
        return replace(
            self, degree=2 * self.degree, beam=2 * self.beam, spread=2 * self.spread
        )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns one materialized row per input row: vec_id, n_links (number of directly linked rows), component_id (the
    component's smallest vec_id), kept (whether vec_id equals component_id) and recall (from the audit). All links
    are verified, but some may be missed. A row has no links if its label is null, or its ``embedding`` is null, empty,
    all zeros or has a null or non-finite element. Vectors of different dimensions never link. Duplicate rows link to
    each other, and null vec_ids are skipped for component_id. Other columns are ignored; empty input returns no rows.
    """
    with workspace(embeddings.sparkSession) as scratch:
        row_nodes, points = _deduplicate_vectors(embeddings)
        for _ in range(MAX_ATTEMPTS):
            shards = make_shards(
                points,
                settings.shard_size,
                math.sqrt(2 - 2 * threshold),
                settings.spread,
            )
            adjacency = materialize(_build_adjacency(shards, threshold, settings))
            matches = materialize(
                _search_shards(shards, adjacency, threshold, settings)
            )
            # Both counts are lower bounds, so use the larger one.
            link_count = F.greatest(F.sum("as_query"), F.sum("as_target")).alias(
                "reached"
            )
            link_counts = materialize(matches.groupBy("node").agg(link_count))
            recall = audit_recall(points, link_counts, threshold, settings.audit_size)
            if recall >= settings.min_recall:
                components = connected_components(
                    matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
                )
                return scratch.keep(
                    _build_component_report(
                        row_nodes, link_counts, components
                    ).withColumn("recall", F.lit(recall))
                )
            settings = settings.widened()
    raise RuntimeError(f"The search reached a recall of only {recall:.3f}")


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` and ``copies`` count, and the deduplicated vectors that are eligible for linking."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    hashed = materialize(
        embeddings.select(
            F.col("vec_id").cast("bigint"),
            F.when(
                F.isnotnull("label") & is_valid, F.xxhash64("label", F.size(vector))
            ).alias("cell"),
            F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).alias("digest"),
            vector.alias("vector"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    digest_groups = hashed.dropna(subset="cell").groupBy("cell", "digest")
    digest_groups = digest_groups.agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    )
    row_nodes = lookup_join(
        hashed,
        materialize(digest_groups.filter("copies > 1")),
        ["cell", "digest"],
        "left",
    )
    row_nodes = materialize(
        row_nodes.withColumns(
            {
                "node": F.coalesce("node", "row"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )
    )
    points = row_nodes.filter("node = row and cell is not null").select(
        "cell", "node", "copies", "vector"
    )
    return row_nodes.select("vec_id", "node", "copies"), points


def _build_adjacency(
    shards: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build a graph per shard and merge each node's ``neighbours`` across all shards it belongs to."""

    def build_shard_graph(_: tuple, members: list[tuple]) -> Iterator[tuple]:
        nodes, raw_vectors = zip(*sorted(members))
        graph = build_graph(
            l2_normalize(raw_vectors).astype(np.float32),
            settings.degree,
            settings.beam,
            threshold,
        )
        yield from zip(nodes, np.array(nodes)[graph])

    members = shards.filter(F.col("role") < VISITOR).select("cell", "node", "vector")
    adjacency_lists = map_groups(
        members, ["cell"], build_shard_graph, "node long, neighbours array<long>"
    )
    return adjacency_lists.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )


def _search_shards(
    shards: DataFrame, adjacency: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return partial link counts per node (``as_query``, ``as_target``), each with a ``root`` in the same component."""

    def search_shard(_: tuple, rows: list[tuple]) -> Iterator[tuple]:
        nodes, copies, roles, is_query, raw_vectors, neighbours = zip(*sorted(rows))
        nodes, copies, roles, is_query, vectors = *map(
            np.array, (nodes, copies, roles, is_query)
        ), l2_normalize(raw_vectors)
        if not is_query.any() or HOME not in roles:
            return
        members = np.flatnonzero(roles < VISITOR)
        node_to_index = dict(zip(nodes[members].tolist(), range(len(members))))
        edges = np.zeros([len(members)] * 2, bool)
        for row, member in zip(edges, members):
            row[
                [
                    node_to_index[node]
                    for node in neighbours[member].tolist()
                    if node in node_to_index
                ]
            ] = True
        self_indices = np.array(
            [node_to_index.get(node, -1) for node in nodes[is_query].tolist()]
        )
        is_match = range_search(
            vectors[members],
            edges,
            vectors[is_query],
            self_indices,
            settings.beam,
            threshold,
        )
        is_match &= (roles[members] == HOME) & (nodes[is_query, None] != nodes[members])
        if is_match.any():
            queries = np.flatnonzero(is_query)[is_match.any(axis=1)]
            targets = members[is_match.any(axis=0)]
            is_match = is_match[np.ix_(is_match.any(axis=1), is_match.any(axis=0))]
            query_roots, target_roots = label_bipartite_components(
                is_match, nodes[targets]
            )
            yield from np.column_stack(
                (nodes[queries], is_match @ copies[targets], 0 * queries, query_roots)
            ).tolist()
            yield from np.column_stack(
                (nodes[targets], 0 * targets, copies[queries] @ is_match, target_roots)
            ).tolist()

    batch_counts = materialize(
        shards.groupBy("cell").agg(
            F.ceil(F.count("*") / settings.batch_queries).alias("batches")
        )
    )
    is_member = F.col("role") < VISITOR
    query_batch = F.pmod(F.xxhash64("node"), F.col("batches"))
    batch_ids = F.when(is_member, F.sequence(F.lit(0), F.col("batches") - 1)).otherwise(
        F.array(query_batch)
    )
    joined = lookup_join(lookup_join(shards, adjacency, "node"), batch_counts, "cell")
    batched = joined.withColumn("batch", F.explode(batch_ids))
    is_query = (F.col("batch") == query_batch).alias("asks")
    neighbours = F.when(is_member, F.col("neighbours")).alias("edges")
    batched = batched.select(
        "cell", "batch", "node", "copies", "role", is_query, "vector", neighbours
    )
    return map_groups(
        batched,
        ["cell", "batch"],
        search_shard,
        "node long, as_query long, as_target long, root long",
    )


def audit_recall(
    points: DataFrame, link_counts: DataFrame, threshold: float, audit_size: int
) -> float:
    """Estimate recall by comparing ``reached`` for a sample of ``points`` with a brute-force search of all rows.

    Returns the lower of micro-averaged (per-link) and macro-averaged (per-vector) recall. With the micro average alone,
    one large near-duplicate cluster could mask any number of missed pairs. A sample with no links has recall 1.
    """
    sample = materialize(points.orderBy(F.xxhash64("cell", "vector")).limit(audit_size))
    sample_by_cell = defaultdict(list)
    for row in sample.collect():
        sample_by_cell[row.cell].append((row.node, np.array(row.vector)))

    def count_true_links(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunked(
            (row for row in rows if row[0] in sample_by_cell),
            lambda row: len(row[-1]),
            AUDITED_COMPONENTS,
        ):
            points_by_cell = defaultdict(list)
            for cell, *point in chunk:
                points_by_cell[cell].append(point)
            for cell, cell_points in points_by_cell.items():
                (nodes, copies, raw_vectors), (query_nodes, query_vectors) = zip(
                    *cell_points
                ), zip(*sample_by_cell[cell])
                is_match = (
                    l2_normalize(query_vectors) @ l2_normalize(raw_vectors).T
                    >= threshold
                ) & np.not_equal.outer(query_nodes, nodes)
                yield from (
                    row
                    for row in zip(query_nodes, (is_match @ np.array(copies)).tolist())
                    if row[1]
                )

    partial_counts = map_rows(points, count_true_links, "node long, links long")
    true_links = dict(partial_counts.groupBy("node").sum("links").collect())
    found_links = dict(
        link_counts.join(F.broadcast(sample.select("node")), "node").collect()
    )
    recalls = [
        min(found_links.get(node, 0) / n_links, 1.0)
        for node, n_links in true_links.items()
    ]
    return min(fmean(recalls), fmean(recalls, true_links.values())) if recalls else 1.0


def _build_component_report(
    row_nodes: DataFrame, link_counts: DataFrame, components: DataFrame
) -> DataFrame:
    rows_with_roots = materialize(
        with_roots(lookup_join(row_nodes, link_counts, "node", "left"), components)
    )
    component_ids = rows_with_roots.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    return lookup_join(rows_with_roots, component_ids, "root").select(
        "vec_id",
        (F.coalesce("reached", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
