"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are found and verified with count-vector R-trees. A corpus does not fit in one tree, so Spark first
assigns the distinct sets to blocks by prefix filtering: similar sets share one of their rarest shingles, so
every similar pair shares a block. One tree is built per block, or per tile of a large block. Trees emit
equivalence classes instead of pairs, so the cost of a duplicate cluster is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.llm.components import connected_components, with_roots
from skillharbor.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    map_groups,
    map_rows,
    unique_column_names,
    workspace,
)
from skillharbor.llm.rtree import (
    OverlapCounter,
    find_similar_sets,
    merge_similarity_classes,
)
from skillharbor.llm.shingles import compute_shingle_sets
from skillharbor.operators.skew import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    lookup_join,
    salt_join_sides,
    spread,
)
from skillharbor.runtime import Scratch, materialize

TILE_SHINGLES = 2**18
# Each set counts as at least this many shingles, which bounds the number of sets in a tile.
MIN_SET_COST = 256
MIN_TILE_SETS = 16
# The prefilter samples this multiple of the maximum fraction of shingles that similar sets can leave unshared.
PREFILTER_MARGIN = Fraction(4, 3)
# Sampled shingles are counted in this many passes, so only one pass's shuffle is on disk at a time.
PREFILTER_PARTS = 2


def jaccard_components(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose ``shingle_size``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: doc_id, its ``document_key``, n_shingles, component_id (the minimum doc_id
    in its connected component) and component_size (in rows). Words are split on ASCII whitespace, A-Z are
    lowercased, and shingles are compared by 64-bit hash. A text shorter than ``shingle_size`` words is a single
    shingle. Null and blank texts have no shingles and match nothing. The threshold is inclusive. Repeated rows
    count as ordinary duplicates, and a null ``doc_id`` is ignored when choosing component_id. Other columns are
    ignored, and empty input returns no rows. ``tile_shingles`` bounds memory per tree without affecting the result.

    ``count_links`` adds n_links, the number of other rows directly linked to each row. Identical sets are
    counted without comparison, but the cost becomes quadratic for a cluster of distinct near-duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator()
    texts = docs.select(
        "doc_id", *document_key(), F.col("text").cast("binary").alias("bytes")
    )
    with workspace(docs.sparkSession) as scratch:
        doc_nodes, candidates = _deduplicate_sets(
            spread(texts), shingle_size, min_similarity
        )
        sets = materialize(_load_sets(texts, candidates, shingle_size))
        members = materialize(
            _assign_blocks(_find_prefix_leaders(sets, min_similarity), tile_shingles)
        )
        components = _find_components(members, sets, min_similarity, tile_shingles)
        if count_links:
            doc_nodes = _with_link_counts(doc_nodes, members, sets, min_similarity)
        doc_roots = materialize(with_roots(doc_nodes, components))
        component_stats = doc_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
        return scratch.keep(
            lookup_join(doc_roots, component_stats, "root")
            .drop("node")
            .withColumnRenamed("root", "component")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_components`` group, preserving all columns."""
    components = jaccard_components(docs, shingle_size, threshold).filter(
        "component_size > 1"
    )
    canonical_key = F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)).alias("first")
    with_canonical = lookup_join(
        components,
        materialize(components.groupBy("component").agg(canonical_key)),
        "component",
    )
    is_canonical = (F.col("first.doc") == F.col("doc")) & (
        F.col("first.version") == F.col("version")
    )
    key_stats = with_canonical.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or(is_canonical).alias("stays"), F.count("*").alias("rows")
    )
    *key_cols, keep_one_col = unique_column_names(docs, *DOCUMENT_KEY, "once")
    duplicate_keys = materialize(
        key_stats.filter("not stays or rows > 1").drop("rows")
    ).toDF(*key_cols, keep_one_col)
    keyed = docs.select("*", *document_key(key_cols))
    deduplicated = lookup_join(keyed, duplicate_keys, key_cols, "left_anti")
    if not (keep_one_keys := duplicate_keys.filter(keep_one_col)).isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(keyed, keep_one_keys, key_cols, "left_semi").dropDuplicates(
                key_cols
            )
        )
    return deduplicated.drop(*key_cols)


def _max_unshared_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's ``n_shingles`` that can be missing from a similar set."""
    return F.expr(
        f"n_shingles * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _deduplicate_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row with the ``node`` id of its shingle set, and the candidate nodes that could have a match.

    The prefilter counts the shingles in one hash range across all sets. Most sets already have too many unique
    shingles in that range to match. No join back is needed, because a unique shingle's leader is its only set.
    """
    hash_cutoff = np.uint64(
        int(min(PREFILTER_MARGIN * (1 - threshold), 1) * (2**64 - 1))
    )

    def summarize_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *ids, shingles in compute_shingle_sets(rows, shingle_size):
            sampled = shingles[: shingles.searchsorted(hash_cutoff)].view(np.int64)
            yield *ids, len(shingles), xxhash.xxh3_128_digest(
                shingles.tobytes()
            ), sampled

    schema = "doc_id long, doc long, version int, n_shingles long, digest binary, sieved array<long>"
    with Scratch() as scratch:
        summaries = map_rows(texts, summarize_sets, schema)
        summaries = materialize(
            summaries.withColumn("row", F.monotonically_increasing_id())
        )
        by_digest = summaries.filter("n_shingles > 0").groupBy("digest")
        duplicates = (
            by_digest.agg(F.min("row").alias("node"), F.count("*").alias("rows"))
            .filter("rows > 1")
            .drop("rows")
        )
        doc_nodes = lookup_join(summaries, materialize(duplicates), "digest", "left")
        doc_nodes = doc_nodes.withColumn("node", F.coalesce("node", "row"))
        distinct_sets = doc_nodes.filter("node = row and n_shingles > 0")
        postings = distinct_sets.select("node", F.explode("sieved").alias("shingle"))
        parts = (
            _aggregate_postings(
                postings.filter(f"pmod(shingle, {PREFILTER_PARTS}) = {part}")
            )
            for part in range(PREFILTER_PARTS)
        )
        partial_counts = [
            materialize(
                part.filter("sets = 1").groupBy(F.col("leader").alias("node")).count()
            )
            for part in parts
        ]
        unshared_counts = (
            reduce(DataFrame.union, partial_counts)
            .groupBy("node")
            .agg(F.sum("count").alias("unshared"))
        )
        candidates = distinct_sets.join(unshared_counts, "node", "left").filter(
            F.zeroifnull("unshared") <= _max_unshared_shingles(threshold)
        )
        return (
            scratch.keep(
                doc_nodes.select("doc_id", *DOCUMENT_KEY, "n_shingles", "node")
            ),
            scratch.keep(candidates.select(*DOCUMENT_KEY, "node")),
        )


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    """Count the ``sets`` containing each shingle and take the minimum node as its ``leader``."""
    return postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("node").alias("leader")
    )


def _load_sets(texts: DataFrame, nodes: DataFrame, shingle_size: int) -> DataFrame:
    def load_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, shingles in compute_shingle_sets(rows, shingle_size):
            yield node, len(shingles), shingles.view(np.int64)

    node_texts = (
        lookup_join(texts.drop("doc_id"), nodes, DOCUMENT_KEY)
        .select("node", "bytes")
        .dropDuplicates(["node"])
    )
    return map_rows(
        node_texts, load_sets, "node long, n_shingles long, shingles array<long>"
    )


def _find_prefix_leaders(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each node with the leaders of its prefix: its ``_max_unshared_shingles`` + 1 rarest shingles.

    Similar sets share a prefix shingle, and therefore a leader. Frequent shingles sort last.
    """
    postings = sets.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    with Scratch() as scratch:
        shared = materialize(_aggregate_postings(postings).filter("sets > 1"))
        hot_keys = (
            shared.filter(F.col("sets") > HOT_KEY_ROWS)
            .orderBy(F.desc("sets"), "shingle")
            .limit(MAX_HOT_KEYS)
        )
        salt_counts = hot_keys.select(
            "shingle", F.ceil(F.col("sets") / HOT_KEY_ROWS).alias("_slices")
        )
        postings, shared = salt_join_sides(
            postings, shared, materialize(salt_counts), "salt"
        )
        shingle_counts = (
            postings.join(shared, ["shingle", "salt"])
            .groupBy("node", "n_shingles", "sets", "leader")
            .count()
        )
        suffix_length = F.sum("count").over(
            Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("leader"))
        )
        ranked = shingle_counts.withColumn("rarer", F.col("n_shingles") - suffix_length)
        prefixes = ranked.filter(F.col("rarer") <= _max_unshared_shingles(threshold))
        cost = F.greatest("n_shingles", F.lit(MIN_SET_COST)).alias("load")
        return scratch.keep(prefixes.select("node", cost, "leader").distinct())


def _tile_count(condition: Column, tile_shingles: int) -> Column:
    """Return an aggregate expression for the number of tiles needed by the rows matching ``condition``."""
    total_cost = F.sum(F.when(condition, F.col("load")).otherwise(0))
    return F.least(
        F.ceil(total_cost / tile_shingles),
        F.ceil(F.count_if(condition) / MIN_TILE_SETS),
    )


def _assign_blocks(prefix_leaders: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the members of each ``block``, with the block's number of ``tiles``.

    Nodes are assigned to the block of their leader's own minimum leader, if it has one. A near-duplicate
    may have dozens of leaders, but nearly all of them map to the same block.
    """
    blocks = (
        prefix_leaders.groupBy("node")
        .agg(F.min("leader").alias("block"))
        .withColumnRenamed("node", "leader")
    )
    joined = lookup_join(prefix_leaders, blocks, "leader", "left")
    members = materialize(
        joined.select(
            "node", "load", F.coalesce("block", "leader").alias("block")
        ).distinct()
    )
    tile_counts = members.groupBy("block").agg(
        _tile_count(F.lit(True), tile_shingles).alias("tiles")
    )
    return lookup_join(members, tile_counts, "block")


def _find_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Compute the connected components of the similarity graph.

    A large block is first searched tile by tile. Each set is hashed to two tiles, which connects near-duplicate
    clusters across tiles. Only sets outside the block's largest component then need comparing with all others.
    """
    tile_ids = (
        F.pmod(F.xxhash64("block", "node", F.lit(seed)), F.col("tiles"))
        for seed in range(2)
    )
    cells = members.select(
        "block", F.explode(F.array_distinct(F.array(*tile_ids))).alias("cell"), "node"
    )
    components = connected_components(
        _find_similarity_edges(cells.withColumn("root", F.col("node")), sets, threshold)
    )
    if (multi_tile_members := members.filter("tiles > 1")).isEmpty():
        return components
    remaining_cells = _plan_remaining_tile_pairs(
        materialize(with_roots(multi_tile_members, components)), tile_shingles
    )
    new_edges = materialize(_find_similarity_edges(remaining_cells, sets, threshold))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _plan_remaining_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile each block's core (largest component) and outliers separately; pair each outlier tile with all tiles."""
    component_sizes = members.groupBy("block", "root").count()
    cores = component_sizes.groupBy("block").agg(
        F.max_by("root", F.struct("count", "root")).alias("core")
    )
    members = materialize(lookup_join(members, cores, "block"))
    is_outlier = F.col("root") != F.col("core")
    tile_counts = members.groupBy("block").agg(
        _tile_count(is_outlier, tile_shingles).alias("strays"),
        _tile_count(~is_outlier, tile_shingles).alias("cores"),
    )
    outliers = F.col("strays")
    cores = F.col("cores")
    node_hash = F.xxhash64("node")
    tile = F.when(is_outlier, F.pmod(node_hash, outliers)).otherwise(
        outliers + F.pmod(node_hash, cores)
    )
    partner_tiles = F.sequence(
        F.lit(0), F.when(is_outlier, outliers + cores).otherwise(outliers) - 1
    )
    paired = lookup_join(members, tile_counts.filter("strays > 0"), "block").withColumn(
        "partner", F.explode(partner_tiles)
    )
    cell = F.greatest(tile, "partner") * outliers + F.least(tile, "partner")
    return paired.select("block", cell.alias("cell"), "node", "root")


def _find_similarity_edges(
    cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges connecting the ``root`` nodes of similar sets within each cell."""

    def search_tree(_: tuple, members: list[tuple]) -> Iterator[tuple]:
        roots = np.array([root for root, _ in members])
        merged_roots = merge_similarity_classes(
            [shingles.view(np.uint64) for _, shingles in members], threshold, roots
        )
        yield from {
            edge
            for edge in zip(roots.tolist(), merged_roots.tolist())
            if edge[0] != edge[1]
        }

    cell_sets = lookup_join(sets, materialize(cells), "node").select(
        "block", "cell", "root", "shingles"
    )
    return map_groups(cell_sets, ["block", "cell"], search_tree, "a long, b long")


def _with_link_counts(
    doc_nodes: DataFrame, members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``n_links`` to each row. Counts are aggregated per set within each task, so pairs are never shuffled.

    Each pair of tiles in a block is compared once. Sets that share several blocks are counted only in the first.
    """

    def count_cell_links(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        block, low_tile, high_tile = key
        tiles, nodes, copy_counts, blocks, shingles = zip(
            *sorted(rows, key=lambda row: row[0])
        )
        in_low_tile = np.equal(tiles, low_tile)
        copy_counts = np.array(copy_counts)
        link_counts = np.zeros(len(rows), np.int64)
        search_ends = (
            np.arange(len(rows))
            if low_tile == high_tile
            else np.where(in_low_tile, 0, in_low_tile.sum())
        )
        earlier_blocks = OverlapCounter(
            [block_ids[block_ids < block] for block_ids in blocks]
        )
        for query, matches in find_similar_sets(
            [hashes.view(np.uint64) for hashes in shingles], threshold, search_ends
        ):
            new_matches = matches[earlier_blocks.between(query, matches) == 0]
            link_counts[query] += copy_counts[new_matches].sum()
            link_counts[new_matches] += copy_counts[query]
        yield from (
            (node, count) for node, count in zip(nodes, link_counts.tolist()) if count
        )

    copy_counts = materialize(
        doc_nodes.groupBy("node").agg(F.count("*").alias("copies"))
    )
    blocks = members.groupBy("node").agg(F.collect_list("block").alias("blocks"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    partner_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    cells = materialize(
        members.select(
            "block", "node", tile.alias("tile"), partner_tile.alias("partner")
        )
    )
    joined = lookup_join(
        lookup_join(sets, materialize(blocks.join(copy_counts, "node")), "node"),
        cells,
        "node",
    )
    tile_pair = F.least("tile", "partner").alias("low_tile"), F.greatest(
        "tile", "partner"
    ).alias("high_tile")
    cell_sets = joined.select(
        "block", *tile_pair, "tile", "node", "copies", "blocks", "shingles"
    )
    partial_counts = map_groups(
        cell_sets,
        ["block", "low_tile", "high_tile"],
        count_cell_links,
        "node long, links long",
    )
    totals = (
        partial_counts.union(copy_counts.select("node", F.col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    return lookup_join(doc_nodes, materialize(totals), "node")
