"""A robust-pruned proximity graph over one shard of unit vectors (Vamana; Subramanya et al., 2019).

A graph is stored as a matrix in which each row lists a vector's neighbours, padded with the vector's own index.
Search and pruning are vectorized across the whole shard.
"""

from __future__ import annotations

import numpy as np

# A candidate is pruned if it is closer to a selected neighbour than to the vector itself by this factor.
ALPHA = 1.2
BUILD_PASSES = 2
MEDOIDS = 4
PAIR_BATCH_SIZE = 1024


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoid indices of a few well-separated clusters, for use as search entry points."""
    seeds = [int((vectors @ vectors.mean(axis=0)).argmax())]
    for _ in range(MEDOIDS - 1):
        seeds.append(int((vectors @ vectors[seeds].T).max(axis=1).argmin()))
    clusters = (vectors @ vectors[seeds].T).argmax(axis=1)
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )
    return np.unique((centroids @ vectors.T).argmax(axis=1))


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Run a beam search from the medoids until each query's top ``beam_width`` vectors have all been expanded.

    Returns a query-by-vector similarity matrix, with negative infinity for vectors that were not visited.
    """
    similarities = np.full((len(queries), len(vectors)), -np.inf, vectors.dtype)
    entry_points = find_medoids(vectors)
    active = np.arange(len(queries))
    beam = np.tile(entry_points, (len(queries), 1))
    scores = similarities[:, entry_points] = queries @ vectors[entry_points].T
    pending = scores.copy()
    while len(active):
        rows = np.arange(len(active))
        best = pending.argmax(axis=1)
        pending[rows, best] = -np.inf
        neighbours = graph[beam[rows, best]]
        flat_idx = active[:, None] * len(vectors) + neighbours
        new_scores, old_scores = np.einsum(
            "qd,qkd->qk", queries[active], vectors.take(neighbours, axis=0)
        ), similarities.take(flat_idx)
        similarities.put(flat_idx, new_scores)
        new_scores[old_scores > -np.inf] = -np.inf
        beam, scores, pending = (
            np.hstack(pair)
            for pair in (
                (beam, neighbours),
                (scores, new_scores),
                (pending, new_scores),
            )
        )
        top_idx = (
            np.argsort(-scores, axis=1)[:, :beam_width]
            + rows[:, None] * scores.shape[1]
        )
        has_pending = pending.take(top_idx).max(axis=1) > -np.inf
        active, (beam, scores, pending) = active[has_pending], (
            array.take(top_idx[has_pending]) for array in (beam, scores, pending)
        )
    return similarities


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, threshold: float
) -> np.ndarray:
    """Select each vector's nearest candidate, prune those it occludes, and repeat up to ``degree`` times.

    Near-duplicates (similarity at or above ``threshold``) are pruned without the ALPHA relaxation. Otherwise a
    large cluster of them would use up all of its members' edges and trap the search.
    """
    node_ids = np.arange(len(vectors))
    candidate_vectors = vectors.take(candidates, axis=0)
    graph = np.tile(node_ids[:, None], degree)
    distances = 1 - np.einsum("nd,nkd->nk", vectors, candidate_vectors)
    prune_radius = distances / np.where(distances <= 1 - threshold, 1, ALPHA**2)
    distances[candidates == node_ids[:, None]] = np.inf
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        graph[:, slot] = np.where(
            distances[node_ids, nearest] < np.inf,
            candidates[node_ids, nearest],
            node_ids,
        )
        distances_to_selected = (
            1
            - (candidate_vectors @ candidate_vectors[node_ids, nearest, :, None])[
                ..., 0
            ]
        )
        distances[
            (distances_to_selected < prune_radius)
            | (candidates == graph[:, slot, None])
        ] = np.inf
    return graph


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, threshold: float
) -> np.ndarray:
    """Refine a random graph: each pass searches for every vector and prunes its forward and reverse candidates."""
    rng = np.random.default_rng(len(vectors))
    graph = rng.integers(len(vectors), size=(len(vectors), degree))
    for _ in range(BUILD_PASSES):
        similarities = greedy_search(vectors, graph, vectors, beam_width)
        nearest = np.argsort(-np.maximum(similarities, similarities.T), axis=1)[
            :, : degree + beam_width
        ]
        random_candidates = rng.integers(len(vectors), size=(len(vectors), degree // 2))
        graph = robust_prune(
            vectors, np.hstack((nearest, random_candidates)), degree, threshold
        )
    return graph


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    self_idx: np.ndarray,
    beam_width: int,
    threshold: float,
) -> np.ndarray:
    """Return a query-by-vector mask of similarities at or above ``threshold``, verified in double precision.

    ``adjacency`` is a boolean matrix, and ``self_idx`` holds each query's index in ``vectors``, or -1. Starting from
    the greedy search results in or near the range, the search expands along all edges until it finds no more of them.
    """
    degree = max(int(adjacency.sum(axis=1).max()), 1)
    neighbours = np.argsort(~adjacency, axis=1, kind="stable")[:, :degree]
    graph = np.where(
        np.take_along_axis(adjacency, neighbours, axis=1),
        neighbours,
        np.arange(len(vectors))[:, None],
    )
    relaxed_threshold = 1 - 2 * (1 - threshold) - np.finfo(np.float16).eps
    visited = (
        greedy_search(
            vectors.astype(np.float32), graph, queries.astype(np.float32), beam_width
        )
        >= relaxed_threshold
    )
    visited[np.flatnonzero(self_idx >= 0), self_idx[self_idx >= 0]] = True
    undirected = (adjacency | adjacency.T).astype(np.float32)
    matches = np.zeros_like(visited)
    frontier = np.flatnonzero(visited)
    while len(frontier):
        batches = (
            np.divmod(batch, len(vectors))
            for batch in np.array_split(frontier, len(frontier) // PAIR_BATCH_SIZE + 1)
        )
        similarity = np.concatenate(
            [
                np.einsum("pd,pd->p", queries[q_idx], vectors[v_idx])
                for q_idx, v_idx in batches
            ]
        )
        matches.put(frontier, similarity >= threshold)
        query_idx, vector_idx = np.divmod(
            frontier[similarity >= relaxed_threshold], len(vectors)
        )
        active, rows = np.unique(query_idx, return_inverse=True)
        expanded = np.zeros((len(active), len(vectors)), np.float32)
        expanded[rows, vector_idx] = 1
        rows, unvisited = np.nonzero((expanded @ undirected > 0) & ~visited[active])
        frontier = active[rows] * len(vectors) + unvisited
        visited.put(frontier, True)
    return matches


def label_bipartite_components(
    adjacency: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the minimum column label in its component. Assumes no isolated nodes."""
    while True:
        row_labels = np.where(adjacency, labels, labels.max()).min(axis=1)
        column_labels = np.where(adjacency, row_labels[:, None], labels.max()).min(
            axis=0
        )
        if (column_labels == labels).all():
            return row_labels, column_labels
        labels = column_labels
