import numpy as np

from skillharbor.llm.embeddings import GraphSettings, audit_recall, embedding_components
from skillharbor.llm.graph import build_graph, greedy_search
from skillharbor.runtime import create_local_dataframe
from tests.llm.corpora import sort_rows, find_component_ids, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_components_handle_edge_cases(spark):
    def unit_vector(degrees):
        return [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))]

    rows = [
        (1, unit_vector(0), 1),
        (2, unit_vector(11), 1),
        (3, unit_vector(22), 1),
        (4, unit_vector(34), 1),
        (5, unit_vector(0), 2),
        (6, [1e30, 0.0], 1),
    ]
    rows += [
        (7, unit_vector(90), 1),
        (7, unit_vector(90), 1),
        (None, unit_vector(91), 1),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ] * 2
    rows += [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (40, unit_vector(0), None),
        (41, unit_vector(0), None),
    ]
    expected = [
        (1, 2, 1, True),
        (2, 3, 1, False),
        (3, 1, 1, False),
        (6, 2, 1, False),
        (None, 2, 7, False),
    ]
    expected += [(7, 2, 7, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 8, 40, 41, *range(20, 32))
    ]
    assert sort_rows(
        embedding_components(table(spark, rows, EMBEDDING_SCHEMA))
        .drop("recall")
        .collect()
    ) == sort_rows(expected)


def test_recall_with_pairs_and_cluster_larger_than_shard(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalise_vectors(rng.normal(size=(1200, 32)))
    vectors = (
        np.vstack(
            [base_vectors, base_vectors[:300], np.tile(base_vectors[-1], (700, 1))]
        )
        + rng.normal(size=(2200, 32)) * 0.02
    )
    vectors = vectors.astype(np.float32)
    adjacency = (
        normalise_vectors(vectors.astype(float))
        @ normalise_vectors(vectors.astype(float)).T
        >= 0.98
    ) & ~np.eye(len(vectors), dtype=bool)
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    settings = GraphSettings(shard_size=200, batch_queries=300)
    actual = (
        embedding_components(table(spark, rows, EMBEDDING_SCHEMA), settings=settings)
        .orderBy("vec_id")
        .toPandas()
    )
    components = np.array(
        find_component_ids(
            list(range(len(rows))), np.argwhere(np.triu(adjacency)).tolist()
        )
    )
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert (components[actual.component_id] == components).all()
    assert actual.n_links[:300].sum() >= 0.95 * adjacency[:300].sum() > 200
    assert actual.n_links.sum() >= 0.95 * adjacency.sum()
    assert abs(actual.recall[0] - actual.n_links.sum() / adjacency.sum()) < 0.02
    assert (actual.component_id == components).mean() > 0.99


def test_large_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    basis_vectors = np.eye(11).tolist()
    vectors = basis_vectors[:1] * 60 + basis_vectors[1:] * 2
    rows = [(0, node, 1, vector) for node, vector in enumerate(vectors)]
    points = create_local_dataframe(
        spark, rows, "cell long, node long, copies long, vector array<double>"
    )
    cluster_link_counts = create_local_dataframe(
        spark, [(node, 59) for node in range(60)], "node long, reached long"
    )
    assert audit_recall(points, cluster_link_counts, 0.98, len(rows)) == 60 / 80


def test_greedy_search_finds_near_duplicates_without_visiting_most_vectors():
    rng = np.random.default_rng(2)
    vectors = normalise_vectors(rng.normal(size=(2000, 12))).astype(np.float32)
    queries = normalise_vectors(
        vectors[:200] + rng.normal(size=(200, 12)) * 0.03
    ).astype(np.float32)
    similarities = greedy_search(
        vectors, build_graph(vectors, 12, 12, 0.98), queries, 12
    )
    assert (similarities.argmax(axis=1) == np.arange(200)).mean() > 0.95
    assert np.isfinite(similarities).mean() < 0.15


def test_empty_table(spark):
    assert embedding_components(table(spark, [], EMBEDDING_SCHEMA)).count() == 0
