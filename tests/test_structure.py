"""Check PCA, clustering, the skill map, quantiles and nearest neighbours against dense reference implementations."""

from itertools import combinations

import numpy as np
import pytest

from skillharbor.models import clusters
from skillharbor.plans import exploration, inputs, modelling
from tests import dense
from tests.support import assert_same_rows, group_rows_by, read_table, collect_records


@pytest.fixture(scope="module", params=["data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def offers(spark, folder):
    return collect_records(inputs.load_trimmed_offers(spark, folder))


@pytest.fixture(scope="module")
def correlations(offers):
    skills = [name for name in dense.all_features(offers) if name != "seniority"]
    frequent_skills = [
        name
        for name, frequency in zip(
            skills, dense.build_design_matrix(offers, skills).mean(axis=0)
        )
        if frequency >= 0.05
    ]
    return dict(
        zip(
            frequent_skills,
            np.corrcoef(dense.build_design_matrix(offers, frequent_skills).T),
        )
    )


def compute_reference_clusters(
    vectors: dict[str, np.ndarray], column: str, threshold: float
) -> list[dict]:
    def ward_distance(pair) -> float:
        a, b = (
            np.mean([vectors[name] for name in members], axis=0) for members in pair
        )
        return np.sqrt(2 / sum(1 / len(members) for members in pair)) * np.linalg.norm(
            a - b
        )

    active_clusters = flat_clusters = [(name,) for name in sorted(vectors)]
    first_merge_distances = {}
    while len(active_clusters) > 1:
        a, b = pair = min(combinations(active_clusters, 2), key=ward_distance)
        first_merge_distances = {
            **dict.fromkeys(a + b, ward_distance(pair)),
            **first_merge_distances,
        }
        active_clusters = sorted({*active_clusters, tuple(sorted(a + b))} - {a, b})
        flat_clusters = (
            active_clusters if ward_distance(pair) <= threshold else flat_clusters
        )
    return [
        {
            column: name,
            "cluster_name": cluster[0],
            "cluster_size": len(cluster),
            "first_merge": first_merge_distances.get(name),
        }
        for cluster in flat_clusters
        for name in cluster
    ]


def test_category_clusters(spark, folder, tmp_path):
    profile = group_rows_by(
        collect_records(exploration.category_profile(spark, folder).orderBy("measure")),
        "category",
    )
    vectors = {
        category: np.array([row["z_population"] or 0 for row in rows])
        for category, rows in profile.items()
    }
    labels = collect_records(
        exploration.category_clusters(spark, folder, str(tmp_path))
    )
    assert_same_rows(labels, compute_reference_clusters(vectors, "category", 15))
    assert len(read_table(tmp_path, "category_merges")) == len(vectors) - 1


def test_skill_clusters(spark, folder, correlations):
    assert_same_rows(
        collect_records(exploration.skill_clusters(spark, folder)),
        compute_reference_clusters(correlations, "skill", 2),
    )


def test_merge_ties_are_broken_by_name():
    merges = clusters.WardTree.fit(
        clusters.LabelledMatrix(list("abcd"), np.array([[0.3], [0.2], [0.1], [0.0]]))
    ).merges
    assert [(merge.first + merge.second, merge.size) for merge in merges] == [
        ("ab", 2),
        ("cd", 2),
        ("ac", 4),
    ]


def test_skill_map_stress_does_not_exceed_classical_mds(spark, folder, correlations):
    rows = sorted(exploration.skill_map(spark, folder).collect())
    dissimilarities = 1 - np.array(list(correlations.values()))
    points = np.array([(row.x, row.y) for row in rows])

    def compute_stress(coords: np.ndarray) -> float:
        pairs = combinations(range(len(coords)), 2)
        return sum(
            (np.linalg.norm(coords[a] - coords[b]) - dissimilarities[a, b]) ** 2
            for a, b in pairs
        )

    squared = dissimilarities**2
    centred = (
        squared
        - squared.mean(axis=0)
        - squared.mean(axis=1, keepdims=True)
        + squared.mean()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(-centred / 2)
    assert [row.skill for row in rows] == list(correlations)
    assert rows[0].stress == pytest.approx(compute_stress(points))
    assert compute_stress(points) <= compute_stress(
        eigenvectors[:, -2:] * np.sqrt(eigenvalues[-2:])
    )
    assert np.allclose(points.mean(axis=0), 0)


@pytest.mark.parametrize(
    "dissimilarities", [[[0.0]], [[0.0, 1.5], [1.5, 0.0]], [[0.0] * 3] * 3]
)
def test_mds_layout_has_zero_stress_for_trivial_inputs(dissimilarities):
    assert clusters.compute_mds_layout(np.array(dissimilarities), seed=1)[
        1
    ] == pytest.approx(0)


def test_approx_quantiles_are_observed_salaries_within_rank_tolerance(
    spark, folder, offers
):
    exploded_offers = (
        {**offer, "key": (skill, offer["seniority"])}
        for offer in offers
        for skill in offer["skills"]
    )
    groups = group_rows_by(exploded_offers, "key")
    rows = exploration.approx_salary_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        sorted_salaries = np.sort(dense.salaries(groups[row.skill, row.seniority]))
        assert row.n_offers == len(sorted_salaries)
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(sorted_salaries == value) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_salaries)).min()
                <= 0.01 * len(sorted_salaries) + 1
            )


def test_neighbour_count_is_configurable(spark, odd_data):
    assert {
        len(row.neighbours)
        for row in modelling.approx_similar_offers(spark, odd_data, k=2).collect()
    } == {2}
