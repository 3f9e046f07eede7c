"""Ward clustering and 2D multidimensional scaling (MDS) of categories or skills.

Spark aggregates the offers into a matrix with one row per category or frequent skill. Its size depends
on the dimension tables and is checked against a limit, so the final, sequential step runs on the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skillharbor.runtime import collect_bounded, create_local_dataframe

MAX_GRID_CELLS = 1_000_000
# Clustering and MDS both need a full pairwise distance matrix.
MAX_NAMES = 2_000
DISTANCE_TIE_TOLERANCE = 1e-12
NUM_RANDOM_STARTS = 4
MDS_ITERATIONS = 300


class LabelledMatrix(NamedTuple):
    """A matrix with named rows. Rows and columns are both sorted in code point order."""

    names: list[str]
    vectors: np.ndarray

    @classmethod
    def of(
        cls, cells: DataFrame, name_col: str, feature_col: str, value_col: str
    ) -> LabelledMatrix:
        """Collect a matrix from a long-format DataFrame that contains every cell. Null values become 0."""
        rows = sorted(
            collect_bounded(
                cells.select(name_col, feature_col, value_col),
                "grid cells",
                MAX_GRID_CELLS,
            )
        )
        names = list(dict.fromkeys(row[name_col] for row in rows))
        if len(names) > MAX_NAMES:
            raise ValueError(f"Expected at most {MAX_NAMES} values of {name_col}")
        return cls(
            names,
            np.reshape(
                [row[value_col] or 0.0 for row in rows], (len(names), -1 if rows else 0)
            ),
        )


class Merge(NamedTuple):
    """A merge of cluster ``second`` into ``first``. A cluster is named after its first member."""

    first: str
    second: str
    distance: float
    size: int


class WardTree(NamedTuple):
    """A Ward linkage: the sequence of merges from one cluster per name to a single cluster."""

    names: list[str]
    merges: list[Merge]

    @classmethod
    def fit(cls, matrix: LabelledMatrix) -> WardTree:
        """Merge the closest two clusters until one is left; ties go to the first pair of names."""
        centroids = matrix.vectors.copy()
        sizes = np.ones(len(matrix.names))
        distances = np.empty((len(sizes), len(sizes)))

        def update_distances(cluster: int) -> None:
            weights = np.sqrt(2 * sizes * sizes[cluster] / (sizes + sizes[cluster]))
            new_distances = np.where(
                sizes > 0,
                weights * np.linalg.norm(centroids - centroids[cluster], axis=1),
                np.inf,
            )
            new_distances[cluster] = np.inf
            distances[cluster] = distances[:, cluster] = new_distances

        for cluster in range(len(sizes)):
            update_distances(cluster)
        merges = []
        for _ in matrix.names[1:]:
            a, b = np.argwhere(distances <= distances.min() + DISTANCE_TIE_TOLERANCE)[0]
            merges.append(
                Merge(
                    matrix.names[a],
                    matrix.names[b],
                    float(distances[a, b]),
                    int(sizes[a] + sizes[b]),
                )
            )
            centroids[a] = np.average(centroids[[a, b]], axis=0, weights=sizes[[a, b]])
            sizes[a], sizes[b] = merges[-1].size, 0
            distances[b] = distances[:, b] = np.inf
            update_distances(a)
        return cls(matrix.names, merges)

    def merge_table(self, spark: SparkSession) -> DataFrame:
        """Return all merges as a DataFrame, suitable for plotting a dendrogram."""
        steps = [(step, *merge) for step, merge in enumerate(self.merges, 1)]
        return create_local_dataframe(
            spark,
            steps,
            "step int, first string, second string, distance double, size int",
        )

    def cut(self, spark: SparkSession, threshold: float, name_col: str) -> DataFrame:
        """Cut the tree at ``threshold`` and return each name's cluster, cluster size and first merge distance."""
        clusters = {name: [name] for name in self.names}
        first_merge = {}
        for merge in self.merges:
            for name in (merge.first, merge.second):
                first_merge.setdefault(name, merge.distance)
            if merge.distance <= threshold:
                clusters[merge.first] += clusters.pop(merge.second)
        rows = [
            (name, cluster, len(members), first_merge.get(name))
            for cluster, members in clusters.items()
            for name in members
        ]
        return create_local_dataframe(
            spark,
            rows,
            f"{name_col} string, cluster_name string, cluster_size int, first_merge double",
        )


def _pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - points, axis=2)


def compute_mds_layout(
    dissimilarities: np.ndarray, seed: int
) -> tuple[np.ndarray, float]:
    """Return centred 2D points whose distances approximate the dissimilarities, and their stress.

    Majorization (SMACOF; de Leeuw, 1977) never increases the stress. Classical MDS is one of the
    initializations, so the result is at least as good as the classical solution.
    """
    n_points = len(dissimilarities)
    if n_points < 2:
        return np.zeros((n_points, 2)), 0.0

    def compute_stress(points: np.ndarray) -> float:
        return float(((_pairwise_distances(points) - dissimilarities) ** 2).sum() / 2)

    def run_smacof(points: np.ndarray) -> np.ndarray:
        for _ in range(MDS_ITERATIONS):
            distances = _pairwise_distances(points)
            ratios = np.divide(
                dissimilarities,
                distances,
                out=np.zeros_like(distances),
                where=distances > 0,
            )
            points = (ratios[:, :, None] * (points[:, None] - points)).mean(axis=1)
        return points

    centring = np.eye(n_points) - 1 / n_points
    eigenvalues, eigenvectors = np.linalg.eigh(
        -centring @ dissimilarities**2 @ centring / 2
    )
    classical_layout = eigenvectors[:, -2:] * np.sqrt(eigenvalues[-2:].clip(min=0))
    initial_layouts = [
        classical_layout,
        *np.random.default_rng(seed).normal(size=(NUM_RANDOM_STARTS, n_points, 2)),
    ]
    best_layout = min(map(run_smacof, initial_layouts), key=compute_stress)
    return best_layout, compute_stress(best_layout)


def build_correlation_map(
    spark: SparkSession, correlations: LabelledMatrix, seed: int
) -> DataFrame:
    """Embed the skills of a correlation matrix in 2D so that their distances approximate 1 - r."""
    points, stress = compute_mds_layout(
        (1 - correlations.vectors) * (1 - np.eye(len(correlations.names))), seed
    )
    rows = [
        (skill, x, y, stress)
        for skill, (x, y) in zip(correlations.names, points.tolist(), strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "skill string, x double, y double, stress double"
    )
