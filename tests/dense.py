"""Dense offer matrices and reference implementations for validating the sparse and distributed algorithms."""

from __future__ import annotations

import numpy as np


def build_design_matrix(rows: list[dict], features: list[str]) -> np.ndarray:
    values = [
        [
            row["seniority"] if name == "seniority" else name in row["skills"]
            for name in features
        ]
        for row in rows
    ]
    return np.array(values, float)


def salaries(rows: list[dict], column: str = "salary_mean") -> np.ndarray:
    return np.array([row[column] for row in rows])


def all_features(rows: list[dict]) -> list[str]:
    return sorted({"seniority", *(skill for row in rows for skill in row["skills"])})


def standardise(
    matrix: np.ndarray, train_matrix: np.ndarray | None = None
) -> np.ndarray:
    reference = matrix if train_matrix is None else train_matrix
    return (matrix - reference.mean(axis=0)) / np.where(
        reference.std(axis=0) > 0, reference.std(axis=0), np.inf
    )


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-8)[0]


def elastic_net(
    x: np.ndarray,
    y: np.ndarray,
    alpha: float,
    l1_ratio: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit an elastic net by cyclic coordinate descent, starting from ``initial_weights``."""
    x = x - x.mean(axis=0)
    weights = initial_weights.copy()
    residuals = y - y.mean() - x @ weights
    variances = (x * x).mean(axis=0)
    for _ in range(150):
        for j in np.flatnonzero(variances > 1e-12):
            rho = x[:, j] @ residuals / len(y) + variances[j] * weights[j]
            weight = (
                np.sign(rho)
                * max(abs(rho) - alpha * l1_ratio, 0)
                / (variances[j] + alpha * (1 - l1_ratio))
            )
            residuals -= x[:, j] * (weight - weights[j])
            weights[j] = weight
    return weights


def tree(
    x: np.ndarray,
    y: np.ndarray,
    train_mask: np.ndarray,
    depth: int,
    min_leaf: int,
    gains: np.ndarray,
) -> np.ndarray:
    """Fit a tree on ``train_mask`` by exhaustive search and predict all rows, accumulating split gains in ``gains``."""

    def squared_error(mask: np.ndarray) -> float:
        return y[mask & train_mask].var() * (mask & train_mask).sum()

    splits = [
        (feature, values > threshold)
        for feature, values in enumerate(x.T)
        for threshold in np.unique(values)
    ]
    valid_splits = [
        split
        for split in splits
        if min_leaf <= split[1][train_mask].sum() <= train_mask.sum() - min_leaf
    ]
    predicted = np.full(len(y), y[train_mask].mean())
    if depth and valid_splits:
        feature, right_mask = min(
            valid_splits,
            key=lambda split: squared_error(split[1]) + squared_error(~split[1]),
        )
        gains[feature] += (
            squared_error(train_mask)
            - squared_error(right_mask)
            - squared_error(~right_mask)
        )
        for mask in (right_mask, ~right_mask):
            predicted[mask] = tree(
                x[mask], y[mask], train_mask[mask], depth - 1, min_leaf, gains
            )
    return predicted


def rmse(rows: list[dict], predict) -> float:
    return float(
        np.sqrt(np.mean([(predict(row) - row["salary_mean"]) ** 2 for row in rows]))
    )
