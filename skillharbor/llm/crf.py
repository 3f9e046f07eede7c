"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

Each token has one integer value per feature, so the input is a list of equal-length arrays, one per feature.
Every sequence is implicitly padded with an OUTSIDE token at both ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skillharbor.llm.arrays import find_true_runs

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
LEARNING_RATE = 0.3
REGULARIZATION_STRENGTH = 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with a (value, tag) emission weight matrix per feature and a tag-to-tag transition matrix."""

    weights: list[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        cardinalities: Sequence[int],
        tags: np.ndarray,
        epochs: int,
    ) -> LinearChainCRF:
        """Maximize the L2-regularized log-likelihood of ``tags`` (one sequence per row) using AdaGrad."""
        model = cls(
            [np.zeros((size, len(TAGS))) for size in cardinalities],
            np.zeros((len(TAGS), len(TAGS))),
        )
        parameters = [*model.weights, model.transitions]
        squared_grad_sums = [np.ones_like(param) for param in parameters]
        padded_tags = np.pad(tags, ((0, 0), (1, 1)))
        observed_transitions = np.zeros_like(model.transitions)
        np.add.at(observed_transitions, (padded_tags[:, :-1], padded_tags[:, 1:]), 1)
        observed_tags = np.eye(len(TAGS))[tags]
        for _ in range(epochs):
            expected_tags, expected_transitions = model.marginals(
                model.emissions(features)
            )
            errors = (observed_tags - expected_tags).reshape(-1, len(TAGS)).T.copy()
            gradients = [
                np.column_stack(
                    [np.bincount(values.ravel(), error, size) for error in errors]
                )
                for values, size in zip(features, cardinalities)
            ]
            for param, squared_grad_sum, gradient in zip(
                parameters,
                squared_grad_sums,
                [*gradients, observed_transitions - expected_transitions],
            ):
                gradient -= REGULARIZATION_STRENGTH * param
                squared_grad_sum += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return sum(
            weights.take(values, axis=0)
            for weights, values in zip(self.weights, features)
        )

    def marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
        exp_transitions = np.exp(self.transitions)
        padding = np.broadcast_to(
            np.eye(len(TAGS))[OUTSIDE], (1, len(emissions), len(TAGS))
        )
        factors = np.concatenate((padding, np.exp(emissions).swapaxes(0, 1), padding))
        forward = factors.copy()
        backward = np.ones_like(factors)
        for t in range(1, len(factors)):
            forward[t] = _normalize_rows(forward[t - 1] @ exp_transitions * factors[t])
            backward[-1 - t] = _normalize_rows(
                (backward[-t] * factors[-t]) @ exp_transitions.T
            )
        prefix_scores = forward[:-1].reshape(-1, len(TAGS))
        suffix_scores = (backward * factors)[1:].reshape(-1, len(TAGS))
        suffix_scores = (
            suffix_scores
            / np.einsum("ij,ij->i", prefix_scores @ exp_transitions, suffix_scores)[
                :, None
            ]
        )
        return _normalize_rows(forward * backward)[1:-1].swapaxes(
            0, 1
        ), exp_transitions * (prefix_scores.T @ suffix_scores)

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the highest-scoring tag path for one sequence."""
        best_scores = self.transitions[OUTSIDE] + emissions[0]
        backpointers = []
        for scores in emissions[1:]:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + scores
        tags = [(best_scores + self.transitions[:, OUTSIDE]).argmax()]
        for backpointer in reversed(backpointers):
            tags.append(backpointer[tags[-1]])
        return tags[::-1]

    def decode(
        self, features: Sequence[np.ndarray], sequence_ids: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode a batch of sequences, where ``sequence_ids`` maps each token to its sequence.

        If a token favours OUTSIDE by more than the maximum gain from two transitions, it is OUTSIDE on the best path.
        These tokens split the chain, so only the short runs between them need dynamic programming.
        """
        margin_tables = [
            (weights[:, BEGIN:].max(axis=1) - weights[:, OUTSIDE])
            for weights in self.weights
        ]
        max_margin = sum(
            table.take(values) for table, values in zip(margin_tables, features)
        )
        max_gain = (self.transitions - self.transitions[:, :1]).max() + (
            self.transitions - self.transitions[:1]
        ).max()
        tags = np.full(len(sequence_ids), OUTSIDE, np.int8)
        for start, end in zip(*find_true_runs(max_margin + max_gain > 0)):
            for run in np.split(
                np.arange(start, end),
                np.flatnonzero(np.diff(sequence_ids[start:end])) + 1,
            ):
                tags[run] = self.viterbi(
                    self.emissions([values[run] for values in features])
                )
        return tags


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones((len(TAGS), 1)))
