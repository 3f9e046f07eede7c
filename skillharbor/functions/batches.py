"""Conversions between Arrow batches and NumPy arrays for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skillharbor.functions.vocabulary import Vocabulary

# Converts a batch with ``seniority`` and ``skills`` columns to a feature matrix with one row per record.
Featurizer = Callable[[pa.RecordBatch], np.ndarray]


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid. Skips bounds checking, which costs more than the lookup."""
    return values.take(indices, mode="wrap")


class IdLists:
    """A sparse binary matrix whose rows come from an Arrow list column of small integer ids."""

    def __init__(self, lists: pa.Array | pa.ChunkedArray, width: int):
        self.width = width
        self.ids = pc.list_flatten(lists).to_numpy().astype(np.intp)
        self.lengths = pc.list_value_length(lists).to_numpy().astype(np.intp)
        self.ends = np.cumsum(self.lengths)

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> IdLists:
        flat_indices = np.flatnonzero(matrix)
        width = matrix.shape[1]
        offsets = np.searchsorted(flat_indices, np.arange(len(matrix) + 1) * width)
        return cls(
            pa.ListArray.from_arrays(
                offsets, np.remainder(flat_indices, width, out=flat_indices)
            ),
            width,
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((len(self.lengths), self.width), bool)
        matrix[np.repeat(np.arange(len(matrix)), self.lengths), self.ids] = True
        return matrix

    def transposed(self) -> IdLists:
        """Return the transpose, which lists the rows containing each id."""
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)[
            self.ids.argsort(kind="stable")
        ]
        offsets = np.append(0, np.bincount(self.ids, minlength=self.width).cumsum())
        return IdLists(
            pa.ListArray.from_arrays(offsets, row_indices), len(self.lengths)
        )

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the given rows and, for each id, the position of its row in ``rows``."""
        lengths = self.lengths[rows]
        row_positions = np.repeat(np.arange(len(rows)), lengths)
        indices = gather(self.ends[rows] - np.cumsum(lengths), row_positions)
        indices += np.arange(len(indices))
        return gather(self.ids, indices), row_positions


def slices(
    batch: pa.RecordBatch, sizes: pa.Array, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``sizes``, excluding each slice's last row, sum to less than ``max_size``."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // max_size, prepend=-1))
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def build_feature_matrix(
    batch: pa.RecordBatch | pa.Table, vocabulary: Vocabulary
) -> np.ndarray:
    """Encode ``seniority`` and ``skills`` as a matrix whose columns are ``vocabulary.features``."""
    skills = batch["skills"]
    ids = (
        pc.index_in(pc.list_flatten(skills), pa.array(vocabulary.skills, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(skills).to_numpy()
    )
    matrix = np.zeros((len(batch), len(vocabulary) + 1))
    matrix[row_indices[ids >= 0], ids[ids >= 0] + 1] = 1
    matrix[:, 0] = batch["seniority"].to_numpy()
    return matrix


def vector_column(featurize: Featurizer) -> Column:
    """Apply ``featurize`` to ``seniority`` and ``skills`` and return the feature vectors as an array column."""

    @F.arrow_udf("array<double>")
    def featurize_udf(rows: pa.Array) -> pa.Array:
        matrix = featurize(pa.RecordBatch.from_struct_array(rows))
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    return featurize_udf(F.struct("seniority", "skills"))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``a`` and ``b``."""
    distances = -2 * a @ b.T
    distances += (a * a).sum(axis=1, keepdims=True)
    distances += (b * b).sum(axis=1)
    return np.maximum(distances, 0, out=distances)
