"""Batches of sparse vectors stored as flat NumPy arrays, for computation within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseRows(NamedTuple):
    """``size`` vectors in COO format: the ``row``, ``bucket`` and ``weight`` of each nonzero, sorted by row."""

    size: int
    row: np.ndarray
    bucket: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, buckets: pa.Array, weights: pa.Array) -> "SparseRows":
        """Build sparse vectors from two Arrow list columns."""
        row = np.repeat(
            np.arange(len(buckets)), pc.list_value_length(buckets).to_numpy()
        )
        bucket = pc.list_flatten(buckets).to_numpy().astype(np.intp)
        return cls(len(buckets), row, bucket, pc.list_flatten(weights).to_numpy())

    def slice(self, start: int, stop: int) -> "SparseRows":
        """Return the vectors from ``start`` (inclusive) to ``stop`` (exclusive)."""
        span = slice(self.row.searchsorted(start), self.row.searchsorted(stop))
        return SparseRows(
            stop - start, self.row[span] - start, self.bucket[span], self.weight[span]
        )

    def only_buckets(self, bucket_mask: np.ndarray) -> "SparseRows":
        """Keep only the buckets selected by ``bucket_mask``, reindexed from 0."""
        mask = bucket_mask[self.bucket]
        return SparseRows(
            self.size,
            self.row[mask],
            (bucket_mask.cumsum() - 1)[self.bucket[mask]],
            self.weight[mask],
        )

    def dense(self, width: int) -> np.ndarray:
        """Convert to a dense matrix with one row per vector."""
        matrix = np.zeros((self.size, width))
        matrix[self.row, self.bucket] = self.weight
        return matrix

    def project(self, directions: np.ndarray) -> np.ndarray:
        """Project each vector onto the rows of ``directions``. Equal vectors give bitwise-identical results."""
        products = (self.weight * direction[self.bucket] for direction in directions)
        return np.stack(
            [np.bincount(self.row, product, self.size) for product in products], axis=1
        ).astype(float)

    def combine(self, coefficients: np.ndarray, width: int) -> np.ndarray:
        """Return one linear combination of the vectors per column of ``coefficients``."""
        products = (
            self.weight * column[self.row]
            for column in np.ascontiguousarray(coefficients.T)
        )
        return np.stack(
            [np.bincount(self.bucket, product, width) for product in products]
        ).astype(float)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
