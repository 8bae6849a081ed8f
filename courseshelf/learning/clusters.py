"""K-means over distinct vectors, weighted by their duplicate counts.

The initial centroids are chosen by content hash, so, unlike MLlib's k-means, a given seed produces
the same clusters regardless of how the input is partitioned.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from courseshelf.learning.matrices import sum_over_vectors
from courseshelf.operators.features import NUM_BUCKETS, non_zero
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.hashing import SEED
from courseshelf.similarity.sparse import SparseRows

log = logging.getLogger(__name__)


def cluster_entries(
    vectors: DataFrame,
    k: int = 20,
    seed: int = SEED,
    tolerance: float = 0.02,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Group the entries with a non-zero vector into at most ``k`` clusters.

    Iteration stops when the fraction of entries closer to another cluster's mean is at most ``tolerance``.
    Returns each entry's ``cluster_id``, ``cluster_size`` and ``squared_distance`` from its cluster's mean.
    """
    points = DistinctVectors(vectors, block=None).vectors
    initial_points = (
        points.orderBy(xxhash64(lit(seed), "key"))
        .limit(k)
        .select("buckets", "weights")
        .toArrow()
    )
    centroids = SparseRows.of(
        initial_points["buckets"], initial_points["weights"]
    ).dense(num_buckets)
    means, sizes, _ = _update_centroids(points, centroids, centroids)
    while True:
        next_means, next_sizes, num_reassigned = _update_centroids(
            points, means, centroids
        )
        log.info(
            "%d of %d entries lie nearer to another mean", num_reassigned, sizes.sum()
        )
        if num_reassigned <= tolerance * sizes.sum():
            break
        centroids, means, sizes = means, next_means, next_sizes

    @arrow_udf("cluster_id int, cluster_size long, squared_distance double")
    def predict_cluster(buckets: pa.Array, weights: pa.Array) -> pa.Array:
        rows = SparseRows.of(buckets, weights)
        labels = _assign_clusters(rows, centroids)
        distances = _squared_distances(rows, means)[np.arange(rows.size), labels]
        fields = {
            "cluster_id": labels.astype(np.int32),
            "cluster_size": sizes[labels],
            "squared_distance": distances,
        }
        return pa.record_batch(fields).to_struct_array()

    return (
        non_zero(vectors)
        .withColumn("cluster", predict_cluster("buckets", "weights"))
        .select("id", "cluster.*")
    )


def _update_centroids(
    points: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Assign each point to its nearest centroid.

    Returns the cluster means and sizes, and the number of entries reassigned relative to ``previous_centroids``.
    """
    k, num_buckets = centroids.shape

    def compute_partial_sums(rows: SparseRows, copies: np.ndarray) -> np.ndarray:
        labels = _assign_clusters(rows, centroids)
        memberships = np.eye(k)[labels] * copies[:, None]
        reassigned = memberships[labels != _assign_clusters(rows, previous_centroids)]
        return np.column_stack(
            [
                rows.combine(memberships, num_buckets),
                memberships.sum(axis=0),
                reassigned.sum(axis=0),
            ]
        )

    totals = sum_over_vectors(
        points, (k, num_buckets + 2), compute_partial_sums, columns=["copies"]
    )
    sums, sizes, reassigned_counts = np.split(
        totals, [num_buckets, num_buckets + 1], axis=1
    )
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return means, sizes.ravel().astype(np.int64), int(reassigned_counts.sum())


def _squared_distances(rows: SparseRows, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(1 - 2 * rows.project(centroids) + (centroids**2).sum(axis=1), 0)


def _assign_clusters(rows: SparseRows, centroids: np.ndarray) -> np.ndarray:
    return _squared_distances(rows, centroids).round(9).argmin(axis=1)
