"""Dimensionality reduction of TF-IDF vectors by truncated singular value decomposition (SVD)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from courseshelf.functions.scores import squared_l2_norm
from courseshelf.learning.matrices import sum_over_vectors, with_projection
from courseshelf.operators.features import NUM_BUCKETS
from courseshelf.similarity.sparse import SparseRows


def compute_svd_components(
    vectors: DataFrame, dimensions: int, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the top right singular vectors as orthonormal rows, computed exactly in a single pass."""

    def compute_gram_matrix(rows: SparseRows) -> np.ndarray:
        dense = rows.dense(num_buckets)
        return dense.T @ dense

    gram = sum_over_vectors(vectors, (num_buckets, num_buckets), compute_gram_matrix)
    components = np.linalg.eigh(gram).eigenvectors.T[::-1][:dimensions]
    # A component's sign is arbitrary. Make its largest-magnitude loading positive so the result is deterministic.
    largest_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
    )
    return components * np.sign(largest_loadings)


def reduce_dimensions(
    vectors: DataFrame, dimensions: int = 64, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return each entry's SVD ``embedding`` and the fraction of its squared norm ``retained``."""
    embedded = with_projection(
        vectors, "embedding", compute_svd_components(vectors, dimensions, num_buckets)
    )
    return embedded.select(
        "id",
        "embedding",
        least(squared_l2_norm(col("embedding")), lit(1.0)).alias("retained"),
    )
