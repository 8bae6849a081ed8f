"""Topic modeling across courses and books by non-negative matrix factorization (NMF) of their word vectors.

Each pass infers every text's topic mixture locally within its partition and aggregates only the sufficient
statistics needed to refit the topics. Unlike LDA, NMF works on TF-IDF weights, which suppress boilerplate.
"""

import logging
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, get, lit, posexplode_outer, size, when

from courseshelf.learning.matrices import sum_over_vectors
from courseshelf.learning.words import WORD_BUCKETS, WordVectors
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.hashing import SEED
from courseshelf.similarity.sparse import SparseRows, to_list_array

log = logging.getLogger(__name__)

# A text's or word's coefficients have converged once their relative change in a sweep falls below this.
COORDINATE_DESCENT_TOLERANCE = 0.01
# Coefficients below this are floating-point noise, which normalization must not amplify.
EPSILON = 1e-12


def extract_topics(
    catalog: DataFrame,
    stop_words: Sequence[str],
    topics: int = 20,
    num_top_terms: int = 8,
    tolerance: float = 0.01,
    num_buckets: int = WORD_BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per entry and topic with a non-zero ``share``, along with the topic's top terms.

    An entry's shares sum to 1 and are uniform if no topic contains any of its words. An entry without words gets one
    row with a null topic. Texts are deduplicated for training, so a heavily duplicated work cannot dominate a topic.
    """
    word_vectors = WordVectors(catalog, stop_words, ["source_name"], num_buckets)
    model = fit_topics(
        DistinctVectors(word_vectors.vectors, block=None).vectors,
        topics,
        num_buckets,
        tolerance,
        seed,
    )
    broadcast_model = catalog.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def infer_mixture(buckets: pa.Array, weights: pa.Array) -> pa.Array:
        shares = _normalize_rows(
            _infer_topic_mixtures(
                SparseRows.of(buckets, weights), broadcast_model.value
            )
        )
        return to_list_array(
            np.where(shares.any(axis=1, keepdims=True), shares, 1 / topics)
        )

    top_buckets = [
        [
            int(bucket)
            for bucket in np.argsort(-topic, kind="stable")[:num_top_terms]
            if topic[bucket]
        ]
        for topic in model
    ]
    term_by_bucket = word_vectors.names_of(chain(*top_buckets))
    top_terms = lit(
        [[term_by_bucket[bucket] for bucket in buckets] for buckets in top_buckets]
    ).cast("array<array<string>>")
    mixtures = when(size("buckets") > 0, infer_mixture("buckets", "weights"))
    exploded_topics = posexplode_outer(mixtures).alias("topic", "share")
    shares = word_vectors.vectors.select("id", "source_name", exploded_topics).filter(
        "share IS DISTINCT FROM 0"
    )
    return shares.select(
        "id",
        "source_name",
        "topic",
        get(top_terms, "topic").alias("leading_terms"),
        "share",
    )


def fit_topics(
    vectors: DataFrame, topics: int, num_buckets: int, tolerance: float, seed: int
) -> np.ndarray:
    """Fit the topic-term matrix, with one row per topic holding its distribution over the hash buckets.

    Iteration stops when the relative gain in squared norm explained by the topics is at most ``tolerance``.
    """
    model = _normalize_rows(
        np.random.default_rng(seed).gamma(0.2, size=(topics, num_buckets))
    )
    explained = 0.0
    while True:
        products, gram = np.hsplit(
            sum_over_vectors(
                vectors,
                (topics, num_buckets + topics),
                _compute_sufficient_stats,
                model,
            ),
            [num_buckets],
        )
        fitted = _solve_nnls(products, gram)
        model = _normalize_rows(fitted)
        previous_explained = explained
        explained = np.vdot(fitted, 2 * products - gram @ fitted)
        log.info("The topics explain a squared length of %.1f", explained)
        if explained - previous_explained <= tolerance * explained:
            return model


def _compute_sufficient_stats(cells: SparseRows, model: np.ndarray) -> np.ndarray:
    mixtures = _infer_topic_mixtures(cells, model)
    return np.hstack([cells.combine(mixtures, model.shape[1]), mixtures.T @ mixtures])


def _infer_topic_mixtures(cells: SparseRows, model: np.ndarray) -> np.ndarray:
    return _solve_nnls(cells.project(model).T, model @ model.T).T


def _solve_nnls(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent on the normal equations.

    Convergence is checked per column, so a column's coefficients do not depend on the rest of the batch.
    """
    coefficients = np.zeros(products.shape)
    active_columns = np.flatnonzero(products.any(axis=0))
    while len(active_columns):
        updated = np.ascontiguousarray(coefficients[:, active_columns])
        targets = products[:, active_columns]
        for factor, gram_row in enumerate(gram):
            step = (targets[factor] - gram_row @ updated) / max(
                gram_row[factor], EPSILON
            )
            updated[factor] = np.maximum(updated[factor] + step, 0)
        change = np.abs(updated - coefficients[:, active_columns]).sum(axis=0)
        coefficients[:, active_columns] = updated
        active_columns = active_columns[
            change > COORDINATE_DESCENT_TOLERANCE * updated.sum(axis=0) + EPSILON
        ]
    return coefficients * (coefficients > EPSILON)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), EPSILON)
