"""Predict categories for uncategorized courses."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, crc32, lit, when

from courseshelf.functions.entries import FALLBACK_CATEGORY
from courseshelf.operators.features import compute_group_centroids
from courseshelf.scratch import materialize, persist_with_metrics
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.recommenders import find_nearest_profiles

log = logging.getLogger(__name__)

TRAINING = "training"
HELD_OUT = "held_out"
UNLABELED = "unlabeled"
NUM_FOLDS = 5


def role() -> Column:
    """Assign each entry to the training, held-out or unlabeled split.

    The held-out fold is chosen by a hash of the link, so duplicates never leak across the split.
    """
    return (
        when(coalesce("category", lit("")).isin("", FALLBACK_CATEGORY), UNLABELED)
        .when(
            crc32(coalesce("link", lit("")).cast("binary")) % NUM_FOLDS == 0, HELD_OUT
        )
        .otherwise(TRAINING)
    )


def predict_categories(vectors: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the ``predicted_category`` of each unlabeled and held-out entry, and the held-out accuracy.

    Uses a nearest-centroid (Rocchio) classifier, trained in a single aggregation. An entry with a zero
    vector is equidistant from all centroids and gets the first category in sort order.
    """
    entries = vectors.withColumn("role", role())
    training = entries.filter(col("role") == TRAINING)
    to_predict = entries.filter(col("role") != TRAINING)
    centroids = materialize(
        compute_group_centroids(
            training.withColumn("key", col("category").cast("binary")), "key"
        )
    )
    distinct = DistinctVectors(to_predict, block=None)
    nearest = find_nearest_profiles(distinct.vectors, centroids, 1).join(
        distinct.vectors.select("key", "copies"), "key"
    )
    predicted_category = coalesce(
        col("neighbor_key").cast("string"), training.agg(F.min("category")).scalar()
    )
    predictions = to_predict.join(distinct.expand(nearest, "id"), "id", "left").select(
        "id", "role", "category", predicted_category.alias("predicted_category")
    )
    is_correct = when(
        col("role") == HELD_OUT, col("predicted_category").eqNullSafe(col("category"))
    )
    predictions, metrics = persist_with_metrics(
        predictions, held_out=count(is_correct), accuracy=avg(is_correct.cast("int"))
    )
    log.info(
        "Accuracy on %d held-out entries: %s", metrics["held_out"], metrics["accuracy"]
    )
    return predictions, metrics["accuracy"]
