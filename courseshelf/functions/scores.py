"""Similarity scores. For unit vectors, score = dot product = 1 - distance^2 / 2."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, ln, rint, sqrt, when

# Compare scores at nine decimal places so that floating-point error does not break ties.
SCORE_SCALE = 1e9


def quantize_score(score: Column) -> Column:
    """Scale and round a score for ranking and tie detection."""
    return rint(score * SCORE_SCALE)


def raw_score_threshold(min_score: float) -> float:
    """Return the raw threshold above which a score exceeds ``min_score`` at nine decimal places."""
    return (round(min_score * SCORE_SCALE) + 0.5) / SCORE_SCALE


def distance_to_score(distance: Column | float) -> Column | float:
    """Convert the Euclidean distance between two unit vectors to cosine similarity."""
    return 1 - distance * distance / 2


def score_to_distance(score: Column) -> Column:
    """Convert cosine similarity to Euclidean distance between unit vectors; exactly 0 if the score rounds to 1."""
    return when(quantize_score(score) >= SCORE_SCALE, 0.0).otherwise(
        sqrt(2 - 2 * score)
    )


def squared_l2_norm(vector: Column) -> Column:
    """Return the sum of squares of an array's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def finite_or_null(score: Column) -> Column:
    """Return ``score``, or null if it is NaN or infinite."""
    return when(F.abs(score) < float("inf"), score)


def match_percent(score: Column) -> Column:
    """Convert a score to an integer percentage, rounding half away from zero."""
    return F.round(finite_or_null(score) * 100).try_cast("long")


def inverse_document_frequency(entry_count: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a term or hash bucket that occurs in ``doc_freq`` of ``entry_count`` entries."""
    return ln((entry_count + 1) / (doc_freq + 1))
