"""Rank scored neighbors and collect them into one list per owner."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    rank,
    sort_array,
    struct,
)

from courseshelf.functions.scores import quantize_score

TOP_K = 5


def score_desc_window(*by: str) -> WindowSpec:
    """Return a window partitioned by ``by`` and ordered by quantized ``score``, descending."""
    return Window.partitionBy(*by).orderBy(quantize_score(col("score")).desc())


def rank_neighbors(matches: DataFrame, by: str = "id") -> DataFrame:
    """Add a ``rank`` column: one plus the number of the owner's matches with a higher score."""
    return matches.withColumn("rank", rank().over(score_desc_window(by)))


def top_neighbors(matches: DataFrame, k: int = TOP_K, by: str = "id") -> DataFrame:
    """Return the matches with rank at most ``k``. Ties are kept, so an owner can have more than ``k`` rows."""
    return rank_neighbors(matches, by).filter(col("rank") <= k)


def nest_neighbors(ranked_df: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Return one row per owner with a ``neighbors`` array sorted by rank, then by neighbor id."""
    neighbor = struct("rank", "neighbor_id", "title", "link", "score")
    return ranked_df.groupBy(*by).agg(
        sort_array(collect_list(neighbor)).alias("neighbors")
    )


def select_neighbor_fields(neighbors: Column, field_names: Sequence[str]) -> Column:
    """Project each struct in the ``neighbors`` array to the given fields."""
    return arrays_zip(*(neighbors[name].alias(name) for name in field_names))
