"""Streaming jobs for user-facing data: recommendations for incoming records and the most viewed entries per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from courseshelf.functions.keys import canonical_id
from courseshelf.functions.times import utc_day
from courseshelf.operators.features import apply_idf, count_buckets, fit_vectors
from courseshelf.operators.ordering import rank_by_count
from courseshelf.operators.pages import (
    assign_ids,
    deduplicate_responses,
    explode_records,
    filter_valid_pages,
    validate_pages,
)
from courseshelf.operators.request_logs import requests_for_route
from courseshelf.schemas import DOUBLE, INT, LONG, STRING, record
from courseshelf.scratch import materialize
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.matching import Rules, match_stored
from courseshelf.similarity.recommenders import SHOWN
from courseshelf.similarity.tiles import StoredTiles
from courseshelf.sources.tables import Table
from courseshelf.streaming.runner import StreamConfig

RECORD_NEIGHBORS = record(
    fetch_id=LONG,
    pos=INT,
    neighbor_id=STRING,
    title=STRING,
    link=STRING,
    score=DOUBLE,
    rank=INT,
)
VIEWS_KEY = ["request_day", "id"]
DAILY_VIEWS = record(
    request_day=DateType(), id=STRING, category=STRING, title=STRING, views=LONG
)


class ArrivalRecommender:
    """Finds nearest neighbors for incoming records in a ``catalog`` vectorized and tiled once for all micro-batches."""

    def __init__(
        self, catalog: DataFrame, stop_words: Sequence[str], rules: Rules = Rules()
    ):
        vectors, self._weights = fit_vectors(
            catalog, stop_words, keep=["category", *SHOWN]
        )
        self._stop_words = stop_words
        self._rules = rules
        self._stored = DistinctVectors(vectors)
        self._tiles = StoredTiles(self._stored.vectors)

    def start(
        self, responses: DataFrame, recommendations: Table, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that appends each incoming record's nearest neighbors to ``recommendations``."""
        record_key = ["fetch_id", "pos"]

        def write_batch(pages: DataFrame, label: str) -> None:
            records = assign_ids(explode_records(filter_valid_pages(pages)))
            bucket_counts = materialize(
                count_buckets(records, self._stop_words, keep=["category", *record_key])
            )
            batch_vectors = DistinctVectors(apply_idf(bucket_counts, self._weights.idf))
            matches = match_stored(
                batch_vectors, self._stored, self._tiles, self._rules
            )
            recommendations.append(matches.rows(own=record_key, shown=SHOWN), label)

        return config.start(
            deduplicate_responses(validate_pages(responses).drop("records", "body")),
            write_batch,
        )

    def close(self) -> None:
        """Release the stored tiles. Call this after the query has terminated."""
        self._tiles.close()


def count_views(
    request_logs: DataFrame,
    catalog: DataFrame,
    views_table: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert the number of detail requests served per catalog entry and UTC day."""
    detail_requests = requests_for_route(request_logs, "detail").select(
        utc_day(col("received_at")).alias("request_day"),
        canonical_id(col("course_id")).alias("id"),
    )
    view_counts = (
        detail_requests.filter("id IS NOT NULL")
        .groupBy(*VIEWS_KEY)
        .agg(count("*").alias("views"))
    )

    # Aggregate before the join to avoid skew: a hot id contributes only one row per day.
    def write_batch(updated_counts: DataFrame, label: str) -> None:
        views_table.upsert(catalog.join(updated_counts, "id"), label)

    return config.start(view_counts, write_batch)


def get_daily_top_entries(daily_views: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most viewed entries per day and category, including ties."""
    ranked = rank_by_count(
        daily_views, ["request_day", "category"], "views", spread_by="id"
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))
