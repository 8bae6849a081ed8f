"""Streaming jobs over catalog entries that maintain deduplicated works, filter facets and IDF weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from courseshelf.operators.browsing import facet_values
from courseshelf.operators.features import (
    count_bucket_frequencies,
    count_buckets,
    build_idf_table,
)
from courseshelf.operators.works import RECENCY_COLUMNS, work_key
from courseshelf.schemas import CATALOG, LONG, STRING, TIMESTAMP, record
from courseshelf.sources.tables import Table
from courseshelf.streaming.runner import StreamConfig

CURRENT_WORKS = record(CATALOG, copies=LONG, first_seen=TIMESTAMP, work=BinaryType())
MENU_KEY = ["facet", "value"]
MENUS = record(
    facet=STRING,
    value=STRING,
    entry_count=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)


def maintain_works(
    entries: DataFrame, works_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest entry per ``work`` key. An older duplicate that arrives late is counted but never selected."""
    latest = entries.groupBy(work_key().alias("work")).agg(
        max_by(struct(*CATALOG.names), struct(*RECENCY_COLUMNS)).alias("newest"),
        count("*").alias("copies"),
        F.min("last_updated").alias("first_seen"),
    )
    return config.start(
        latest.select("newest.*", "copies", "first_seen", "work"), works_table.upsert
    )


def maintain_menus(
    entries: DataFrame, menus_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert the facet values of all four filter menus, with their counts and first and last seen timestamps."""
    return config.start(facet_values(entries), menus_table.upsert)


def maintain_weights(
    entries: DataFrame,
    stop_words: Sequence[str],
    weights_table: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Overwrite the IDF weights after every micro-batch. The state holds one counter per hash bucket."""

    def write_batch(frequencies: DataFrame, label: str) -> None:
        weights_table.replace(build_idf_table(frequencies), label)

    return config.start(
        count_bucket_frequencies(count_buckets(entries, stop_words)),
        write_batch,
        mode="complete",
    )
