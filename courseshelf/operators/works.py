"""Deduplication, upserts and version history for works.

A work is identified by its link and category. Every harvest that fetches it stores a new entry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from courseshelf.functions.keys import digest
from courseshelf.operators.ordering import max_row_per_group, with_range_partitions
from courseshelf.operators.skew import with_group_totals
from courseshelf.schemas import ENTRY_COLUMNS
from courseshelf.scratch import stage
from courseshelf.sources.feeds import FEEDS, Feed, is_work_link

# Duplicates of a work are ordered by these columns; nulls sort as the oldest.
RECENCY_COLUMNS = ["last_updated", "id"]
VERSION_CONTENT_COLUMNS = ["title", "description", "language", "level"]


def work_key(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return the deduplication key for a work. An entry whose link does not identify a work gets a unique key."""
    return digest(
        "link", "category", when(~is_work_link(col("link"), feeds), col("id"))
    )


def find_survivors(catalog: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Map each entry to its work's latest entry (``kept_id``) and entry count (``copies``)."""
    entries = catalog.select(*RECENCY_COLUMNS, work_key(feeds).alias("work"))
    entries = with_group_totals(
        entries,
        "work",
        "id",
        newest=(F.max, struct(*RECENCY_COLUMNS)),
        copies=(F.sum, lit(1)),
    )
    kept_id = col("newest.id")
    return entries.select(
        "id",
        kept_id.alias("kept_id"),
        (col("id") == kept_id).alias("is_kept"),
        "copies",
    )


def compute_upserts(catalog: DataFrame, harvested: DataFrame) -> DataFrame:
    """Return the rows to upsert to bring each harvested work's latest entry up to date.

    ``action`` is ``inserted`` for a new work, which keeps its harvested id. A newer record of an existing work
    takes the id of its latest entry, and is ``refreshed`` if only the timestamp changed or ``updated`` otherwise.
    """
    merge_key = digest("link", "category")
    content_hash = digest(*(name for name in ENTRY_COLUMNS if name != "last_updated"))
    harvest_order = ["last_updated", "run_id", "page_offset", "pos", "subject"]
    latest_harvested = max_row_per_group(
        harvested.withColumn("work", merge_key), ["work"], harvest_order
    )
    stored = catalog.select(
        merge_key.alias("work"),
        struct(*RECENCY_COLUMNS, content_hash.alias("content")).alias("target"),
    )
    targets = max_row_per_group(stored, ["work"], ["target"])
    action = (
        when(col("target").isNull(), "inserted")
        .when(content_hash == col("target.content"), "refreshed")
        .otherwise("updated")
    )
    is_newer = coalesce(col("last_updated") > col("target.last_updated"), lit(True))
    changes = latest_harvested.join(targets, "work", "left").filter(is_newer)
    return changes.select(
        coalesce("target.id", "id").alias("id"), *ENTRY_COLUMNS, action.alias("action")
    )


def build_version_history(
    catalog: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per content version of each work and its validity period."""
    entries = catalog.filter(
        col("last_updated").isNotNull() & is_work_link(col("link"), feeds)
    ).select(
        struct("link", "category").alias("work"),
        *RECENCY_COLUMNS,
        struct(*VERSION_CONTENT_COLUMNS).alias("content")
    )
    # Emit each segment twice: once for its own version, and once to set valid_to on the previous version.
    segments = _assign_version_segments(entries).withColumn(
        "is_own", explode(lit([True, False]))
    )
    is_own_version = col("is_own")
    versions = segments.groupBy(
        "work",
        (col("version") - (~is_own_version).cast("int")).cast("int").alias("version"),
    ).agg(
        any_value(when(is_own_version, col("content")), True).alias("content"),
        F.min(when(is_own_version, col("since"))).alias("valid_from"),
        F.min(when(~is_own_version, col("since"))).alias("valid_to"),
        F.sum(when(is_own_version, col("sightings"))).alias("sightings"),
    )
    return versions.filter("version > 0").select(
        "work.*", "version", "content.*", "valid_from", "valid_to", "sightings"
    )


def _assign_version_segments(entries: DataFrame) -> DataFrame:
    """Group consecutive entries with identical content into segments and assign each segment a ``version``.

    A work's timeline may span many range partitions. Segments are detected within each partition, then one
    summary row per work and partition is used to number versions across partition boundaries.
    """
    partition_keys = ["work", "range_no"]
    timeline_window = Window.partitionBy(*partition_keys).orderBy(*RECENCY_COLUMNS)
    segments = stage(
        with_range_partitions(entries, "work", *RECENCY_COLUMNS)
        .withColumn(
            "starts", ~col("content").eqNullSafe(lag("content").over(timeline_window))
        )
        .withColumn("stretch", F.sum(col("starts").cast("int")).over(timeline_window))
        .groupBy(*partition_keys, "stretch", "content")
        .agg(F.min("last_updated").alias("since"), count("*").alias("sightings"))
    )
    summaries = segments.groupBy(*partition_keys).agg(
        count("*").alias("stretches"),
        min_by(digest("content"), "stretch").alias("opening"),
        max_by(digest("content"), "stretch").alias("closing"),
    )
    range_window = Window.partitionBy("work").orderBy("range_no")
    continues_previous = (
        col("opening").eqNullSafe(lag("closing").over(range_window)).cast("int")
    )
    offsets = summaries.withColumn(
        "new_versions", col("stretches") - continues_previous
    ).select(
        *partition_keys,
        (F.sum("new_versions").over(range_window) - col("stretches")).alias("offset")
    )
    return segments.join(offsets, partition_keys).withColumn(
        "version", col("offset") + col("stretch")
    )
