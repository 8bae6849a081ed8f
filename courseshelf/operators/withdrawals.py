"""Distinguish works withdrawn from a feed from works that a harvest missed.

A listing is the set of pages that one run requests from the course feed or for one book subject. Only a complete
listing can confirm that a work was withdrawn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, explode, when

from courseshelf.functions.entries import slug_label
from courseshelf.functions.keys import digest
from courseshelf.operators.pages import (
    OK,
    join_latest_responses,
    filter_valid_pages,
    validate_pages,
)
from courseshelf.operators.skew import lookup_join, salted_join
from courseshelf.scratch import stage
from courseshelf.sources.feeds import (
    BOOKS,
    BOOKS_PER_SUBJECT,
    FEEDS,
    PAGE_SIZE,
    Feed,
    is_work_link,
)

LISTED = "listed"
RETIRED = "retired"
UNCHECKED = "unchecked"


def _listing_scope(category: Column) -> Column:
    """Return the key for the scope that a listing covers: a whole feed, or a single category for books."""
    return digest(
        "source_name", when(col("source_name") == BOOKS.source_name, category)
    ).alias("scope")


def _find_complete_listings(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each ``scope`` with a complete listing, and the start time of the latest such run as ``checked_at``."""
    is_last_page = (col("source_name") == BOOKS.source_name) & (
        col("page_offset") == BOOKS_PER_SUBJECT - PAGE_SIZE
    )
    # If the last page is full, the subject may have more books than a run requests.
    may_be_truncated = is_last_page & (col("record_count") >= PAGE_SIZE)
    is_complete = bool_and(col("verdict").eqNullSafe(OK) & ~may_be_truncated)
    listings = pages.groupBy("run_id", "source_name", "subject").agg(
        is_complete.alias("is_complete")
    )
    complete_listings = listings.filter("is_complete").join(
        runs.select("run_id", "started_at"), "run_id"
    )
    return complete_listings.groupBy(_listing_scope(slug_label(col("subject")))).agg(
        F.max("started_at").alias("checked_at")
    )


def classify_entries(
    catalog: DataFrame,
    runs: DataFrame,
    tasks: DataFrame,
    responses: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Return each entry's ``id``, ``action`` and ``last_seen_at``, the last time its link was fetched.

    An entry is ``listed`` if its link appears on any valid page. Otherwise it is ``retired`` if a run that started
    after its last update has a complete listing of its scope. All other entries are ``unchecked``, as are those whose
    link does not identify a work.
    """
    page_columns = [
        "run_id",
        "source_name",
        "subject",
        "page_offset",
        "fetched_at",
        "verdict",
        "record_count",
    ]
    validated_pages = validate_pages(responses, feeds).withColumn(
        "links", col("entries.link")
    )
    pages = stage(
        join_latest_responses(tasks, validated_pages).select(*page_columns, "links")
    )
    fetched_links = filter_valid_pages(pages).select(
        "fetched_at", explode("links").alias("link")
    )
    has_work_link = is_work_link(col("link"), feeds)
    last_seen = (
        fetched_links.filter(has_work_link)
        .groupBy("link")
        .agg(F.max("fetched_at").alias("last_seen_at"))
    )

    entries = catalog.select(
        "id", "link", "last_updated", _listing_scope(col("category"))
    )
    entries = lookup_join(
        entries,
        _find_complete_listings(runs, pages),
        ["scope"],
        spread_by="id",
        how="left",
    )
    predates_listing = coalesce(
        col("last_updated") < col("checked_at"), col("checked_at").isNotNull()
    )
    entries = entries.select(
        "id", "link", (has_work_link & predates_listing).alias("is_covered")
    )
    action = (
        when(col("last_seen_at").isNotNull(), LISTED)
        .when(col("is_covered"), RETIRED)
        .otherwise(UNCHECKED)
    )
    joined = salted_join(entries, last_seen, ["link"], spread_by="id", how="left")
    return joined.select("id", action.alias("action"), "last_seen_at")
