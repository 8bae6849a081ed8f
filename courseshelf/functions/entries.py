"""Column expressions for populating and formatting catalog entries."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    concat_ws,
    current_timestamp,
    initcap,
    lit,
    size,
    substring,
    transform,
    translate,
    when,
)

# Defaults for missing values in the catalog and its result cards.
UNKNOWN_TITLE = "Unknown Title"
DEFAULT_TOPICS_DESCRIPTION = "No description available"
DEFAULT_SNIPPET = "No description"
FALLBACK_CATEGORY = "General"
FALLBACK_LANGUAGE = "en"

MAX_SUMMARY_TOPICS = 5


def slug_label(slug: Column) -> Column:
    """``political_science`` becomes ``Political Science``."""
    return initcap(translate(slug, "_", " "))


def topic_summary(topics: Column, n: int = MAX_SUMMARY_TOPICS) -> Column:
    """Build a book description from its first ``n`` topics, skipping any nulls among them."""

    def format_topics(non_null_topics: Column) -> Column:
        return when(
            size(non_null_topics) > 0,
            concat(lit("Topics: "), array_join(non_null_topics, ", ")),
        ).otherwise(DEFAULT_TOPICS_DESCRIPTION)

    # Bind the topics to a lambda variable so they are evaluated once, even inside another lambda.
    return transform(array(array_compact(F.slice(topics, 1, n))), format_topics)[0]


def build_link(base: str, suffix: Column) -> Column:
    """Append the work's slug or key to ``base``. Return ``base`` alone if the suffix is null."""
    return concat_ws("", lit(base), suffix)


def get_ingest_timestamp(as_of: datetime | None = None) -> Column:
    """Return the ingestion timestamp for new rows: ``as_of`` if given, otherwise the query start time."""
    return current_timestamp() if as_of is None else lit(as_of)


def snippet(description: Column, n: int = 100) -> Column:
    """Truncate a description to ``n`` code points for a result card. Appends an ellipsis even to shorter text."""
    truncated = concat(substring(description, 1, n), lit("..."))
    return when(description != "", truncated).otherwise(DEFAULT_SNIPPET)
