"""Completeness, cardinality and category overlap reports for the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from courseshelf.functions.entries import DEFAULT_TOPICS_DESCRIPTION, UNKNOWN_TITLE
from courseshelf.functions.parameters import ALL
from courseshelf.sources.feeds import BOOKS, FEEDS

# 2^15 registers give a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def report_completeness(catalog: DataFrame) -> DataFrame:
    """Count the entries with a null, empty or placeholder value in each field, per source and category."""

    def is_missing(col_name: str, *placeholders: str) -> Column:
        return coalesce(col_name, lit("")).isin("", *placeholders)

    missing_checks = {
        "no_title": is_missing("title", UNKNOWN_TITLE),
        "no_description": is_missing("description", DEFAULT_TOPICS_DESCRIPTION),
        "no_text": is_missing("title", UNKNOWN_TITLE)
        & is_missing("description", DEFAULT_TOPICS_DESCRIPTION),
        "no_link": is_missing("link", *(feed.link_base for feed in FEEDS)),
        "no_language": is_missing("language"),
    }
    return catalog.groupBy("source_name", "category").agg(
        count("*").alias("entry_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in missing_checks.items()
        ),
        F.min("last_updated").alias("oldest_update"),
        F.max("last_updated").alias("newest_update"),
    )


def estimate_cardinality(catalog: DataFrame) -> DataFrame:
    """Estimate the number of distinct links and titles per category, per source and overall, in a single scan.

    HyperLogLog sketches are built once per category and source, then merged into the three scopes.
    """
    metrics = {"distinct_links": col("link"), "distinct_titles": col("title")}
    # Hash the values first: sketches ignore empty strings, which must be counted here.
    sketches = catalog.groupBy("category", "source_name").agg(
        count("*").alias("entry_count"),
        *(
            hll_sketch_agg(
                when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K
            ).alias(name)
            for name, value in metrics.items()
        ),
    )
    scopes = {
        "category": col("category"),
        "source": col("source_name"),
        "catalog": lit(ALL),
    }
    groups = array(
        *(
            struct(lit(scope).alias("scope"), value.alias("value"))
            for scope, value in scopes.items()
        )
    )
    # Ensure the overall row is present even for an empty catalog.
    overall = catalog.sparkSession.range(1, numPartitions=1).select(
        lit("catalog").alias("scope"),
        lit(ALL).alias("value"),
        lit(0).alias("entry_count"),
    )
    scoped = sketches.select(inline(groups), "entry_count", *metrics).unionByName(
        overall, allowMissingColumns=True
    )
    return scoped.groupBy("scope", "value").agg(
        F.sum("entry_count").alias("entry_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
    )


def book_category_overlap(catalog: DataFrame) -> DataFrame:
    """Return the shared book count and Jaccard overlap for each pair of categories with a book in common.

    Books with the same set of categories are pre-aggregated before the sets are exploded into pairs.
    """
    is_valid_book = (
        (col("source_name") == BOOKS.source_name)
        & col("category").isNotNull()
        & (col("link") != BOOKS.link_base)
    )
    books = (
        catalog.filter(is_valid_book)
        .groupBy("link")
        .agg(sort_array(collect_set("category")).alias("under"))
    )
    memberships = (
        books.groupBy("under")
        .count()
        .select("*", posexplode("under").alias("at", "category"))
    )
    later_categories = F.slice("under", col("at") + 2, size("under"))
    pairs = (
        memberships.select(
            col("category").alias("category_a"),
            explode(later_categories).alias("category_b"),
            "count",
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("shared_books"))
    )
    category_sizes = memberships.groupBy("category").agg(F.sum("count"))
    for side in "ab":
        pairs = pairs.join(
            category_sizes.toDF(f"category_{side}", f"books_{side}"), f"category_{side}"
        )
    jaccard = col("shared_books") / (
        col("books_a") + col("books_b") - col("shared_books")
    )
    return pairs.select(
        "category_a",
        "category_b",
        "books_a",
        "books_b",
        "shared_books",
        jaccard.alias("overlap"),
    )
