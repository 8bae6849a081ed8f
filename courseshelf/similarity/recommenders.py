"""Recommendations and similarity groups built on the vectors from ``operators.features``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from courseshelf.functions.entries import FALLBACK_CATEGORY
from courseshelf.functions.scores import quantize_score, score_to_distance
from courseshelf.operators.features import compute_group_centroids, vectorize
from courseshelf.operators.ordering import top_n_per_group
from courseshelf.operators.skew import salted_join, with_group_totals
from courseshelf.scratch import materialize, stage
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.forests import find_component_roots
from courseshelf.similarity.hashing import SEED, Hashing, RandomProjections
from courseshelf.similarity.matching import (
    MAX_DISTANCE,
    Matches,
    Rules,
    find_entry_pairs,
    match_between,
    match_within,
)
from courseshelf.similarity.ranking import top_neighbors
from courseshelf.similarity.selection import best_pairs, spanning_pairs
from courseshelf.similarity.tiles import nearest_pairs, scored_pairs
from courseshelf.sources.feeds import BOOKS, COURSES

SHOWN = ("title", "link")


def recommend(
    catalog: DataFrame,
    stop_words: Sequence[str],
    rules: Rules = Rules(),
    hashing: Hashing | None = None,
) -> Matches:
    """Find each entry's most similar entries in the same category, by TF-IDF of title and description."""
    return match_within(
        DistinctVectors(vectorize(catalog, stop_words, keep=["category", *SHOWN])),
        rules,
        hashing,
    )


def to_recommendation_rows(matches: Matches) -> DataFrame:
    """Flatten ranked matches to one row per entry and neighbor."""
    return matches.rows(shown=SHOWN).select(
        "id", "neighbor_id", *SHOWN, "score", "rank"
    )


def similar_pairs(
    vectors: DataFrame,
    block: str | None = "category",
    max_distance: float = MAX_DISTANCE,
    hashing: Hashing | None = None,
) -> DataFrame:
    """Return the ordered pairs within each ``block`` that are closer than ``max_distance``, with both categories."""
    pairs = find_entry_pairs(
        DistinctVectors(vectors, block), ["category"], max_distance, hashing
    )
    return pairs.withColumn("distance", score_to_distance(col("score")))


def lsh_join(
    vectors: DataFrame, max_distance: float = MAX_DISTANCE, seed: int = SEED
) -> DataFrame:
    """Return the ``similar_pairs`` that share a random-projection signature in at least one hash table."""
    return similar_pairs(
        vectors, "category", max_distance, RandomProjections.for_search(seed)
    )


def find_distinct_work_neighbors(
    vectors: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Find each entry's top neighbors, deduplicated by link and excluding null links and the entry's own link."""
    distinct = DistinctVectors(vectors, apart=["link"])
    selector = partial(best_pairs, min_score=rules.min_score)
    candidates = nearest_pairs(
        distinct.vectors, None, selector, rules.k, one_per="link"
    )
    return one_neighbor_per_link(candidates, distinct, rules.k)


def one_neighbor_per_link(
    found: DataFrame, distinct: DistinctVectors, k: int
) -> DataFrame:
    """Return each entry's top ``k`` links, keeping the highest-scoring neighbor per link (smallest id on ties)."""
    sort_keys = [quantize_score(col("score")).desc(), "neighbor_first_id"]
    best_per_link = top_n_per_group(
        found.repartition("key"), ["key", "neighbor_link"], sort_keys, 1
    )
    ranked = top_neighbors(best_per_link, k, by="key").select(
        "key", "copies", col("neighbor_first_id").alias("neighbor_id"), "score", "rank"
    )
    neighbor_details = distinct.members.select(col("id").alias("neighbor_id"), *SHOWN)
    enriched = salted_join(
        stage(ranked), neighbor_details, ["neighbor_id"], spread_by="key"
    )
    return distinct.expand(enriched, "id").select(
        "id", "link", "neighbor_id", "title", "score", "rank"
    )


def find_books_for_courses(vectors: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Find the most similar books for each course, regardless of category."""
    courses, books = (
        DistinctVectors(
            vectors.filter(col("source_name") == feed.source_name), block=None
        )
        for feed in (COURSES, BOOKS)
    )
    rows = match_between(courses, books, rules).rows(shown=[*SHOWN, "category"])
    return rows.select(
        "id", col("neighbor_id").alias("book_id"), *SHOWN, "category", "score", "rank"
    )


def find_nearest_profiles(vectors: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Find the ``n`` highest-scoring profiles for each ``key`` of ``vectors``, breaking ties by smallest key.

    There is no score threshold or limit on the number of profiles. The result includes ``neighbor_key`` and ``rank``.
    """
    left, right = (
        df.select("key", lit("").alias("block"), "buckets", "weights")
        for df in (vectors, profiles)
    )
    candidates = scored_pairs(
        left, right, partial(best_pairs, min_score=-2.0, mutual=False, k=n)
    )
    return top_n_per_group(
        candidates, ["key"], [quantize_score(col("score")).desc(), "neighbor_key"], n
    )


def match_categories(vectors: DataFrame, n: int = 3) -> DataFrame:
    """Match each book category to the ``n`` course categories with the most similar text centroids."""
    categorized = vectors.filter(
        col("category") != FALLBACK_CATEGORY
    ).withColumnRenamed("category", "key")
    centroids = materialize(compute_group_centroids(categorized, "source_name", "key"))
    books, courses = (
        centroids.filter(col("source_name") == feed.source_name)
        for feed in (BOOKS, COURSES)
    )
    return find_nearest_profiles(books, courses, n).select(
        col("key").alias("book_category"),
        "rank",
        col("neighbor_key").alias("course_category"),
        "score",
    )


def find_similarity_groups(
    vectors: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Group entries into connected components of same-category matches, each identified by its smallest id."""
    distinct = DistinctVectors(vectors)
    edges = scored_pairs(
        distinct.vectors,
        None,
        partial(spanning_pairs, min_score=Rules(None, max_distance).min_score),
    )
    roots = find_component_roots(
        edges.select("block", "first_id", "neighbor_first_id")
    ).toDF("first_id", "root")
    grouped = (
        distinct.vectors.select("key", "copies", "first_id")
        .join(roots, "first_id", "left")
        .withColumn("group_id", coalesce("root", "first_id"))
    )
    with_sizes = with_group_totals(
        grouped, "group_id", "key", group_size=(F.sum, col("copies"))
    )
    entries = (
        vectors.select("id")
        .join(distinct.expand(with_sizes, "id"), "id", "left")
        .fillna({"group_size": 1})
    )
    return entries.select(
        "id", coalesce("group_id", "id").alias("group_id"), "group_size"
    )
