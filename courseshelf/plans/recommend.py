"""Queries that compute and evaluate recommendations and similar pairs based on catalog text."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, posexplode, struct

from courseshelf.jobs.harvesting import Harvest
from courseshelf.jobs.recommending import (
    RecommendationIndex,
    backfill,
    rebuild,
    refresh,
)
from courseshelf.operators.skew import LookupTable
from courseshelf.operators.stored_lists import living_lists
from courseshelf.plans.features import build_catalog_vectors
from courseshelf.plans.harvest import BATCH_ID
from courseshelf.schemas import RECOMMENDATIONS, REJECTED_RESPONSES
from courseshelf.scratch import create_scratch_folder
from courseshelf.similarity import diagnostics, recommenders
from courseshelf.similarity.explanations import explain
from courseshelf.similarity.hashing import Hashing, WeightedSampling
from courseshelf.similarity.matching import Rules
from courseshelf.similarity.recommenders import SHOWN
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import copy_to_scratch_table, create_scratch_table

NEW_BATCH_FROM = datetime(2024, 12, 1, tzinfo=UTC)


def rebuild_recommendations(
    spark: SparkSession, data_dir: str, hashing: Hashing | None = None
) -> DataFrame:
    """Compute and store each entry's top five neighbors within its category. Return one row per neighbor."""
    inputs = Inputs(spark, data_dir)
    table = create_scratch_table(spark, "recommendations", RECOMMENDATIONS)
    return recommenders.to_recommendation_rows(
        rebuild(inputs.catalog(), table, inputs.stop_words(), hashing=hashing)
    )


def rebuild_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rebuild_recommendations`` with weighted MinHash, which may miss a few percent of neighbors."""
    return rebuild_recommendations(spark, data_dir, WeightedSampling())


def recommendation_lists(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Rebuild and overwrite a copy of the recommendations table. Return one ordered neighbor list per entry."""
    inputs = Inputs(spark, data_dir)
    table = copy_to_scratch_table(inputs.recommendations(), "recommendations")
    rebuild(inputs.catalog(), table, inputs.stop_words(), rules)
    return table.read()


def five_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``recommendation_lists`` capped at five neighbors, with ties broken by id, for a five-slot page."""
    return recommendation_lists(spark, data_dir, Rules(break_ties=True))


def harvest_then_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations after a full refresh. Ids are omitted because generated ids are arbitrary."""
    inputs = Inputs(spark, data_dir)
    matches = refresh(
        Harvest.recorded(inputs),
        copy_to_scratch_table(inputs.catalog(), "catalog"),
        create_scratch_table(spark, "quarantine", REJECTED_RESPONSES),
        create_scratch_table(spark, "recommendations", RECOMMENDATIONS),
        inputs.stop_words(),
        BATCH_ID,
    )
    entry_cols = ["link", "category", "last_updated", "is_new"]
    neighbor_cols = {f"neighbor_{name}": col(name) for name in [*SHOWN, "is_new"]}
    rows = matches.rows(
        entry_cols, [column.alias(name) for name, column in neighbor_cols.items()]
    )
    return rows.select(*entry_cols, *neighbor_cols, "score", "rank")


def backfill_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orphaned lists and backfill missing ones. ``action`` labels each list ``filled`` or ``kept``."""
    inputs = Inputs(spark, data_dir)
    table = copy_to_scratch_table(inputs.recommendations(), "recommendations")
    retained_ids = living_lists(inputs.recommendations(), inputs.catalog()).select(
        "id", lit("kept").alias("action")
    )
    backfill(inputs.catalog(), table, inputs.stop_words())
    lists = table.read().join(retained_ids, "id", "left").fillna({"action": "filled"})
    exploded = lists.select(
        "id", "action", posexplode("neighbors").alias("pos", "neighbor")
    )
    return exploded.select("id", "pos", "action", "neighbor.*")


def update_recommendations_incrementally(
    spark: SparkSession, data_dir: str, batch_from: datetime = NEW_BATCH_FROM
) -> DataFrame:
    """Index entries from before ``batch_from``, add the rest incrementally, and return the recommendations."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog().withColumn(
        "in_batch", coalesce(col("last_updated") >= batch_from, lit(False))
    )
    index = RecommendationIndex.at(
        spark, create_scratch_folder(spark, "index"), inputs.stop_words()
    )
    index.build(catalog.filter("NOT in_batch"))
    index.add(catalog.filter("in_batch"))
    batch_lookup = LookupTable(catalog.filter("in_batch").select("id", "in_batch"))
    lists = batch_lookup.join(index.lists.read(), ["id"], spread_by="id", how="left")
    rows = lists.select(struct("id", "in_batch").alias("owner"), inline("neighbors"))
    rows = batch_lookup.join(
        rows.withColumnRenamed("neighbor_id", "id"),
        ["id"],
        spread_by="owner",
        how="left",
    )
    is_added = coalesce("owner.in_batch", "in_batch", lit(False))
    return rows.select(
        "owner.id",
        col("id").alias("neighbor_id"),
        "score",
        "rank",
        is_added.alias("is_added"),
    )


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered pair of entries in the same category whose distance is below the threshold."""
    pairs = recommenders.similar_pairs(
        build_catalog_vectors(Inputs(spark, data_dir), "category")
    )
    return pairs.select("id", "neighbor_id", "category", "distance", "score")


def projection_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``similar_pairs`` using random projection LSH."""
    pairs = recommenders.lsh_join(
        build_catalog_vectors(Inputs(spark, data_dir), "category")
    )
    return pairs.select("id", "neighbor_id", "category", "distance", "score")


def catalog_wide_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs across the whole catalog, including cross-category pairs. A few may be missed."""
    vectors = build_catalog_vectors(Inputs(spark, data_dir), "category")
    pairs = recommenders.similar_pairs(vectors, block=None, hashing=WeightedSampling())
    same_category = coalesce(col("category") == col("neighbor_category"), lit(False))
    return pairs.select(
        "id", "neighbor_id", "score", same_category.alias("same_category")
    )


def recommend_distinct_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's top five distinct works, so duplicates from repeated harvests do not fill its list."""
    return recommenders.find_distinct_work_neighbors(
        build_catalog_vectors(Inputs(spark, data_dir), "category", *SHOWN)
    )


def books_for_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's five most similar books. Categories are ignored because the feeds' taxonomies differ."""
    return recommenders.find_books_for_courses(
        build_catalog_vectors(
            Inputs(spark, data_dir), "source_name", "category", *SHOWN
        )
    )


def match_subjects_to_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each book category to its three most similar course categories, for joining the feeds' taxonomies."""
    return recommenders.match_categories(
        build_catalog_vectors(Inputs(spark, data_dir), "source_name", "category")
    )


def similar_course_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicates, editions and series by finding the connected components of the similarity graph."""
    return recommenders.find_similarity_groups(
        build_catalog_vectors(Inputs(spark, data_dir), "category")
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommendation's top contributing term and how much of its score is due to hash collisions."""
    return explain(build_catalog_vectors(Inputs(spark, data_dir), "category", "terms"))


def distance_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match quality and coverage per category across six distance thresholds."""
    return diagnostics.limit_sweep(
        build_catalog_vectors(Inputs(spark, data_dir), "category")
    )


def approx_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-category recall of ``rebuild_recommendations_approx`` against the exact recommendations."""
    return diagnostics.recall_by_category(
        build_catalog_vectors(Inputs(spark, data_dir), "category"), WeightedSampling()
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each entry's stored list would change if the recommendations were rebuilt now."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.churn(
        recommenders.recommend(inputs.catalog(), inputs.stop_words()),
        inputs.recommendations(),
    )
