"""Queries over the stored recommendation lists and the recommendation graph built from them."""

from pyspark.sql import DataFrame, SparkSession

from courseshelf.jobs.recommending import DROPPED_ELEMENTS, repair
from courseshelf.operators.browsing import category_first_pages
from courseshelf.operators.graph import (
    pagerank,
    build_recommendation_graph,
    shortest_hops,
)
from courseshelf.operators.stored_lists import coverage, link_popularity
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import copy_to_scratch_table, create_scratch_table


def repair_stored_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dangling, duplicate and self-referencing links from the stored lists and refresh titles and ranks."""
    inputs = Inputs(spark, data_dir)
    table = copy_to_scratch_table(inputs.recommendations(), "recommendations")
    repaired = repair(
        inputs.catalog(),
        table,
        create_scratch_table(spark, "dropped", DROPPED_ELEMENTS),
    )
    return repaired.select("id", "link", "title", "score", "rank")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per category, the entries that have recommendations and the entries that are recommended."""
    inputs = Inputs(spark, data_dir)
    return coverage(inputs.catalog(), inputs.recommendations())


def most_recommended_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank works by the number of lists that contain them, to identify hubs that dominate recommendations."""
    inputs = Inputs(spark, data_dir)
    return link_popularity(inputs.recommendations(), inputs.catalog())


def recommendation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each work in the recommendation graph."""
    inputs = Inputs(spark, data_dir)
    return pagerank(
        build_recommendation_graph(inputs.catalog(), inputs.recommendations())
    )


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of hops to each work from any category's first page, or null if unreachable."""
    inputs = Inputs(spark, data_dir)
    graph = build_recommendation_graph(inputs.catalog(), inputs.recommendations())
    return shortest_hops(graph, category_first_pages(inputs.catalog()))
