"""Queries that serve search, filter and lookup requests and precompute menus and pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courseshelf.functions.keys import canonical_id
from courseshelf.jobs.cataloging import REDIRECTS_SCHEMA, compact, publish
from courseshelf.jobs.harvesting import Harvest
from courseshelf.jobs.recommending import refresh
from courseshelf.jobs.serving import Shelf
from courseshelf.operators import browsing, request_logs
from courseshelf.operators.features import with_terms
from courseshelf.operators.ranked_search import rank_entries
from courseshelf.operators.spelling import suggest_corrections
from courseshelf.operators.title_search import find_invalid_searches, match_titles
from courseshelf.plans.harvest import BATCH_ID
from courseshelf.schemas import CATALOG, REJECTED_RESPONSES
from courseshelf.scratch import create_scratch_folder
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import copy_to_scratch_table, create_scratch_table

ENGLISH_COURSES = {
    "category": "All",
    "level": "Unknown",
    "language": "en",
    "source_name": "Coursera",
}


def browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of matching entries, status and totals for each logged browse request."""
    inputs = Inputs(spark, data_dir)
    return request_logs.answer_browse_requests(
        inputs.table("browse_requests"), inputs.catalog()
    )


def browse_page(
    spark: SparkSession,
    data_dir: str,
    search: str = "TION",
    facets: Mapping[str, str] = ENGLISH_COURSES,
    page: int = 2,
) -> DataFrame:
    """Return one result page with totals. Defaults to page 2 of English courses with "tion" in the title."""
    return browsing.browse(Inputs(spark, data_dir).catalog(), search, facets, page)


def requested_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entries referenced by detail requests, i.e. the working set of a catalog cache."""
    inputs = Inputs(spark, data_dir)
    detail_requests = inputs.table("lookup_requests").filter(col("route") == "detail")
    return browsing.get_items(
        inputs.catalog(),
        detail_requests.select(canonical_id(col("course_id")).alias("id")),
    )


def course_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry for each logged detail request, or an error status if there is none."""
    inputs = Inputs(spark, data_dir)
    return request_logs.answer_detail_requests(
        inputs.table("lookup_requests"), inputs.catalog()
    )


def redirected_course_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``course_details`` from the compacted catalog, redirecting removed ids to their surviving entries."""
    inputs = Inputs(spark, data_dir)
    compacted = create_scratch_table(spark, "catalog", CATALOG)
    redirects = create_scratch_table(spark, "redirects", REDIRECTS_SCHEMA)
    compact(inputs.catalog(), compacted, redirects)
    return request_logs.answer_redirected_requests(
        inputs.table("lookup_requests"), compacted.read(), redirects.read()
    )


def similar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored recommendations and match percentages for each logged request for similar entries."""
    inputs = Inputs(spark, data_dir)
    return request_logs.answer_similar_requests(
        inputs.table("lookup_requests"), inputs.recommendations()
    )


def refresh_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog and recommendations, then serve the category menu and logged lookups from those tables."""
    inputs = Inputs(spark, data_dir)
    catalog = copy_to_scratch_table(inputs.catalog(), "catalog")
    recommendations = copy_to_scratch_table(inputs.recommendations(), "lists")
    quarantine = create_scratch_table(spark, "quarantine", REJECTED_RESPONSES)
    refresh(
        Harvest.recorded(inputs),
        catalog,
        quarantine,
        recommendations,
        inputs.stop_words(),
        BATCH_ID,
    )
    return Shelf.at(spark, catalog.location, recommendations.location).answers(
        inputs.table("lookup_requests")
    )


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each logged title search."""
    inputs = Inputs(spark, data_dir)
    matches = match_titles(
        inputs.table("browse_requests"), inputs.catalog().select("id", "title")
    )
    return matches.select("search_text", "id", "title")


def invalid_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged searches that are invalid regular expressions, with the failed request count for each."""
    return find_invalid_searches(Inputs(spark, data_dir).table("browse_requests"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant entries for each logged search, treating the search text as plain keywords."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    stop_words = inputs.stop_words()
    searches = with_terms(
        inputs.table("browse_requests").select("search_text"),
        stop_words,
        ["search_text"],
    )
    top_matches = rank_entries(
        searches.distinct(), with_terms(catalog, stop_words), catalog.count()
    )
    return top_matches.join(catalog, "id").select(
        "search_text", "rank", "id", "title", "score"
    )


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search and filter combinations with zero results, along with their request count and cause."""
    inputs = Inputs(spark, data_dir)
    return request_logs.unanswered_choices(
        inputs.table("browse_requests"), inputs.catalog()
    )


def suggest_search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest title word for each unknown word in the logged searches that match no title."""
    inputs = Inputs(spark, data_dir)
    return suggest_corrections(inputs.table("browse_requests"), inputs.catalog())


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories for the category menu."""
    return browsing.list_categories(Inputs(spark, data_dir).catalog())


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language, level and source facet values with their entry counts."""
    values = browsing.facet_values(
        Inputs(spark, data_dir).catalog(), ["language", "level", "source_name"]
    )
    return values.select("facet", "value", "entry_count")


def facet_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match and page counts for each combination of the four facets that has at least one match."""
    return browsing.selection_counts(Inputs(spark, data_dir).catalog())


def category_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paginated entry cards for the full catalog and for each category."""
    return browsing.listing_pages(Inputs(spark, data_dir).catalog())


def publish_course_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back one JSON document per entry, containing all the fields of its detail view."""
    inputs = Inputs(spark, data_dir)
    return publish(
        inputs.catalog(),
        inputs.recommendations(),
        create_scratch_folder(spark, "publication"),
    ).read()
