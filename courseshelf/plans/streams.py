"""Queries that read input tables as streams, run a streaming job on them and return its output table.

With a ``location``, the job stores its tables and checkpoints there and resumes from the last checkpoint.
With an ``interval`` such as ``"1 minute"``, it polls for new files indefinitely and does not return.
"""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from courseshelf.jobs.harvesting import Harvest
from courseshelf.jobs.recommending import BUCKET_WEIGHTS
from courseshelf.operators.pages import TASK_KEY
from courseshelf.schemas import ENTRY_COLUMNS, REJECTED_RESPONSES
from courseshelf.sources.feeds import COURSES
from courseshelf.sources.inputs import Inputs
from courseshelf.streaming import catalog, feeds, serving
from courseshelf.streaming.runner import StreamConfig


def stream_harvest_pages(spark: SparkSession, data_dir: str, **where: str) -> DataFrame:
    """Build the catalog by appending each valid response's records exactly once as it arrives."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    entries = config.table("catalog", feeds.TRACED_CATALOG)
    quarantine = config.table("quarantine", REJECTED_RESPONSES)
    feeds.ingest_response_stream(
        inputs.responses(streaming=True), entries, quarantine, config
    ).awaitTermination()
    return entries.read().select("fetch_id", "pos", *ENTRY_COLUMNS)


def stream_fetch_health(spark: SparkSession, data_dir: str, **where: str) -> DataFrame:
    """Aggregate hourly health metrics per feed: throttling, outages, invalid pages and maximum latency."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    health = config.table("health", feeds.HOURLY_HEALTH, feeds.HEALTH_KEY)
    feeds.monitor_feed_health(
        inputs.responses(streaming=True), health, config
    ).awaitTermination()
    return health.read()


def stream_run_progress(spark: SparkSession, data_dir: str, **where: str) -> DataFrame:
    """Track how many of each run's planned pages were attempted and succeeded, and whether it is complete."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    task_states = config.table("answered", feeds.ANSWERED_TASKS, TASK_KEY)
    progress = config.table("progress", feeds.RUN_PROGRESS, ["run_id"])
    tasks = Harvest.recorded(inputs).tasks()
    feeds.track_runs(
        inputs.responses(streaming=True), tasks, task_states, progress, config
    ).awaitTermination()
    return progress.read()


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, **where: str
) -> DataFrame:
    """Upsert the latest entry and number of copies for each work as entries are appended."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    works = config.table("works", catalog.CURRENT_WORKS, ["work"])
    catalog.maintain_works(inputs.stream("courses"), works, config).awaitTermination()
    return works.read().drop("work")


def stream_facet_values(spark: SparkSession, data_dir: str, **where: str) -> DataFrame:
    """Incrementally update the values of all four filter facets as entries arrive."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    facets = config.table("menus", catalog.MENUS, catalog.MENU_KEY)
    catalog.maintain_menus(inputs.stream("courses"), facets, config).awaitTermination()
    return facets.read()


def stream_bucket_idf(spark: SparkSession, data_dir: str, **where: str) -> DataFrame:
    """Incrementally update the recommender's per-bucket IDF weights without rescanning earlier entries."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    weights = config.table("weights", BUCKET_WEIGHTS, ["bucket"])
    catalog.maintain_weights(
        inputs.stream("courses"), inputs.stop_words(), weights, config
    ).awaitTermination()
    return weights.read()


def stream_recommend_new_courses(
    spark: SparkSession, data_dir: str, **where: str
) -> DataFrame:
    """Find each newly harvested course's nearest neighbors in the stored catalog as its page arrives."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    responses = inputs.responses([COURSES], streaming=True)
    neighbors = config.table("neighbors", serving.RECORD_NEIGHBORS)
    with closing(
        serving.ArrivalRecommender(inputs.catalog(), inputs.stop_words())
    ) as recommender:
        recommender.start(responses, neighbors, config).awaitTermination()
    return neighbors.read()


def stream_daily_top_courses(
    spark: SparkSession, data_dir: str, **where: str
) -> DataFrame:
    """Update view counts as lookups arrive and return the five most requested entries per day and category."""
    inputs = Inputs(spark, data_dir)
    config = StreamConfig(spark, **where)
    views = config.table("views", serving.DAILY_VIEWS, serving.VIEWS_KEY)
    serving.count_views(
        inputs.stream("lookup_requests"), inputs.catalog(), views, config
    ).awaitTermination()
    return serving.get_daily_top_entries(views.read())
