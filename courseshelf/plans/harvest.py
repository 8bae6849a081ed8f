"""Queries that plan, fetch, validate and load harvests, and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, octet_length

from courseshelf.jobs.fetching import fetch_pages_to_landing
from courseshelf.jobs.harvesting import (
    LOADED_RUNS_SCHEMA,
    INVALID_RECORDS_SCHEMA,
    Harvest,
    append_missing_entries,
    ingest,
    load_pending_runs,
    flag_new_entries,
    recover_rejected_entries,
)
from courseshelf.jobs.ingesting import fetch_and_load, open_run_log
from courseshelf.operators import feed_reports
from courseshelf.operators.pages import (
    RESPONSE_KEY,
    deduplicate_responses,
    rejected_pages,
    validate_pages,
)
from courseshelf.operators.tasks import TASK_COLUMNS
from courseshelf.schemas import (
    CATALOG,
    ENTRY_COLUMNS,
    HARVEST_RUNS,
    LONG,
    REJECTED_RESPONSES,
    RESPONSES,
    record,
)
from courseshelf.scratch import materialize, create_scratch_folder
from courseshelf.sources.feeds import BOOKS, COURSES
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import (
    FileTable,
    copy_to_scratch_table,
    create_scratch_table,
)
from courseshelf.sources.transports import ReplayTransport

BATCH_ID = "recorded-runs"


def plan_harvest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each run must request: course offsets up to the probed total, and ten per book subject."""
    return Harvest.recorded(Inputs(spark, data_dir)).tasks()


def fetch_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every planned page from a replay of the recorded feeds and summarize the landing table."""
    harvest = Harvest.recorded(Inputs(spark, data_dir))
    landing_table = create_scratch_table(spark, "landing", RESPONSES)
    fetch_pages_to_landing(
        harvest.tasks(), ReplayTransport(harvest.responses), landing_table
    )
    body_bytes = octet_length("body").cast("long").alias("body_bytes")
    return landing_table.read().select(
        *TASK_COLUMNS, "status", "error_text", body_bytes
    )


def validate_feed_pages(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Validate every recorded response, planned or not, and append rejected ones in full to ``quarantine``."""
    pages = validate_pages(Inputs(spark, data_dir).responses()).drop(
        "records", "faulty", "entries"
    )
    pages = materialize(deduplicate_responses(pages))
    quarantine_table = FileTable(
        spark,
        quarantine or create_scratch_folder(spark, "quarantine"),
        REJECTED_RESPONSES,
    )
    quarantine_table.append(rejected_pages(pages))
    return pages.select(*RESPONSE_KEY, "verdict", "record_count", "faulty_count")


def harvest_course_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course feed's catalog rows across all runs, with their page offset and position."""
    entries = Harvest.recorded(Inputs(spark, data_dir), [COURSES]).entries()
    return entries.select("run_id", "page_offset", "pos", *ENTRY_COLUMNS)


def harvest_book_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book feed's catalog rows across all runs, with their subject, page offset and position."""
    entries = Harvest.recorded(Inputs(spark, data_dir), [BOOKS]).entries()
    return entries.select("run_id", "subject", "page_offset", "pos", *ENTRY_COLUMNS)


def harvest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both feeds to a copy of the stored catalog and return it. ``is_new`` flags harvested entries."""
    inputs = Inputs(spark, data_dir)
    catalog = copy_to_scratch_table(inputs.catalog(), "catalog")
    ingest(
        Harvest.recorded(inputs),
        catalog,
        create_scratch_table(spark, "quarantine", REJECTED_RESPONSES),
        BATCH_ID,
    )
    return flag_new_entries(catalog, BATCH_ID)


def fetch_and_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe, fetch and load every run against a replay of the recorded feeds, and return the run log."""
    inputs = Inputs(spark, data_dir)
    harvest = Harvest.recorded(inputs)
    run_log = open_run_log(spark, create_scratch_folder(spark, "run-log"))
    fetch_and_load(
        harvest.runs.select("run_id"),
        harvest.subjects,
        ReplayTransport(harvest.responses, harvest.runs),
        create_scratch_table(spark, "runs", HARVEST_RUNS),
        create_scratch_table(spark, "landing", RESPONSES),
        copy_to_scratch_table(inputs.catalog(), "catalog"),
        run_log,
    )
    return run_log.read().drop("write_error")


def resume_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted between feeds, resume it, rerun it for idempotency, and count rows per run."""
    inputs = Inputs(spark, data_dir)
    harvest = Harvest.recorded(inputs)
    catalog = create_scratch_table(spark, "catalog", record(CATALOG, run_id=LONG))
    loaded_runs = create_scratch_table(spark, "loaded-runs", LOADED_RUNS_SCHEMA)
    append_missing_entries(Harvest.recorded(inputs, [COURSES]), catalog)
    load_pending_runs(harvest, catalog, loaded_runs)
    load_pending_runs(harvest, catalog, loaded_runs)
    run_stats = (
        catalog.read()
        .groupBy("run_id")
        .agg(
            count_if(col("source_name") == COURSES.source_name).alias("course_rows"),
            count_if(col("source_name") == BOOKS.source_name).alias("book_rows"),
            count_distinct("id").alias("distinct_ids"),
            F.max("last_updated").alias("newest_entry"),
        )
    )
    return harvest.runs.select("run_id").join(run_stats, "run_id", "left").fillna(0)


def salvage_rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the records from pages that were rejected for containing an invalid record."""
    quarantine_table = create_scratch_table(spark, "quarantine", INVALID_RECORDS_SCHEMA)
    entries = recover_rejected_entries(
        Harvest.recorded(Inputs(spark, data_dir)), quarantine_table
    )
    return entries.select("fetch_id", "pos", *ENTRY_COLUMNS, "repaired")


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned pages to retry because their latest response is missing or invalid."""
    harvest = Harvest.recorded(Inputs(spark, data_dir))
    return feed_reports.find_pending_tasks(harvest.tasks(), harvest.responses)


def harvest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and received pages and records per run and feed to detect silent data loss."""
    harvest = Harvest.recorded(Inputs(spark, data_dir))
    return feed_reports.build_run_report(
        harvest.runs, harvest.tasks(), harvest.responses
    )


def harvest_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works that were added, changed or missing in each run compared with the previous run."""
    harvest = Harvest.recorded(Inputs(spark, data_dir))
    return feed_reports.diff_consecutive_runs(harvest.runs, harvest.entries())


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's record fields and JSON types by day to detect schema drift."""
    return feed_reports.profile_fields(Inputs(spark, data_dir).responses())


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency percentiles per feed, for tuning timeouts and fetch parallelism."""
    return feed_reports.latency_percentiles(Inputs(spark, data_dir).responses())
