"""End-to-end ingestion job: probe the feeds, fetch pages, append entries and log each run's outcome."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_seconds

from courseshelf.jobs.fetching import fetch_runs
from courseshelf.operators.feed_reports import COMPLETE, compute_run_outcomes
from courseshelf.operators.pages import assign_ids, explode_records, filter_valid_pages
from courseshelf.schemas import LONG, STRING, record
from courseshelf.scratch import persist_with_metrics, stage
from courseshelf.sources.feeds import BOOKS, COURSES, BookFeed, CourseFeed
from courseshelf.sources.tables import FileTable, Table
from courseshelf.sources.transports import Transport

log = logging.getLogger(__name__)

WRITE_FAILED = "write_failed"
RUN_LOG_SCHEMA = record(
    run_id=LONG,
    source_name=STRING,
    outcome=STRING,
    reported_total=LONG,
    requested_pages=LONG,
    lost_pages=LONG,
    written_rows=LONG,
    write_error=STRING,
)


def open_run_log(spark: SparkSession, location: str) -> Table:
    """Open the table that stores the latest outcome per run and feed."""
    return FileTable(spark, location, RUN_LOG_SCHEMA, key=["run_id", "source_name"])


def fetch_and_load(
    run_ids: DataFrame,
    subjects: list[str],
    transport: Transport,
    runs: Table,
    landing: Table,
    catalog: Table,
    run_log: Table,
    parallelism: int | None = None,
    courses: CourseFeed = COURSES,
    books: BookFeed = BOOKS,
) -> DataFrame:
    """Fetch all ``run_ids`` together, append their entries to ``catalog``, and log and return the run outcomes.

    Failed requests do not abort a run. Written rows are counted by reading the catalog back after the write. If the
    write fails, the runs are logged as ``write_failed`` with the error and zero rows, and the error is re-raised.

    On restart, the job requests only the pages that are still pending and does not append duplicate entries.
    """
    harvest = fetch_runs(
        run_ids, subjects, transport, runs, landing, parallelism, courses, books
    )
    min_fetched_at = F.min(unix_seconds("fetched_at"))
    pages, metrics = persist_with_metrics(
        harvest.whole_pages().drop("records", "body"), keep=stage, since=min_fetched_at
    )
    entries = assign_ids(explode_records(filter_valid_pages(pages)))

    def read_stored_ids() -> DataFrame:
        # An entry is never older than its page, so this filter lets the scan skip files from earlier harvests.
        return (
            catalog.read()
            .filter(col("last_updated") >= timestamp_seconds(lit(metrics["since"])))
            .select("id")
        )

    try:
        catalog.append(entries.join(read_stored_ids(), "id", "left_anti"))
    except Exception as error:
        failed_outcomes = compute_run_outcomes(harvest.runs, pages, entries.limit(0))
        _log_run_outcomes(
            failed_outcomes.withColumn("outcome", lit(WRITE_FAILED)),
            run_log,
            f"{type(error).__name__}: {error}",
        )
        raise
    written_entries = entries.join(read_stored_ids(), "id", "left_semi")
    return _log_run_outcomes(
        compute_run_outcomes(harvest.runs, pages, written_entries), run_log
    )


def _log_run_outcomes(
    outcomes: DataFrame, run_log: Table, write_error: str | None = None
) -> DataFrame:
    outcomes = stage(outcomes)
    run_log.upsert(outcomes.withColumn("write_error", lit(write_error)))
    run_log.settle()
    summary = outcomes.groupBy("source_name", "outcome").agg(
        count("*"), F.sum("written_rows")
    )
    for source_name, outcome, run_count, row_count in sorted(summary.collect()):
        level = logging.INFO if outcome == COMPLETE else logging.WARNING
        log.log(
            level,
            "%s, %s: %d runs with %d entries",
            source_name,
            outcome,
            run_count,
            row_count,
        )
    return outcomes
