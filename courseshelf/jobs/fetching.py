"""Fetch raw feed responses into a landing table so they can be reparsed without refetching."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from courseshelf.jobs.harvesting import Harvest
from courseshelf.operators.feed_reports import find_pending_tasks
from courseshelf.operators.skew import LookupTable
from courseshelf.operators.tasks import plan_tasks
from courseshelf.sources.feeds import BOOKS, COURSES, FEEDS, BookFeed, CourseFeed, Feed
from courseshelf.sources.fetch import fetch_pages, probe_runs
from courseshelf.sources.tables import Table
from courseshelf.sources.transports import Transport

log = logging.getLogger(__name__)


def fetch_pages_to_landing(
    tasks: DataFrame,
    transport: Transport,
    landing: Table,
    parallelism: int | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Fetch each task's page and append the raw responses to ``landing``."""
    landing.append(fetch_pages(tasks, transport, parallelism, feeds))


def fetch_runs(
    run_ids: DataFrame,
    subjects: list[str],
    transport: Transport,
    runs: Table,
    landing: Table,
    parallelism: int | None = None,
    courses: CourseFeed = COURSES,
    books: BookFeed = BOOKS,
) -> Harvest:
    """Probe the feed for each ``run_id`` not yet in ``runs``, fetch all pending pages, and return the harvest."""
    run_lookup = LookupTable(
        run_ids.select("run_id").distinct(), first=F.min("run_id"), last=F.max("run_id")
    )
    # The range predicate is pushed down to the scan, which skips files from earlier runs.
    in_range = col("run_id").between(
        run_lookup.metrics["first"], run_lookup.metrics["last"]
    )

    def read_responses() -> DataFrame:
        return run_lookup.join(
            landing.read().filter(in_range), ["run_id"], spread_by="fetch_id"
        )

    runs.append(
        probe_runs(
            run_lookup.table.join(runs.read(), "run_id", "left_anti"),
            transport,
            courses,
            parallelism,
        )
    )
    probed_runs = run_lookup.join(runs.read(), ["run_id"], spread_by="run_id")
    feeds = (courses, books)
    fetch_pages_to_landing(
        find_pending_tasks(plan_tasks(probed_runs, subjects), read_responses()),
        transport,
        landing,
        parallelism,
        feeds,
    )
    return Harvest(probed_runs, subjects, read_responses(), feeds)


def fetch_run(
    run_id: int,
    subjects: list[str],
    transport: Transport,
    runs: Table,
    landing: Table,
    parallelism: int | None = None,
    courses: CourseFeed = COURSES,
    books: BookFeed = BOOKS,
) -> None:
    """Execute one harvest run: probe the course feed's size, then fetch every planned page into ``landing``.

    Rerunning with the same ``run_id`` fetches only missing or failed pages. Pages still pending afterwards are
    logged. If no page is usable, raises ``ConnectionError`` after the responses have been written.
    """
    run_ids = runs.spark.range(run_id, run_id + 1).toDF("run_id")
    harvest = fetch_runs(
        run_ids, subjects, transport, runs, landing, parallelism, courses, books
    )
    tasks = harvest.tasks()
    _report_fetch_failures(
        run_id, tasks, find_pending_tasks(tasks, harvest.responses), harvest.feeds
    )


def _report_fetch_failures(
    run_id: int, tasks: DataFrame, pending_tasks: DataFrame, feeds: Sequence[Feed]
) -> None:
    planned_counts = dict(tasks.groupBy("source_name").count().collect())
    failure_counts = sorted(
        pending_tasks.groupBy("source_name", "reason").count().collect()
    )
    for source_name in (feed.source_name for feed in feeds):
        counts_by_reason = {
            reason: count
            for name, reason, count in failure_counts
            if name == source_name
        }
        planned_pages = planned_counts.get(source_name, 0)
        usable_pages = planned_pages - sum(counts_by_reason.values())
        level = (
            logging.INFO if planned_pages and not counts_by_reason else logging.WARNING
        )
        log.log(
            level,
            "Run %d, %s: %d of %d pages are usable; owed: %s",
            run_id,
            source_name,
            usable_pages,
            planned_pages,
            counts_by_reason,
        )
    if sum(count for *_, count in failure_counts) == sum(planned_counts.values()):
        raise ConnectionError(
            f"Run {run_id} got no usable page; check the feeds' endpoints"
        )
