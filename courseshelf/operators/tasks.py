"""Harvest planning. A task is a single page request within a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, nvl, try_variant_get

from courseshelf.functions.json_fields import (
    ROOT_PATH,
    allow_duplicate_keys,
    is_object,
    get_json_integer,
    parse_json_document,
)
from courseshelf.operators.skew import explode_range, repartition_if_small
from courseshelf.sources.feeds import BOOKS, BOOKS_PER_SUBJECT, COURSES, PAGE_SIZE

TASK_COLUMNS = ["run_id", "source_name", "subject", "page_offset"]


def get_reported_totals(runs: DataFrame) -> DataFrame:
    """Parse each run's ``reported_total`` of courses from its probe response, defaulting to 0 if missing or invalid.

    ``probe_failed`` is true if the probe did not return a JSON object.
    """
    allow_duplicate_keys(runs.sparkSession)
    probes = runs.select(
        "run_id", parse_json_document(col("probe_body")).alias("probe")
    )
    total = get_json_integer(col("probe"), f"{ROOT_PATH}.paging.total")
    has_failed = ~is_object(try_variant_get("probe", ROOT_PATH, "variant"))
    return probes.select(
        "run_id",
        nvl(total, lit(0)).alias("reported_total"),
        has_failed.alias("probe_failed"),
    )


def plan_course_tasks(runs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Generate course tasks for each run, at offsets 0, ``page_size``, ... below its reported total."""
    pages = explode_range(
        get_reported_totals(runs),
        lit(0),
        ceil(col("reported_total") / page_size),
        "page",
    )
    return pages.select(
        "run_id",
        lit(COURSES.source_name).alias("source_name"),
        lit(None).cast("string").alias("subject"),
        (col("page") * page_size).alias("page_offset"),
    )


def plan_book_tasks(
    runs: DataFrame,
    subjects: list[str],
    max_items: int = BOOKS_PER_SUBJECT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Generate book tasks for each run and subject, at offsets 0, ``page_size``, ... below ``max_items``."""
    run_subjects = repartition_if_small(runs).select(
        "run_id",
        lit(BOOKS.source_name).alias("source_name"),
        explode(lit(subjects).cast("array<string>")).alias("subject"),
    )
    return run_subjects.withColumn(
        "page_offset",
        explode(lit(list(range(0, max_items, page_size))).cast("array<long>")),
    )


def plan_tasks(runs: DataFrame, subjects: list[str]) -> DataFrame:
    """Generate all tasks for the course and book feeds."""
    return plan_course_tasks(runs).unionByName(plan_book_tasks(runs, subjects))
