"""Harvest reports: pending tasks, run outcomes, diffs between runs, and feed schema and latency profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    map_entries,
    percentile_approx,
    struct,
    transform,
    try_variant_get,
    when,
)

from courseshelf.functions.json_fields import json_type
from courseshelf.functions.keys import digest
from courseshelf.functions.times import utc_day
from courseshelf.operators.ordering import with_adjacent_values, max_row_per_group
from courseshelf.operators.pages import (
    OK,
    RESPONSE_KEY,
    TASK_KEY,
    deduplicate_responses,
    join_latest_responses,
    validate_pages,
    with_task_key,
)
from courseshelf.operators.skew import lookup_join
from courseshelf.operators.tasks import TASK_COLUMNS, get_reported_totals
from courseshelf.scratch import materialize
from courseshelf.sources.feeds import COURSES, FEEDS, is_work_link

COMPLETE = "complete"
LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
LATENCY_ACCURACY = 2000


def find_pending_tasks(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the tasks whose latest response is missing or rejected, with the ``reason`` and attempt count."""
    attempts = (
        with_task_key(responses)
        .groupBy(*TASK_KEY)
        .agg(count_distinct("fetch_id").alias("attempts"))
    )
    pending = join_latest_responses(tasks, validate_pages(responses)).filter(
        ~col("verdict").eqNullSafe(OK)
    )
    return pending.join(attempts, TASK_KEY, "left").select(
        *TASK_COLUMNS,
        coalesce("verdict", lit("missing")).alias("reason"),
        coalesce("attempts", lit(0)).alias("attempts"),
        col("fetched_at").alias("last_attempt_at"),
    )


def _explode_runs_by_feed(runs: DataFrame) -> DataFrame:
    return get_reported_totals(runs).withColumn(
        "source_name", explode(lit([feed.source_name for feed in FEEDS]))
    )


def compute_run_outcomes(
    runs: DataFrame, pages: DataFrame, written_entries: DataFrame
) -> DataFrame:
    """Return the ``outcome`` per run and feed, with counts of requested pages, lost pages and written entries.

    A page is lost if its response is missing or rejected. The outcome is the first of these that applies:
    ``probe_failed`` (courses only), ``failed`` (all pages lost), ``partial`` (some lost), ``empty`` (no entries)
    and ``complete``. ``reported_total`` is null unless the probe succeeded.
    """
    keys = ["run_id", "source_name"]
    is_lost = ~col("verdict").eqNullSafe(OK)
    page_counts = pages.groupBy(*keys).agg(
        count("*").alias("requested_pages"), count_if(is_lost).alias("lost_pages")
    )
    row_counts = written_entries.groupBy(*keys).agg(count("*").alias("written_rows"))
    count_cols = ["requested_pages", "lost_pages", "written_rows"]
    run_stats = (
        _explode_runs_by_feed(runs)
        .join(page_counts, keys, "left")
        .join(row_counts, keys, "left")
        .fillna(0, count_cols)
    )

    is_probed = col("source_name") == COURSES.source_name
    has_lost_pages = col("lost_pages") > 0
    outcome = (
        when(is_probed & col("probe_failed"), "probe_failed")
        .when(has_lost_pages & (col("lost_pages") == col("requested_pages")), "failed")
        .when(has_lost_pages, "partial")
        .when(col("written_rows") == 0, "empty")
        .otherwise(COMPLETE)
    )
    total = when(is_probed & ~col("probe_failed"), col("reported_total"))
    return run_stats.select(
        *keys, outcome.alias("outcome"), total.alias("reported_total"), *count_cols
    )


def build_run_report(
    runs: DataFrame, tasks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count planned pages by status, entries and distinct links for each run and feed."""
    keys = ["run_id", "source_name"]
    is_ok = col("verdict") == OK
    with_links = validate_pages(responses).withColumn(
        "links", when(is_ok, col("entries.link"))
    )
    pages = materialize(
        join_latest_responses(tasks, with_links).select(
            *keys, "verdict", "record_count", "links"
        )
    )
    count_exprs = {
        "planned_pages": count("*"),
        "missing_pages": count_if(col("verdict").isNull()),
        "failed_pages": count_if(~is_ok),
        "empty_pages": count_if(is_ok & (col("record_count") == 0)),
        "filled_pages": count_if(is_ok & (col("record_count") > 0)),
        "entry_count": F.sum(when(is_ok, col("record_count"))),
    }
    page_counts = pages.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    links = pages.select(*keys, explode("links").alias("link"))
    link_counts = links.groupBy(*keys).agg(
        count_distinct("link").alias("distinct_links")
    )
    return (
        _explode_runs_by_feed(runs)
        .join(page_counts, keys, "left")
        .join(link_counts, keys, "left")
        .select(
            *keys,
            *(
                coalesce(name, lit(0)).alias(name)
                for name in [*count_exprs, "distinct_links"]
            ),
            when(
                col("source_name") == COURSES.source_name, col("reported_total")
            ).alias("reported_total"),
        )
    )


def diff_consecutive_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the works ``added``, ``changed`` or ``unseen`` in each run, compared with the preceding run id."""
    snapshot_key = ["run_id", "link", "category"]
    work_entries = entries.filter(is_work_link(col("link"))).withColumn(
        "seen",
        struct(digest("title", "description", "language").alias("content"), "title"),
    )
    snapshots = max_row_per_group(
        work_entries, snapshot_key, ["last_updated", "page_offset", "pos", "subject"]
    )
    joined = lookup_join(
        snapshots.select(*snapshot_key, "seen"),
        with_adjacent_values(runs, "run_id"),
        ["run_id"],
        "link",
    )

    # Emit each snapshot twice: as the new side of its own run's diff and the old side of the next run's.
    as_new = struct(
        "run_id", col("previous").alias("previous_run_id"), lit(True).alias("is_new")
    )
    as_old = struct(
        col("next").alias("run_id"),
        col("run_id").alias("previous_run_id"),
        lit(False).alias("is_new"),
    )
    sides = joined.select(
        inline(array(as_new, as_old)), "link", "category", "seen"
    ).filter("run_id IS NOT NULL")
    compared = sides.groupBy("run_id", "previous_run_id", "link", "category").agg(
        F.max(when(~col("is_new"), col("seen"))).alias("old"),
        F.max(when(col("is_new"), col("seen"))).alias("new"),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "unseen")
        .when(col("old.content") != col("new.content"), "changed")
    )
    title_cols = {"old_title": col("old.title"), "new_title": col("new.title")}
    return (
        compared.withColumns({"change": change_type, **title_cols})
        .filter("change IS NOT NULL")
        .drop("old", "new")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count records by field and JSON type for each feed and day, along with the records missing each field."""
    day_key = ["source_name", "fetch_day"]
    records = validate_pages(responses).select(
        *RESPONSE_KEY,
        utc_day(col("fetched_at")).alias("fetch_day"),
        explode_outer("records").alias("record"),
    )
    field_types = transform(
        map_entries(try_variant_get("record", "$", "map<string,variant>")),
        lambda item: struct(
            item["key"].alias("field"), json_type(item["value"]).alias("json_type")
        ),
    )
    # Append a null sentinel field to every object, so that its count is the total number of records.
    fields = records.select(
        *RESPONSE_KEY, "fetch_day", inline(concat(field_types, array(lit(None))))
    )
    response_counts = fields.groupBy(
        *RESPONSE_KEY, "fetch_day", "field", "json_type"
    ).count()

    # Redeliveries are exact duplicates, so dividing by the delivery count avoids shuffling bodies to deduplicate.
    delivery_counts = responses.groupBy(*RESPONSE_KEY).agg(
        count("*").alias("deliveries")
    )
    counts = materialize(
        response_counts.join(delivery_counts, RESPONSE_KEY)
        .groupBy(*day_key, "field", "json_type")
        .agg(F.sum(F.expr("count DIV deliveries")).alias("record_count"))
    )
    totals = counts.filter("field IS NULL").select(
        *day_key, col("record_count").alias("records")
    )
    present_count = F.sum("record_count").over(Window.partitionBy(*day_key, "field"))
    field_counts = counts.filter("field IS NOT NULL").join(totals, day_key)
    return field_counts.withColumn("absent_count", col("records") - present_count).drop(
        "records"
    )


def latency_percentiles(responses: DataFrame) -> DataFrame:
    """Approximate latency percentiles per feed and day using a mergeable sketch, with at most 0.05% rank error."""
    attempts = deduplicate_responses(responses.filter("elapsed_ms IS NOT NULL"))
    quantiles = percentile_approx(
        "elapsed_ms", list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    return attempts.groupBy(
        "source_name", utc_day(col("fetched_at")).alias("fetch_day")
    ).agg(
        count("*").alias("attempts"),
        *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        F.max("elapsed_ms").alias("max_ms"),
    )
