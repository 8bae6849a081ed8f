"""Streaming jobs over feed responses: ingestion, feed health monitoring and run progress tracking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from courseshelf.functions.times import utc_hour
from courseshelf.operators.pages import (
    BAD_STATUS,
    NO_RESPONSE,
    OK,
    TASK_KEY,
    assign_ids,
    deduplicate_responses,
    explode_records,
    rejected_pages,
    filter_valid_pages,
    validate_pages,
    with_task_key,
)
from courseshelf.operators.skew import LookupTable
from courseshelf.schemas import CATALOG, INT, LONG, STRING, TIMESTAMP, record
from courseshelf.scratch import stage
from courseshelf.sources.feeds import FEEDS, Feed
from courseshelf.sources.tables import Table
from courseshelf.streaming.runner import StreamConfig

TOO_MANY_REQUESTS = 429

TRACED_CATALOG = record(CATALOG, fetch_id=LONG, pos=INT)
HEALTH_KEY = ["source_name", "hour_start"]
HOURLY_HEALTH = record(
    source_name=STRING,
    hour_start=TIMESTAMP,
    responses=LONG,
    ok_pages=LONG,
    unanswered=LONG,
    throttled=LONG,
    other_status=LONG,
    bad_bodies=LONG,
    max_elapsed_ms=INT,
)
ANSWERED_TASKS = record(
    run_id=LONG,
    source_name=STRING,
    subject_key=STRING,
    page_offset=LONG,
    secured_at=TIMESTAMP,
)
RUN_PROGRESS = record(
    run_id=LONG,
    planned_tasks=LONG,
    answered_tasks=LONG,
    secured_tasks=LONG,
    is_complete=BooleanType(),
    last_secured_at=TIMESTAMP,
)


def ingest_response_stream(
    responses: DataFrame,
    catalog: Table,
    quarantine: Table,
    config: StreamConfig,
    feeds: Sequence[Feed] = FEEDS,
) -> StreamingQuery:
    """Append each valid response's records once, even if it matches no planned task. Quarantine invalid responses."""

    def write_batch(pages: DataFrame, label: str) -> None:
        quarantine.append(rejected_pages(pages), label)
        catalog.append(
            assign_ids(explode_records(filter_valid_pages(pages)), label), label
        )

    return config.start(
        deduplicate_responses(validate_pages(responses, feeds).drop("records")),
        write_batch,
    )


def monitor_feed_health(
    responses: DataFrame, health_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert hourly counts of successful, throttled, failed and malformed responses for each feed."""
    verdict = col("verdict")
    attempts = validate_pages(responses).select(
        "source_name",
        "fetch_id",
        utc_hour(col("fetched_at")).alias("hour_start"),
        "status",
        "elapsed_ms",
        verdict,
    )
    hourly_metrics = (
        deduplicate_responses(attempts)
        .groupBy(*HEALTH_KEY)
        .agg(
            count("*").alias("responses"),
            count_if(verdict == OK).alias("ok_pages"),
            count_if(verdict == NO_RESPONSE).alias("unanswered"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("throttled"),
            count_if(
                (verdict == BAD_STATUS) & (col("status") != TOO_MANY_REQUESTS)
            ).alias("other_status"),
            count_if(~verdict.isin(OK, NO_RESPONSE, BAD_STATUS)).alias("bad_bodies"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    return config.start(hourly_metrics, health_table.upsert)


def track_runs(
    responses: DataFrame,
    tasks: DataFrame,
    state_table: Table,
    progress_table: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert each run's progress against the planned ``tasks``. A later failure does not undo a task's success.

    State is one timestamp per task, so even a very large run is distributed across the cluster. Each micro-batch
    upserts its changed tasks into ``state_table`` and re-aggregates only the affected runs.
    """
    planned_tasks = stage(with_task_key(tasks).select(*TASK_KEY))
    first_success_at = F.min(when(col("verdict") == OK, col("fetched_at"))).alias(
        "secured_at"
    )
    task_states = (
        with_task_key(validate_pages(responses))
        .groupBy(*TASK_KEY)
        .agg(first_success_at)
    )

    def write_batch(updated_tasks: DataFrame, label: str) -> None:
        state_table.upsert(updated_tasks, label)
        affected_runs = LookupTable(updated_tasks.select("run_id").distinct())
        planned, states = (
            affected_runs.join(df, ["run_id"], spread_by="page_offset")
            for df in (planned_tasks, state_table.read())
        )
        run_progress = (
            planned.join(states.withColumn("is_answered", lit(True)), TASK_KEY, "left")
            .groupBy("run_id")
            .agg(
                count("*").alias("planned_tasks"),
                count("is_answered").alias("answered_tasks"),
                count("secured_at").alias("secured_tasks"),
                every(col("secured_at").isNotNull()).alias("is_complete"),
                F.max("secured_at").alias("last_secured_at"),
            )
        )
        progress_table.upsert(run_progress.filter("answered_tasks > 0"), label)

    return config.start(task_states, write_batch)
