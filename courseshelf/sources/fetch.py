"""Fetch feed pages on the executors.

Fetching is a side effect, and every action on the result sends the requests again. Write the result
to a table and parse it from there, as ``jobs.fetching`` does.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from courseshelf.functions.entries import get_ingest_timestamp
from courseshelf.operators.skew import get_target_partition_count
from courseshelf.operators.tasks import TASK_COLUMNS
from courseshelf.schemas import INT, RESPONSES, STRING, conform_to_schema, record
from courseshelf.sources.feeds import COURSES, FEEDS, CourseFeed, Feed, switch_by_feed
from courseshelf.sources.transports import Response, Transport

PAGES_PER_BATCH = 100


def fetch_pages(
    tasks: DataFrame,
    transport: Transport,
    parallelism: int | None = None,
    feeds: Sequence[Feed] = FEEDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fetch each task's page once, ``parallelism`` at a time. Failures are returned as rows and are not retried."""
    requests = tasks.select(
        *TASK_COLUMNS,
        switch_by_feed(
            feeds, lambda feed: feed.page_url(col("subject"), col("page_offset"))
        ).alias("url"),
        switch_by_feed(
            feeds, lambda feed: lit(feed.timeout_seconds).cast("double")
        ).alias("timeout_seconds"),
    )
    responses = _send_requests(requests, transport, parallelism).withColumn(
        "fetched_at", get_ingest_timestamp(as_of)
    )
    return conform_to_schema(
        responses.withColumn("fetch_id", xxhash64(*TASK_COLUMNS, "fetched_at")),
        RESPONSES,
    )


def probe_runs(
    runs: DataFrame,
    transport: Transport,
    feed: CourseFeed = COURSES,
    parallelism: int | None = None,
) -> DataFrame:
    """Request the course feed's total size for each ``run_id`` and return rows in the ``HARVEST_RUNS`` schema."""
    requests = runs.select(
        "run_id",
        lit(feed.source_name).alias("source_name"),
        lit(None).cast("string").alias("subject"),
        lit(None).cast("long").alias("page_offset"),
        lit(feed.probe_url()).alias("url"),
        lit(feed.timeout_seconds).cast("double").alias("timeout_seconds"),
    )
    return _send_requests(requests, transport, parallelism).select(
        "run_id",
        get_ingest_timestamp().alias("started_at"),
        col("status").alias("probe_status"),
        col("body").alias("probe_body"),
    )


def _send_requests(
    requests: DataFrame, transport: Transport, parallelism: int | None
) -> DataFrame:
    schema = record(
        requests.select(*TASK_COLUMNS).schema,
        status=INT,
        body=STRING,
        error_text=STRING,
        elapsed_ms=INT,
    )
    arrow_schema = to_arrow_schema(schema)
    send = transport.send

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_BATCH):
                responses = [
                    _send_timed_request(send, request)
                    for request in batch.slice(start, PAGES_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    partitioned = transport.deal(
        requests, parallelism or get_target_partition_count(requests.sparkSession)
    )
    return partitioned.mapInArrow(fetch_partition, schema)


def _send_timed_request(
    send: Callable[[Mapping[str, Any]], Response], request: Mapping[str, Any]
) -> dict[str, Any]:
    start_time = time.monotonic()
    try:
        response = send(request)
    except Exception as error:
        response = Response(error_text=str(error) or type(error).__name__)
    return {
        **request,
        **response._asdict(),
        "elapsed_ms": round(1000 * (time.monotonic() - start_time)),
    }
