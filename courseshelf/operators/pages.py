"""Parse and validate raw feed responses and convert them to catalog entries.

Response bodies are parsed map-side, before any shuffle, so only the columns that a query uses
downstream are sent over the network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    to_json,
    transform,
    try_variant_get,
    when,
)

from courseshelf.functions.entries import slug_label
from courseshelf.functions.json_fields import (
    ROOT_PATH,
    allow_duplicate_keys,
    is_object,
    parse_json_document,
)
from courseshelf.functions.keys import build_entry_id
from courseshelf.operators.ordering import max_row_per_group
from courseshelf.operators.skew import LookupTable, repartition_if_small
from courseshelf.sources.feeds import FEEDS, Feed, switch_by_feed

OK = "ok"
BAD_RECORD = "bad_record"
NO_RESPONSE = "no_response"
BAD_STATUS = "bad_status"
RESPONSE_KEY = ["source_name", "fetch_id"]
LINEAGE_COLUMNS = [*RESPONSE_KEY, "run_id", "subject", "page_offset"]
TASK_KEY = ["run_id", "source_name", "subject_key", "page_offset"]


def validate_pages(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse each response and add its validation result as ``verdict``.

    The first that applies is used: ``no_response``, ``bad_status`` (anything but 200), ``bad_json``, ``no_list``,
    ``bad_record`` (a record is not a JSON object or fails its feed's validation) and ``ok``.

    Pages with the last two verdicts also get the raw ``records``, a ``faulty`` flag per record, ``record_count``,
    ``faulty_count`` and the normalized ``entries``. ``body`` is kept for rejected pages only.
    """
    allow_duplicate_keys(responses.sparkSession)

    def extract_records(feed: Feed) -> Column:
        return try_variant_get(
            "document", f"{ROOT_PATH}.{feed.list_key}", "array<variant>"
        )

    def flag_invalid(feed: Feed) -> Column:
        return transform(
            "records", lambda record: ~is_object(record) | feed.is_faulty(record)
        )

    def normalize(feed: Feed) -> Column:
        return transform(
            "records",
            lambda record: when(
                is_object(record), feed.normalize(record, col("label"))
            ),
        )

    verdict = (
        when(col("status").isNull(), NO_RESPONSE)
        .when(col("status") != 200, BAD_STATUS)
        .when(col("document").isNull(), "bad_json")
        .when(col("records").isNull(), "no_list")
        .when(col("faulty_count") > 0, BAD_RECORD)
        .otherwise(OK)
    )
    counts = {
        "record_count": array_size("records"),
        "faulty_count": array_size(array_remove("faulty", False)),
    }
    return (
        repartition_if_small(responses)
        .withColumn(
            "document", when(col("status") == 200, parse_json_document(col("body")))
        )
        .withColumns(
            {
                "records": switch_by_feed(feeds, extract_records),
                "label": slug_label(col("subject")),
            }
        )
        .withColumns(
            {
                "faulty": switch_by_feed(feeds, flag_invalid),
                "entries": switch_by_feed(feeds, normalize),
            }
        )
        .withColumns(counts)
        .withColumn("verdict", verdict)
        .withColumn("body", when(col("verdict") != OK, col("body")))
        .drop("document", "label")
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per fetch attempt. Also supports streaming DataFrames."""
    return responses.dropDuplicates(RESPONSE_KEY)


def with_task_key(df: DataFrame) -> DataFrame:
    """Add the ``subject_key`` column of ``TASK_KEY``. It is never null, so a join can reuse a window's shuffle."""
    return df.withColumn("subject_key", coalesce("subject", lit("")))


def join_latest_responses(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join each task to its latest response. Responses without a matching task are dropped."""
    latest = max_row_per_group(
        with_task_key(responses), TASK_KEY, ["fetched_at", "fetch_id"]
    )
    return with_task_key(tasks).join(
        latest.drop("subject").hint("merge"), TASK_KEY, "left"
    )


def get_latest_validated_pages(
    tasks: DataFrame, responses: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the validated equivalent of ``join_latest_responses``, for jobs that need whole pages.

    A key-only pass finds the keys without exactly one task and one response. Only their pages are shuffled,
    provided those keys are few enough to broadcast.
    """
    key_hash = F.hash(*TASK_KEY)
    tasks, responses = (
        with_task_key(df).withColumn("mark", key_hash) for df in (tasks, responses)
    )
    keys = tasks.select(*TASK_KEY, lit(1).alias("asked")).union(
        responses.select(*TASK_KEY, lit(0))
    )
    flagged_keys = keys.groupBy(*TASK_KEY).agg(
        ((count("*") != 2) | (F.sum("asked") != 1)).alias("is_irregular")
    )
    irregular_hashes = LookupTable(
        flagged_keys.filter("is_irregular").select(key_hash.alias("mark")).distinct()
    )
    if not irregular_hashes.is_small:
        return join_latest_responses(
            tasks.drop("mark"), validate_pages(responses.drop("mark"), feeds)
        )

    def filter_by_hash(df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(irregular_hashes.table), "mark", how).drop("mark")

    irregular_pages = join_latest_responses(
        filter_by_hash(tasks, "left_semi"),
        validate_pages(filter_by_hash(responses, "left_semi"), feeds),
    )
    return irregular_pages.unionByName(
        validate_pages(filter_by_hash(responses, "left_anti"), feeds)
    )


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that passed validation, whose records are loaded into the catalog."""
    return pages.filter(col("verdict") == OK)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation and produce no entries."""
    return pages.filter(col("verdict") != OK)


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode validated pages into one row per JSON object, with its lineage, ``pos`` and the catalog columns.

    ``repaired`` flags entries whose invalid fields were replaced with defaults.
    """
    return (
        pages.select(
            *LINEAGE_COLUMNS,
            "fetched_at",
            "faulty",
            posexplode("entries").alias("pos", "entry"),
        )
        .filter(col("entry").isNotNull())
        .select(
            *LINEAGE_COLUMNS,
            "pos",
            "entry.*",
            col("fetched_at").alias("last_updated"),
            get("faulty", "pos").alias("repaired"),
        )
    )


def extract_invalid_records(pages: DataFrame) -> DataFrame:
    """Return one row per array element that is not a JSON object, with its ``pos`` and JSON text as ``record``."""
    items = pages.select(*RESPONSE_KEY, posexplode("records").alias("pos", "item"))
    return items.filter(~is_object(col("item"))).select(
        *RESPONSE_KEY, "pos", to_json("item").alias("record")
    )


def assign_ids(entries: DataFrame, batch_id: str = "") -> DataFrame:
    """Add a deterministic ``id`` derived from each entry's lineage. A different ``batch_id`` yields different ids."""
    return entries.withColumn(
        "id", build_entry_id(lit(batch_id), *LINEAGE_COLUMNS, "pos")
    )
