"""Wide rows are not shuffled unnecessarily, and completed steps release their disk space."""

import random
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, concat_ws, lit, sha2
from courseshelf.operators.title_search import match_titles
from courseshelf.plans import browse, catalog, harvest
from courseshelf.scratch import materialize
from courseshelf.sources.tables import copy_to_scratch_table
from tests.helpers import (
    EPOCH,
    entry,
    page,
    run,
    settings,
    measure_shuffle_bytes,
    values,
    write_tables,
)


def incompressible_text(*seeds, num_hashes=16):
    """Build a column of synthetic text that compresses poorly, with 64 characters per hash."""
    return concat(
        *(sha2(concat_ws("/", *seeds, lit(i)), 256) for i in range(num_hashes))
    )


@pytest.mark.parametrize(
    "keep",
    [materialize, lambda df: copy_to_scratch_table(df, "rows")],
    ids=["checkpoint", "table"],
)
def test_materializing_cleans_up_shuffle_files(spark, keep):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    df = spark.range(1000).withColumn("text", incompressible_text("id")).repartition(3)
    keep(df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= before


def test_title_matches_are_unique_without_being_shuffled(spark):
    searches = spark.range(100).selectExpr("concat('maps|rivers|x', id) AS search_text")
    entries = spark.range(2000).selectExpr("id", "'Maps, maps and rivers' AS title")
    assert (
        measure_shuffle_bytes(spark, lambda: match_titles(searches, entries))
        < 100 * 2000
    )
    assert match_titles(searches, entries.union(entries)).count() == 100 * 2000


def test_browse_shuffles_each_entry_once_regardless_of_search_count(spark, tmp_path):
    # The descriptions are random hex digits, so they compress poorly.
    courses = [
        entry(n, "maps", random.Random(n).randbytes(5000).hex()) for n in range(20)
    ]
    requests = [
        {"request_id": n, "received_at": EPOCH, "search_text": f"maps|x{n}"}
        for n in range(50)
    ]
    input_dir = write_tables(tmp_path, courses=courses, browse_requests=requests)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: browse.browse_catalog(spark, input_dir)
            )
            < 3 * 20 * 10_000
        )


PAGES, PAGE_BYTES = 40, 50_000


@pytest.fixture
def wide_pages(tmp_path):
    """Write one harvest run whose first page was fetched twice. The descriptions are random hex digits."""
    texts = (
        random.Random(n).randbytes(PAGE_BYTES // 2).hex() for n in range(PAGES + 1)
    )
    bodies = (
        {"elements": [{"slug": f"w{n}", "description": text}]}
        for n, text in enumerate(texts)
    )
    pages = [
        page(n, body, page_offset=n % PAGES * 100) for n, body in enumerate(bodies)
    ]
    return write_tables(
        tmp_path, harvest_runs=[run(1, PAGES * 100)], course_pages=pages
    )


def test_ingest_shuffles_replayed_pages_once(spark, wide_pages):
    assert (
        measure_shuffle_bytes(
            spark, lambda: harvest.fetch_and_load_runs(spark, wide_pages)
        )
        < 1.5 * PAGES * PAGE_BYTES
    )


def test_upsert_shuffles_harvested_entries_only_for_key_matching(spark, wide_pages):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: catalog.upsert_catalog(spark, wide_pages).select("action")
        )
    assert shuffle_bytes < 1.5 * PAGES * PAGE_BYTES
