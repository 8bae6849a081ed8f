import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from courseshelf.jobs import cataloging, harvesting
from courseshelf.jobs.harvesting import Harvest
from courseshelf.plans import harvest as harvest_plans
from courseshelf.plans.harvest_sql import HARVESTED_CATALOG_WITHOUT_NEW_IDS
from courseshelf.plans.streams import stream_harvest_pages
from courseshelf.schemas import (
    CATALOG,
    ENTRY_COLUMNS,
    RECOMMENDATIONS,
    REJECTED_RESPONSES,
)
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import copy_to_scratch_table, create_scratch_table
from tests.helpers import (
    assert_same_rows,
    entry,
    make_df,
    hex_id,
    page,
    run,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def harvest(spark, awkward_dir):
    return Harvest.recorded(Inputs(spark, awkward_dir))


def test_parses_course_records_into_entries(spark, tmp_path):
    body = """{"elements": [
        {"name": "first", "name": "Graphs", "slug": "graphs", "description": "Paths",
         "primaryLanguages": ["fr", "en"], "domainTypes": [{"subdomainId": "algorithms"}, {"subdomainId": "math"}]},
        {},
        {"name": null, "description": null, "slug": null, "domainTypes": [{"subdomainId": null}]}
    ]}"""
    input_dir = write_tables(
        tmp_path, harvest_runs=[run(1, 3)], course_pages=[page(1, body)]
    )
    entries = harvest_plans.harvest_course_feed(spark, input_dir)
    assert values(
        entries, "pos", "title", "description", "category", "language", "link"
    ) == [
        (
            0,
            "Graphs",
            "Paths",
            "algorithms",
            "fr",
            "https://courses.example/learn/graphs",
        ),
        (1, "", "", "General", "en", "https://courses.example/learn/"),
        (2, None, None, None, "en", "https://courses.example/learn/"),
    ]


def test_harvest_catalog_keeps_existing_entries_and_assigns_unique_ids(
    spark, awkward_dir
):
    catalog = harvest_plans.harvest_catalog(spark, awkward_dir)
    ids = values(catalog, "id")
    assert None not in ids and len(set(ids)) == len(ids)
    without_new_ids = catalog.withColumn("id", when(~col("is_new"), col("id")))
    assert_same_rows(
        without_new_ids, run_sql(awkward_dir, HARVESTED_CATALOG_WITHOUT_NEW_IDS)
    )


def test_ingest_is_idempotent_per_batch_id(spark, harvest):
    catalog = create_scratch_table(spark, "catalog", CATALOG)
    quarantine = create_scratch_table(spark, "rejected", REJECTED_RESPONSES)
    for batch_id in ["monday", "monday", "tuesday"]:
        harvesting.ingest(harvest, catalog, quarantine, batch_id)
    ids = values(catalog.read(), "id")
    assert len(ids) == len(set(ids)) == 2 * harvest.entries().count()
    rejected = set(values(quarantine.read(), "verdict", "body"))
    assert {
        ("bad_json", "<html>"),
        ("no_list", "[]"),
        ("no_response", None),
        ("bad_status", "{}"),
    } <= rejected


def test_interrupted_load_resumes_without_missing_or_duplicate_rows(spark, harvest):
    catalog = create_scratch_table(spark, "catalog", CATALOG)
    loaded_runs = create_scratch_table(spark, "runs", harvesting.LOADED_RUNS_SCHEMA)
    harvesting.load_pending_runs(
        replace(harvest, runs=harvest.runs.filter("run_id = 3")), catalog, loaded_runs
    )
    harvesting.append_missing_entries(
        replace(harvest, runs=harvest.runs.filter("run_id = 1")), catalog
    )
    # Run 3 is already loaded, so its responses are no longer needed.
    harvesting.load_pending_runs(
        replace(harvest, responses=harvest.responses.filter("run_id != 3")),
        catalog,
        loaded_runs,
    )
    dirs_before_rerun = catalog.folders()
    harvesting.load_pending_runs(harvest, catalog, loaded_runs)
    assert catalog.folders() == dirs_before_rerun
    assert_same_rows(
        catalog.read().select(ENTRY_COLUMNS), harvest.entries().select(ENTRY_COLUMNS)
    )
    assert values(loaded_runs.read(), "run_id") == values(harvest.runs, "run_id")


def test_merge_is_idempotent(spark, awkward_dir, harvest):
    catalog = copy_to_scratch_table(Inputs(spark, awkward_dir).catalog(), "catalog")
    quarantine = create_scratch_table(spark, "bare", CATALOG)
    assert set(values(harvesting.merge(harvest, catalog, quarantine), "action")) == {
        "inserted",
        "refreshed",
        "updated",
    }
    merged_df = catalog.read()
    quarantined_df = quarantine.read()
    assert harvesting.merge(harvest, catalog, quarantine).isEmpty()
    assert_same_rows(catalog.read(), merged_df)
    assert_same_rows(quarantine.read(), quarantined_df)
    assert merged_df.count() == merged_df.select("id").distinct().count()
    assert set(values(quarantined_df, "link")) == {
        "https://courses.example/learn/",
        "https://books.example",
    }


def test_recovery_quarantines_non_object_records(spark, harvest):
    quarantine = create_scratch_table(
        spark, "unusable", harvesting.INVALID_RECORDS_SCHEMA
    )
    harvesting.recover_rejected_entries(harvest, quarantine)
    expected = [(2, 2, "null"), (2, 4, '"text"'), (2, 6, "[1]"), (10, 3, "7")]
    assert values(quarantine.read(), "fetch_id", "pos", "record") == expected


def test_compaction_repoints_existing_redirects_to_surviving_entry(spark):
    catalog = create_scratch_table(spark, "catalog", CATALOG)
    redirects = create_scratch_table(spark, "moved", cataloging.REDIRECTS_SCHEMA)
    for batch in ([1, 2], [3], []):
        catalog.append(
            make_df(
                spark, [entry(n, f"edition {n}", hours=n, link="work") for n in batch]
            )
        )
        cataloging.compact(catalog.read(), catalog, redirects)
    assert_same_rows(
        catalog.read(), make_df(spark, [entry(3, "edition 3", hours=3, link="work")])
    )
    assert values(redirects.read(), "id", "kept_id") == [
        (hex_id(1), hex_id(3)),
        (hex_id(2), hex_id(3)),
    ]


def test_document_table_writes_underscore_id_and_omits_nulls(spark, tmp_path):
    documents = cataloging.open_catalog_document_table(spark, str(tmp_path))
    documents.replace(make_df(spark, [{"id": "a", "title": ""}]))
    lines = [
        line
        for file in Path(documents.folders()[0]).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [{"_id": "a", "title": ""}]
    assert documents.read().schema == CATALOG


def test_publish_overwrites_previous_output(spark, tmp_path):
    for number in (1, 2):
        published = cataloging.publish(
            make_df(spark, [entry(number)]),
            make_df(spark, [], RECOMMENDATIONS),
            str(tmp_path),
        )
    assert values(published.read(), "id", "neighbors") == [(hex_id(2), [])]
    for recursive in (False, True):
        assert values(
            spark.read.json(str(tmp_path), recursiveFileLookup=recursive), "id"
        ) == [hex_id(2)]


def test_batch_and_stream_jobs_quarantine_rejected_pages(spark, awkward_dir, tmp_path):
    validation_df = harvest_plans.validate_feed_pages(
        spark, awkward_dir, quarantine=f"{tmp_path}/batch"
    )
    stream_harvest_pages(spark, awkward_dir, location=f"{tmp_path}/stream")
    columns = ["source_name", "fetch_id", "verdict", "status", "body"]
    responses = Inputs(spark, awkward_dir).responses().distinct()
    expected = (
        validation_df.filter("verdict != 'ok'")
        .join(responses, columns[:2])
        .select(columns)
    )
    assert len(set(values(expected, "verdict"))) == 5
    for quarantine_dir in ("batch", "stream/quarantine"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{quarantine_dir}").select(columns), expected
        )


def test_rejects_bodies_that_spoof_end_of_document_sentinel(spark, tmp_path):
    bodies = [
        '{"elements":[]},"end-of-document"',
        '{"elements":[]},"end-of-document"]',
        '{"elements":[]}]',
    ]
    input_dir = write_tables(
        tmp_path,
        course_pages=[page(number, body) for number, body in enumerate(bodies)],
    )
    assert (
        values(harvest_plans.validate_feed_pages(spark, input_dir), "verdict")
        == ["bad_json"] * 3
    )
