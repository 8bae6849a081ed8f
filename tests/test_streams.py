"""Test that each streaming query matches its batch SQL regardless of arrival order, batching and restarts."""

import random

import pytest

from courseshelf.plans.directory import discover_queries
from tests.awkward import make_edge_case_tables
from tests.helpers import (
    add_input_file,
    assert_same_rows,
    run_sql,
    get_reference_sql,
    write_tables,
)

STREAMED_TABLES = {
    "stream_harvest_pages": ["course_pages", "book_pages"],
    "stream_fetch_health": ["course_pages", "book_pages"],
    "stream_run_progress": ["course_pages", "book_pages"],
    "stream_catalog_upsert": ["courses"],
    "stream_facet_values": ["courses"],
    "stream_bucket_idf": ["courses"],
    "stream_recommend_new_courses": ["course_pages"],
    "stream_daily_top_courses": ["lookup_requests"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_batch_sql_with_out_of_order_data_and_crash_before_commit(
    spark, tmp_path, name
):
    query = discover_queries()[name]
    tables = make_edge_case_tables()
    job_dir = tmp_path / "job"
    late_rows = {}
    for table in STREAMED_TABLES[name]:
        # Duplicate rows are adjacent, so taking alternate rows puts them in different micro-batches.
        tables[table], late_rows[table] = tables[table][1::2], tables[table][::2]
        random.Random(1).shuffle(late_rows[table])
    input_dir = write_tables(tmp_path / "in[puts]", **tables)
    query(spark, input_dir, location=str(job_dir))

    # Simulate a crash after the first micro-batch was written but before Spark committed it to the checkpoint.
    for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    for table, rows in late_rows.items():
        add_input_file(input_dir, table, rows)
    expected = run_sql(
        write_tables(tmp_path / "whole", **make_edge_case_tables()),
        get_reference_sql(query),
    )
    assert len(expected) > 0
    assert_same_rows(query(spark, input_dir, location=str(job_dir)), expected)
