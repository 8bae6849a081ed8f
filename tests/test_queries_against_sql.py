"""Test that every deterministic query matches its DuckDB reference SQL."""

import pytest

from courseshelf.plans.directory import discover_queries
from tests.helpers import assert_same_rows, run_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
MAIN_JOBS = [
    "rebuild_recommendations",
    "harvest_then_recommend",
    "upsert_catalog",
    "browse_catalog",
    "ranked_search",
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not name.startswith("stream_")]
)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, get_reference_sql(QUERIES[name]))
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_reference_sql_on_generated_tables(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir),
        run_sql(sample_dir, get_reference_sql(QUERIES[name])),
    )
