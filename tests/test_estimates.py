"""Approximate queries stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from courseshelf.plans import catalog, features, harvest
from courseshelf.plans.features_sql import STORED_CORPUS, TERMS
from courseshelf.plans.harvest_sql import RESPONSES
from courseshelf.plans.recommend_sql import SIMILAR_PAIRS
from tests.helpers import collect_rows, run_sql, values

EXACT_CARDINALITY = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, {value} AS value, count(*) AS entry_count,
               count(DISTINCT link) AS distinct_links, count(DISTINCT title) AS distinct_titles
        FROM courses GROUP BY ALL"""
    for scope, value in [
        ("category", "category"),
        ("source", "source_name"),
        ("catalog", "'All'"),
    ]
)
ALL_LATENCIES = f"""WITH {RESPONSES}
SELECT source_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, list(elapsed_ms) AS times
FROM responses WHERE elapsed_ms IS NOT NULL GROUP BY ALL"""
ALL_TERM_FREQUENCIES = f"""WITH {STORED_CORPUS}, {TERMS}
SELECT language, term, count(*) AS doc_freq, entry_count
FROM terms JOIN (SELECT *, count(*) OVER (PARTITION BY language) AS entry_count FROM courses) USING (id)
WHERE term <> '' GROUP BY ALL"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(result, *key_columns):
    return {
        tuple(row[column] for column in key_columns): row
        for row in collect_rows(result)
    }


def test_distinct_counts(spark, folder):
    estimates = index_by_key(
        catalog.approx_catalog_cardinality(spark, folder), "scope", "value"
    )
    exact = index_by_key(run_sql(folder, EXACT_CARDINALITY), "scope", "value")
    assert estimates.keys() == exact.keys()
    for key, exact_row in exact.items():
        assert estimates[key]["entry_count"] == exact_row["entry_count"]
        for column in ("distinct_links", "distinct_titles"):
            assert estimates[key][column] == pytest.approx(exact_row[column], rel=0.02)


def test_latency_percentiles(spark, folder):
    estimates = index_by_key(
        harvest.approx_fetch_latency(spark, folder), "source_name", "fetch_day"
    )
    exact = index_by_key(run_sql(folder, ALL_LATENCIES), "source_name", "fetch_day")
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        latencies = np.array(exact[key]["times"])
        assert (estimate["attempts"], estimate["max_ms"]) == (
            len(latencies),
            latencies.max(),
        )
        for percentile in (50, 90, 99):
            value = estimate[f"p{percentile}_ms"]
            assert value in latencies
            assert (
                (latencies < value).mean() - 0.001
                <= percentile / 100
                <= (latencies <= value).mean() + 0.001
            )


def test_common_terms(spark, folder):
    estimates = index_by_key(
        features.approx_common_terms(spark, folder), "language", "term"
    )
    exact = index_by_key(run_sql(folder, ALL_TERM_FREQUENCIES), "language", "term")
    assert {
        key
        for key, row in exact.items()
        if row["doc_freq"] >= 0.05 * row["entry_count"]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        doc_freq = exact[key]["doc_freq"]
        entry_count = exact[key]["entry_count"]
        assert estimate["entry_count"] == entry_count
        assert doc_freq >= 0.045 * entry_count
        assert 0 <= doc_freq - estimate["doc_freq"] <= 0.005 * entry_count


def test_projections_keep_similar_entries_close(spark, sample_dir):
    rows = values(
        features.projection_signatures(spark, sample_dir),
        "id",
        "table_no",
        "projection",
        "signature",
    )
    projections = np.array([row[2] for row in rows]).reshape(-1, 3)
    assert [row[3] for row in rows] == np.floor(projections).ravel().tolist()
    assert np.mean(projections**2) == pytest.approx(1 / 1024, rel=0.3)

    projections_by_id = dict(
        zip(values(run_sql(sample_dir, "FROM courses"), "id"), projections, strict=True)
    )
    pairs = values(run_sql(sample_dir, SIMILAR_PAIRS), "id", "neighbor_id", "distance")
    assert all(
        np.abs(projections_by_id[a] - projections_by_id[b]).max() <= distance + 1e-9
        for a, b, distance in pairs
    )
    assert (
        np.mean(
            [
                (np.floor(projections_by_id[a]) == np.floor(projections_by_id[b])).any()
                for a, b, _ in pairs
            ]
        )
        > 0.9
    )
