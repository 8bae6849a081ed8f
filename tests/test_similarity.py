"""Test the distributed similarity join against brute force, with small tile and slice sizes to force many of each."""

import re
from contextlib import closing
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from courseshelf.plans import recommend
from courseshelf.plans.recommend_sql import (
    ALL_CATALOG_WIDE_PAIRS,
    REBUILD_RECOMMENDATIONS,
    SIMILAR_PAIRS,
)
from courseshelf.similarity import copies, hashing, matching, tiles
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.hashing import WeightedSampling
from courseshelf.similarity.matching import (
    Rules,
    match_between,
    match_flagged,
    match_stored,
    match_within,
)
from courseshelf.similarity.recommenders import find_similarity_groups
from courseshelf.similarity.selection import all_pairs
from tests.helpers import (
    assert_same_rows,
    connected_components,
    get_physical_plan,
    random_vectors,
    run_sql,
    get_reference_sql,
    values,
    make_vector_df,
)

# A third of the entries are duplicates of one vector, some other vectors appear twice, and two are zero vectors.
DISTINCT_VECTORS = random_vectors(150)
MATRIX = np.vstack(
    [
        DISTINCT_VECTORS,
        DISTINCT_VECTORS[:30],
        DISTINCT_VECTORS[[0] * 90],
        np.zeros((2, 60)),
    ]
)
CATEGORIES = [
    None if n % 29 == 7 else "b" if n % 5 == 4 else "a" for n in range(len(MATRIX))
]


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(tiles, "MIN_TILE_ROWS", 8)
    monkeypatch.setattr(copies, "COPIES_PER_SLICE", 4)


@pytest.fixture(scope="module")
def vectors(spark):
    return make_vector_df(spark, MATRIX, CATEGORIES).withColumns(
        {"title": lit("t"), "link": lit("l")}
    )


def brute_force_top_k(k=5, pair_filter=lambda source, neighbor: source != neighbor):
    scores = (MATRIX @ MATRIX.T).round(9)
    expected = []
    for source, category in enumerate(CATEGORIES):
        candidates = np.flatnonzero(scores[source] > 0.395).tolist()
        neighbors = [
            n
            for n in candidates
            if category is not None
            and CATEGORIES[n] == category
            and pair_filter(source, n)
        ]
        ranked = (
            (source, n, 1 + int((scores[source, neighbors] > scores[source, n]).sum()))
            for n in neighbors
        )
        expected += [row for row in ranked if row[2] <= k]
    return expected


def ranks(matches):
    return values(matches.rows(), "id", "neighbor_id", "rank")


def test_neighbor_ranks_and_lists_match_brute_force(vectors):
    matches = match_within(DistinctVectors(vectors)).materialized()
    expected = brute_force_top_k()
    assert ranks(matches) == expected
    neighbor_lists = values(matches.lists(["rank", "neighbor_id"]), "id", "neighbors")
    flattened = [
        (source, neighbor["rank"], neighbor["neighbor_id"])
        for source, neighbors in neighbor_lists
        for neighbor in neighbors
    ]
    assert flattened == sorted(
        (source, rank, neighbor) for source, neighbor, rank in expected
    )


def test_truncated_lists_are_prefixes_of_full_lists(vectors):
    matches = match_within(DistinctVectors(vectors)).materialized()
    full_lists, truncated_lists = (
        values(matches.lists(["neighbor_id"], length), "id", "neighbors")
        for length in (None, 5)
    )
    assert truncated_lists == [
        (source, neighbors[:5]) for source, neighbors in full_lists
    ]


def test_deduplicates_identical_vectors(vectors):
    assert DistinctVectors(vectors, block=None).vectors.count() == len(DISTINCT_VECTORS)


def test_match_between_finds_neighbors_in_other_dataset(vectors):
    matches = match_between(
        *(DistinctVectors(vectors.filter(f"id % 4 {op} 0")) for op in ("=", ">")),
        Rules(2),
    )
    assert ranks(matches) == brute_force_top_k(
        2, lambda source, neighbor: source % 4 == 0 and neighbor % 4 > 0
    )


def test_unflagged_entries_are_not_compared_with_each_other(vectors):
    distinct = DistinctVectors(
        vectors.withColumn("is_new", col("id") % 4 == 0), apart=["is_new"]
    )
    expected = brute_force_top_k(
        5,
        lambda source, neighbor: source != neighbor and 0 in (source % 4, neighbor % 4),
    )
    assert ranks(match_flagged(distinct, "is_new", mutual=True)) == expected


def test_finds_similarity_groups_across_tiles(vectors):
    roots = connected_components(
        (source, neighbor) for source, neighbor, _ in brute_force_top_k(k=len(MATRIX))
    )
    groups = [roots.get(n, n) for n in range(len(MATRIX))]
    expected = [(n, group, groups.count(group)) for n, group in enumerate(groups)]
    assert (
        values(find_similarity_groups(vectors), "id", "group_id", "group_size")
        == expected
    )


@pytest.mark.parametrize(
    "query", [recommend.recommend_distinct_works, recommend.distance_limit_sweep]
)
def test_tiling_does_not_change_query_results(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(query))
    )


@pytest.mark.parametrize(
    "scheme", [WeightedSampling(), WeightedSampling(samples=1, tables=16)]
)
def test_minhash_has_high_recall_and_no_false_positives(spark, monkeypatch, scheme):
    monkeypatch.setattr(tiles, "MIN_TILE_ROWS", 1024)
    matrix = random_vectors(600, width=300, filled=6)
    distinct = DistinctVectors(make_vector_df(spark, matrix))
    pairs = values(
        match_within(distinct, Rules(None), scheme).rows(carried=[]),
        "id",
        "neighbor_id",
    )
    expected = {
        (a, b)
        for a, b in np.argwhere((matrix @ matrix.T).round(9) > 0.395).tolist()
        if a != b
    }
    assert len(pairs) == len(set(pairs) & expected) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    "largest_tile", [hashing.MAX_TILE_ROWS, 1], ids=["tiled", "dealt_by_signature"]
)
def test_lsh_candidates_are_exactly_pairs_sharing_a_signature_at_any_tile_size(
    vectors, monkeypatch, largest_tile
):
    monkeypatch.setattr(hashing, "MAX_TILE_ROWS", largest_tile)
    monkeypatch.setattr(hashing, "MIN_TILE_ROWS", 30)
    scheme = WeightedSampling(tables=4, alone_above=0.7)
    signatures = dict(
        vectors.filter("size(buckets) > 0").select("id", scheme.signatures()).collect()
    )
    expected = brute_force_top_k(
        5,
        lambda source, neighbor: source != neighbor
        and set(signatures[source]) & set(signatures[neighbor]),
    )
    assert (
        ranks(match_within(DistinctVectors(vectors), hashing=scheme))
        == expected
        != brute_force_top_k()
    )


@pytest.mark.parametrize("copies_per_slice", [4, 256])
def test_hot_neighbor_key_uses_salted_join(spark, monkeypatch, copies_per_slice):
    monkeypatch.setattr(matching, "UNSALTED_PAIRS", 0)
    monkeypatch.setattr(copies, "COPIES_PER_SLICE", copies_per_slice)
    # Every spoke vector matches the five duplicates of the hub vector, but no other spoke.
    hubs = np.eye(61)[[0] * 5]
    spokes = np.hstack([np.full((60, 1), 0.6), 0.8 * np.eye(60)])
    matches_df = match_within(
        DistinctVectors(make_vector_df(spark, np.vstack([hubs, spokes])))
    ).rows()
    assert re.search(
        r"hashpartitioning\(neighbor_key#\d+, (slice#\w+, )?_salt",
        get_physical_plan(matches_df),
    )
    assert values(matches_df.filter("id >= 5"), "id", "neighbor_id") == [
        (n, hub) for n in range(5, 65) for hub in range(5)
    ]


@pytest.mark.parametrize(
    "largest_tile", [tiles.MAX_TILE_ROWS, 20], ids=["small_batch", "large_batch"]
)
def test_match_stored_finds_batch_neighbors_in_stored_tiles(
    vectors, monkeypatch, largest_tile
):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", largest_tile)
    batch, stored = (
        DistinctVectors(vectors.filter(f"id % 4 {op} 0")) for op in ("=", ">")
    )
    with closing(tiles.StoredTiles(stored.vectors)) as stored_tiles:
        actual = ranks(match_stored(batch, stored, stored_tiles, Rules(2)))
    assert actual == brute_force_top_k(
        2, lambda source, neighbor: source % 4 == 0 and neighbor % 4 > 0
    )


def test_stored_tiles_are_not_reshuffled(vectors):
    batch, stored = (
        DistinctVectors(vectors.filter(f"id % 4 {op} 0")).vectors for op in ("=", ">")
    )
    with closing(tiles.StoredTiles(stored)) as stored_tiles:
        plan = get_physical_plan(
            stored_tiles.scored_pairs(
                batch, partial(all_pairs, min_score=0.5, mutual=False)
            )
        )
    plan_above_cache, _ = plan.split("InMemoryRelation")
    assert plan_above_cache.count("Exchange hashpartitioning") == 1


def test_seeded_minhash_is_independent_of_partitioning(vectors):
    first_df, second_df = (
        match_within(
            DistinctVectors(vectors.repartition(num_partitions)),
            hashing=WeightedSampling(7),
        ).rows()
        for num_partitions in (1, 5)
    )
    assert values(first_df, *first_df.columns) == values(second_df, *first_df.columns)


@pytest.mark.parametrize(
    ("query", "all_pairs"),
    [
        (recommend.catalog_wide_pairs_approx, ALL_CATALOG_WIDE_PAIRS),
        (recommend.projection_pairs_approx, SIMILAR_PAIRS),
    ],
    ids=["catalog_wide", "projections"],
)
def test_approximate_pairs_are_symmetric_with_high_recall_on_generated_catalog(
    spark, sample_dir, monkeypatch, query, all_pairs
):
    monkeypatch.undo()
    approx_df = spark.createDataFrame(query(spark, sample_dir).toArrow())
    exact_df = spark.createDataFrame(run_sql(sample_dir, all_pairs))
    reversed_df = approx_df.select("neighbor_id", "id").toDF("id", "neighbor_id")
    assert_same_rows(
        approx_df, exact_df.join(reversed_df, ["id", "neighbor_id"], "left_semi")
    )
    assert approx_df.count() >= 0.9 * exact_df.count()


def test_approximate_recommendations_and_recall_report_on_generated_catalog(
    spark, sample_dir, monkeypatch
):
    monkeypatch.undo()
    approx_recs = recommend.rebuild_recommendations_approx(spark, sample_dir).toArrow()
    exact_pairs = run_sql(sample_dir, SIMILAR_PAIRS)
    exact_recs = run_sql(sample_dir, REBUILD_RECOMMENDATIONS)
    exact_scores = {
        (a, b): score
        for a, b, score in values(exact_pairs, "id", "neighbor_id", "score")
    }
    assert all(
        score == pytest.approx(exact_scores[a, b])
        for a, b, score in values(approx_recs, "id", "neighbor_id", "score")
    )
    approx, exact = (
        set(values(recs, "id", "neighbor_id")) for recs in (approx_recs, exact_recs)
    )
    assert (
        len(approx) == len(approx_recs) and 0 < len(exact - approx) <= len(exact) / 10
    )

    report = (
        recommend.approx_recall_report(spark, sample_dir)
        .groupBy()
        .sum("exact_rows", "approx_rows", "found_rows")
    )
    assert report.first() == (len(exact), len(approx), len(exact & approx))
