"""Test similarity join shuffle volume: one copy and a few pairs per vector, regardless of the tile count."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from courseshelf.similarity import matching, recommenders, screening, selection, tiles
from courseshelf.similarity.candidates import dot_products
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.hashing import RandomProjections, WeightedSampling
from courseshelf.similarity.matching import match_between, match_within
from courseshelf.similarity.recommenders import similar_pairs
from courseshelf.similarity.scoring import TilePair
from tests.helpers import (
    entry,
    get_physical_plan,
    random_vectors,
    measure_shuffle_bytes,
    values,
    make_vector_df,
)


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_shuffle_size_does_not_scale_with_tile_count(spark, monkeypatch):
    matrix = unit(np.random.default_rng(0).random((400, 60)))
    queries, neighbors = (
        DistinctVectors(make_vector_df(spark, half)) for half in np.split(matrix, 2)
    )
    shuffle_bytes = []
    for tile_rows in (100, 10):
        monkeypatch.setattr(tiles, "MAX_TILE_ROWS", tile_rows)
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, lambda: match_between(queries, neighbors).pairs
            )
        )
    assert shuffle_bytes[1] < 1.5 * shuffle_bytes[0]


def test_task_emits_only_top_k_pairs_across_its_strip(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 10)
    matrix = unit(np.random.default_rng(0).random((100, 20)))
    vectors_df = DistinctVectors(make_vector_df(spark, matrix)).vectors
    pairs_df = tiles.nearest_pairs(
        vectors_df, None, partial(selection.best_pairs, min_score=0.395), k=3
    )
    top_k = np.argsort(-matrix @ matrix.T)[:, 1:4]
    assert values(pairs_df, "first_id", "neighbor_first_id") == sorted(
        (n, m) for n in range(100) for m in top_k[n]
    )


def test_strip_screening_preserves_ties(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 500)
    matrix = random_vectors(1500, width=200)
    scores = (matrix @ matrix.T).round(9) - 2 * np.eye(len(matrix))
    expected = np.argwhere((scores > 0.395) & (scores >= np.sort(scores)[:, -5, None]))
    matches_df = match_within(DistinctVectors(make_vector_df(spark, matrix))).rows()
    assert values(matches_df, "id", "neighbor_id") == list(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("filled", [(1, 6), (6, 2), (300, 300)])
@pytest.mark.parametrize("floor", [0.1, 0.395, 0.85])
def test_screening_has_no_false_negatives(monkeypatch, filled, floor):
    monkeypatch.setattr(screening, "COLUMNS_AT_ONCE", 32)
    monkeypatch.setattr(screening, "PAIRS_AT_ONCE", 50)
    left, right = (
        random_vectors(70, max(filled) + 5, count, seed)
        for seed, count in enumerate(filled)
    )
    arrow_tables = (
        pa.table(
            {
                "buckets": [np.flatnonzero(row) for row in side],
                "weights": [row[row != 0] for row in side],
            }
        )
        for side in (left, right)
    )
    candidate_batches = screening.within_reach(
        TilePair.of(*arrow_tables), np.full(70, floor)
    )
    expected = {
        (query, neighbor + 70)
        for query, neighbor in np.argwhere(left @ right.T > floor)
    }
    assert {pair for batch in candidate_batches for pair in zip(*batch)} >= expected


@pytest.mark.parametrize("scheme", [None, WeightedSampling()], ids=["exact", "hashed"])
def test_similar_pairs_returns_all_pairs_without_shuffling_them(spark, scheme):
    similar_vectors = unit(1 + np.random.default_rng(0).random((400, 6)))
    vectors_df = make_vector_df(
        spark, np.vstack([similar_vectors, similar_vectors[[0] * 50]])
    )
    query = partial(similar_pairs, vectors_df, block=None, hashing=scheme)
    assert measure_shuffle_bytes(spark, query) < 4 * 450 * 449
    assert values(query().toArrow(), "id", "neighbor_id") == [
        (a, b) for a in range(450) for b in range(450) if a != b
    ]


def test_unselective_signatures_return_matches_without_scoring_most_pairs(spark):
    matrix = random_vectors(600, width=300)
    scored_counts = []
    scheme = RandomProjections(tables=3, lines=3)
    rows = (
        make_vector_df(spark, matrix)
        .withColumn("signatures", scheme.signatures())
        .toArrow()
        .sort_by("id")
    )
    signature_sets = [set(signatures) for signatures in rows["signatures"].to_pylist()]

    def counting_scorer(tile_pair):
        score = dot_products(tile_pair)
        return lambda queries, neighbors: scored_counts.append(len(queries)) or score(
            queries, neighbors
        )

    batches = selection.hashed_pairs(
        TilePair(rows, range(600), range(600)), 0.395, None, scorer=counting_scorer
    )
    exact_pairs = [
        (a, b) for a, b in np.argwhere((matrix @ matrix.T).round(9) > 0.395) if a != b
    ]
    expected = [(a, b) for a, b in exact_pairs if signature_sets[a] & signature_sets[b]]
    assert (
        sorted(pair for batch in batches for pair in zip(*batch[:2]))
        == expected
        != exact_pairs
    )
    assert sum(scored_counts) < 0.05 * 600 * 599 / 2


def test_keeps_five_candidates_per_work_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 10)
    monkeypatch.setattr(recommenders, "one_neighbor_per_link", lambda df, *_: df)
    matrix = unit(np.random.default_rng(0).random((100, 20)))
    links = [f"l{n // 2}" for n in range(100)]
    candidates_df = recommenders.find_distinct_work_neighbors(
        make_vector_df(spark, matrix, link=links)
    )
    candidates = values(candidates_df, "first_id", "neighbor_link")
    assert len(candidates) == len(set(candidates)) == 500


@pytest.mark.parametrize("has_hub", [False, True])
def test_join_is_salted_only_when_neighbor_key_is_skewed(spark, monkeypatch, has_hub):
    monkeypatch.setattr(matching, "UNSALTED_PAIRS", 40)
    skewed = np.vstack(
        [np.eye(61)[0], np.hstack([np.full((60, 1), 0.6), 0.8 * np.eye(60)])]
    )
    matches_df = match_within(
        DistinctVectors(
            make_vector_df(spark, skewed if has_hub else np.eye(60).repeat(2, 0))
        )
    ).rows()
    assert ("_salt" in get_physical_plan(matches_df)) == has_hub
