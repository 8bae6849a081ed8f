"""Compare in-task scoring with plain matrix products, using blocks small enough to cover every branch."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseshelf.similarity import scoring, selection
from courseshelf.similarity.scoring import TilePair
from courseshelf.similarity.selection import all_pairs, best_pairs, spanning_pairs
from tests.helpers import connected_components, random_vectors


@st.composite
def cases(draw):
    """Generate a tile pair, block sizes, a threshold, and the score of each ordered pair above the threshold."""
    count = draw(st.integers(2, 50))
    matrix = random_vectors(
        count, draw(st.sampled_from([4, 12, 40])), 3, draw(st.integers(0, 99))
    )
    split = draw(st.integers(0, count - 1))
    left, right = (
        (range(split), range(split, count)) if split else (range(count), range(count))
    )
    labels = draw(
        st.lists(st.sampled_from([None, *"aabcdefg"]), min_size=count, max_size=count)
    )
    columns = {
        "buckets": [np.flatnonzero(row) for row in matrix],
        "weights": [row[row != 0] for row in matrix],
    }
    tile_pair = TilePair(
        pa.table({**columns, "link": pa.array(labels, pa.string())}), left, right
    )
    sizes = {
        "BLOCK_SCORES": draw(st.sampled_from([1, 90, 10_000])),
        "BLOCK_COLUMNS": draw(st.sampled_from([3, 16, 100])),
        "DENSE_SHARE": draw(st.sampled_from([0, 0.02, 2])),
        "batch_pairs": draw(st.sampled_from([5, 10_000])),
    }
    min_score = draw(st.sampled_from([-2.0, 0.395, 0.5]))
    scores = matrix @ matrix.T
    pair_scores = {
        (a, b): scores[a, b]
        for a in left
        for b in right
        if a != b and scores[a, b].round(9) > min_score
    }
    return (
        tile_pair,
        sizes,
        min_score,
        pair_scores | {(b, a): score for (a, b), score in pair_scores.items()},
    )


@contextmanager
def resized(batch_pairs, **blocks):
    with patch.multiple(scoring, **blocks), patch.object(
        selection, "BATCH_PAIRS", batch_pairs
    ):
        yield


def collect_pairs(batches):
    triples = [triple for batch in batches for triple in zip(*batch)]
    pairs = {(query, neighbor): score for query, neighbor, score in triples}
    assert len(pairs) == len(triples)
    return pairs


def brute_force_best_pairs(pair_scores, labels, k):
    eligible = {
        (a, b): score.round(9)
        for (a, b), score in pair_scores.items()
        if labels[b] not in (None, labels[a])
    }
    max_scores = {}
    for (query, neighbor), score in eligible.items():
        max_by_label = max_scores.setdefault(query, {})
        max_by_label[labels[neighbor]] = max(
            score, max_by_label.get(labels[neighbor], score)
        )
    return {
        (query, neighbor)
        for (query, neighbor), score in eligible.items()
        if score == max_scores[query][labels[neighbor]]
        and sum(other > score for other in max_scores[query].values()) < k
    }


@settings(deadline=None)
@given(cases())
def test_all_pairs(case):
    tile_pair, sizes, min_score, pair_scores = case
    with resized(**sizes):
        actual = collect_pairs(all_pairs(tile_pair, min_score, mutual=True))
    assert actual == pytest.approx(pair_scores, abs=1e-12)
    assert all(actual[b, a] == score for (a, b), score in actual.items())


@settings(deadline=None, max_examples=200)
@given(cases(), st.integers(1, 5), st.sampled_from([None, "link"]))
def test_best_pairs(case, k, dedup_col):
    tile_pair, sizes, min_score, pair_scores = case
    labels = (
        tile_pair.rows["link"].to_pylist() if dedup_col else range(len(tile_pair.rows))
    )
    with resized(**sizes):
        assert set(
            collect_pairs(best_pairs(tile_pair, min_score, True, k, dedup_col))
        ) == brute_force_best_pairs(pair_scores, labels, k)


@settings(deadline=None)
@given(cases())
def test_spanning_pairs(case):
    tile_pair, sizes, min_score, pair_scores = case
    with resized(**sizes):
        edges = collect_pairs(spanning_pairs(tile_pair, min_score))
    assert len(edges) < len(tile_pair.rows)
    assert connected_components(edges) == connected_components(pair_scores)
