"""Test that recommendation jobs shuffle term counts instead of weights and avoid redundant writes and shuffles."""

import random
from contextlib import closing

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, sha2, transform
from courseshelf.operators.features import vectorize
from courseshelf.similarity import recommenders, tiles
from courseshelf.similarity.copies import DistinctVectors
from courseshelf.similarity.hashing import WeightedSampling
from courseshelf.similarity.matching import match_stored, match_within
from tests.helpers import (
    entry,
    make_df,
    settings,
    measure_shuffle_bytes,
    values,
    make_vector_df,
)

ENTRIES, WORDS = 200, 200
# Approximate total size of the buckets and weights of all entries.
VECTOR_BYTES = ENTRIES * WORDS * 12


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MIN_TILE_ROWS", 30)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the number of vectors written by each call to `tiles.store`."""
    row_counts, original_store = [], tiles.store

    def store_spy(rows, *partition_by):
        output_dir = original_store(rows, *partition_by)
        row_counts.append(spark.read.parquet(output_dir).count())
        return output_dir

    monkeypatch.setattr(tiles, "store", store_spy)
    return row_counts


@pytest.fixture(scope="module")
def catalog(spark):
    """Build groups of four entries that have different titles and share a description of random numbers."""
    descriptions = (
        " ".join(map(str, random.Random(n // 4).sample(range(1000, 9999), WORDS)))
        for n in range(ENTRIES)
    )
    return make_df(
        spark,
        [
            entry(n, f"part{n}", description)
            for n, description in enumerate(descriptions)
        ],
    )


@pytest.fixture(scope="module")
def vectors(catalog):
    return vectorize(catalog, [], keep=["category", "title", "link", "terms"])


def test_weights_are_bit_exact_with_large_counts_and_mixed_weightings(spark):
    titles = [
        "maps " * 300 + "soil",
        "maps soil",
        "maps kelp",
        "kelp kelp tide",
        "tide",
        " ",
    ]
    entries = [
        entry(n, title)
        for n, title in enumerate([*titles, "maps tide", "soil soil maps", "reef"])
    ]
    mixed_df = vectorize(make_df(spark, entries[:6]), []).union(
        vectorize(make_df(spark, entries[6:]), [])
    )
    with_counts, without_counts = (
        DistinctVectors(df, block=None) for df in (mixed_df, mixed_df.drop("counts"))
    )
    assert values(with_counts.vectors, "first_id", "weights") == values(
        mixed_df.filter("norm > 0"), "id", "weights"
    )
    actual, expected = (
        values(match_within(distinct).rows(), "id", "neighbor_id", "score")
        for distinct in (with_counts, without_counts)
    )
    assert actual == expected != []


def test_overridden_weights_are_preserved(vectors):
    halved_df = vectors.withColumn(
        "weights", transform("weights", lambda weight: weight / 2)
    )
    assert values(DistinctVectors(halved_df).vectors, "first_id", "weights") == values(
        halved_df, "id", "weights"
    )


def test_signatures_are_not_shuffled_into_tiles(spark, vectors):
    distinct = DistinctVectors(vectors)
    exact_match_bytes = measure_shuffle_bytes(
        spark, lambda: match_within(distinct).pairs
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: match_within(distinct, hashing=WeightedSampling()).pairs
        )
        < 1.05 * exact_match_bytes
    )


def test_large_batches_do_not_rewrite_catalog_tiles(vectors, stored_rows, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 15)
    stored = DistinctVectors(vectors)
    batch_size = ENTRIES // 10
    with closing(tiles.StoredTiles(stored.vectors)) as stored_tiles:
        for digit in "01":
            batch = DistinctVectors(vectors.filter(col("title").endswith(digit)))
            assert (
                match_stored(batch, stored, stored_tiles).pair_count == 4 * batch_size
            )
    assert stored_rows == [ENTRIES, batch_size, batch_size]


def test_similar_pairs_does_not_shuffle_weights(spark, vectors):
    assert (
        measure_shuffle_bytes(spark, lambda: recommenders.similar_pairs(vectors))
        < 0.8 * VECTOR_BYTES
    )


def test_similarity_groups_avoid_iterative_shuffles_on_long_chain(spark):
    chain = np.random.default_rng(0).permutation(
        (np.eye(500, 501) + np.eye(500, 501, 1)) / 2**0.5
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: recommenders.find_similarity_groups(make_vector_df(spark, chain)),
        )
        < 500 * 600
    )


TITLE_BYTES = 2048
LISTED_BYTES = 3 * ENTRIES * TITLE_BYTES


@pytest.fixture
def wide_matches(vectors):
    """Build matches whose titles are concatenated hex digests, which compress poorly."""
    digests = (sha2(concat("id", lit(i)), 512) for i in range(TITLE_BYTES // 128))
    return match_within(
        DistinctVectors(vectors.withColumn("title", concat(*digests)))
    ).materialized()


def test_neighbor_lists_are_not_shuffled_after_aggregation(spark, wide_matches):
    assert measure_shuffle_bytes(spark, wide_matches.lists) < 1.5 * LISTED_BYTES


def test_truncated_lists_shuffle_each_neighbor_title_once(spark, wide_matches):
    assert (
        measure_shuffle_bytes(spark, lambda: wide_matches.lists(length=5))
        < 1.5 * LISTED_BYTES
    )
