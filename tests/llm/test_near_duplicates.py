from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseshelf.llm import queries
from courseshelf.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from courseshelf.llm.shingles import MinMaxHashing, cluster_similar_sets, shingle_sets
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    documents,
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(sets, threshold_percent=80):
    """Label each set with the smallest index in its connected component, using all-pairs Jaccard similarity."""
    roots = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def expected_rows(texts, width):
    sets = [get_shingles(text, width) for text in texts]
    return [
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(brute_force_components(sets))
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=14), min_size=2, max_size=4),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashed_sets = [set(hashes) for hashes in shingle_sets(pa.array(texts), width)]
    raw_sets = [get_shingles(text, width) for text in texts]
    assert [len(hashes & hashed_sets[0]) for hashes in hashed_sets] == [
        len(shingles & raw_sets[0]) for shingles in raw_sets
    ]
    assert list(map(len, hashed_sets)) == list(map(len, raw_sets))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([50, 80, 100]),
)
def test_block_clustering_matches_brute_force(sets, threshold_percent):
    labels = cluster_similar_sets(
        [np.array(sorted(hashes), np.uint64) for hashes in sets],
        np.arange(len(sets)),
        threshold_percent,
    )
    assert labels.tolist() == brute_force_components(sets, threshold_percent)


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    hashing = MinMaxHashing(bands=20, rows=5)
    samples = rng.integers(2**64, size=(3000, 4), dtype=np.uint64)
    estimates = [
        (hashing.signature(sample[:3]) == hashing.signature(sample[1:])).mean()
        for sample in samples
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 100


@pytest.mark.parametrize("block_shingles", [500_000, 700])
def test_components_match_brute_force_even_when_groups_are_split(spark, block_shingles):
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 60)
    texts = [replace_words(base_text, seed, 1 + seed % 5) for seed in range(70)]
    texts += [
        f"{shared_passage} {generate_text(seed, 2 + seed % 16)}"
        for seed in range(100, 160)
    ]
    for seed in range(12):
        texts.append(replace_words(texts[-1], seed, 1))
    texts += [None, "", " \n", "", "Two words", "two  WORDS", "É", "é"]
    texts += [generate_text(3, 30_000), replace_words(generate_text(3, 30_000), 0, 50)]
    # These share four of five shingles, so their Jaccard similarity is exactly at the threshold.
    texts += ["a b c d e f g", "a b c d e f g h"]
    result = near_duplicate_components(
        documents(spark, texts),
        SimilarityConfig(width=4, block_shingles=block_shingles),
    )
    assert sorted(map(tuple, result.collect())) == expected_rows(texts, 4)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (-5, text),
        (None, text),
        (7, other_text),
        (8, None),
        (9, None),
        (10, "one text"),
        (10, "another"),
    ]
    docs = documents(
        spark, [(3, replace_words(text, 0, 2)), (4, text), (7, other_text), *expected]
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs))
    assert "cast(key" not in get_physical_plan(deduplicated_df)
    result = deduplicated_df.collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(expected)
    assert preserves_conflicting_columns(result)


def test_empty_table_has_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, small_dir).collect())
    ) == expected_rows(texts, 4)
