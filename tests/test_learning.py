"""Test the models against dense NumPy on the same vectors and against synthetic texts with known themes."""

import random
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from courseshelf.learning.categories import predict_categories
from courseshelf.learning.clusters import cluster_entries
from courseshelf.learning.topics import extract_topics
from courseshelf.operators.features import vectorize
from courseshelf.plans.features_sql import COURSE_VECTORS
from tests.helpers import (
    assert_same_rows,
    entry,
    make_df,
    hex_id,
    random_vectors,
    collect_rows,
    run_sql,
    values,
    make_vector_df,
)

THEMES = ["sea", "soil", "star", "song"]


@pytest.fixture(scope="module")
def vector_of(sample_dir):
    vectors = {
        entry_id: np.zeros(1024)
        for entry_id in values(run_sql(sample_dir, "FROM courses"), "id")
    }
    for row in collect_rows(run_sql(sample_dir, COURSE_VECTORS)):
        vectors[row["id"]][row["bucket"]] = row["weight"]
    return vectors


def get_theme(entry_id):
    return THEMES[int(entry_id, 16) % len(THEMES)]


@pytest.fixture(scope="module")
def themed(spark):
    """Build entries whose titles sample eight words from one theme's 26-word vocabulary.

    Every seventh entry is unlabeled, and the last entry has no text.
    """
    rng, rows = random.Random(2), []
    for n in range(400):
        theme = THEMES[n % len(THEMES)]
        words = [
            theme + letter for letter in rng.sample("abcdefghijklmnopqrstuvwxyz", 8)
        ]
        rows.append(
            entry(
                n,
                " ".join(words),
                category=theme if n % 7 else [None, "", "General"][n % 3],
            )
        )
    return make_df(spark, [*rows, entry(400, None, category=None)])


def test_clustering_is_independent_of_partitioning_and_allows_fewer_than_k_clusters(
    spark,
):
    vectors = make_vector_df(spark, random_vectors(40))
    assert_same_rows(
        *(
            cluster_entries(vectors.repartition(num_partitions), k=3)
            for num_partitions in (1, 5)
        )
    )
    assert values(
        cluster_entries(vectors.filter("id < 2")), "cluster_id", "cluster_size"
    ) == [(0, 1), (1, 1)]


def test_predicts_categories_without_training_on_holdout_labels(themed):
    vectors = vectorize(themed, [], keep=["category", "link"])
    predictions, accuracy = predict_categories(vectors)
    *with_text, without_text = values(predictions, "id", "role", "predicted_category")
    assert accuracy == 1
    assert {role for _, role, _ in with_text} == {"held_out", "unlabeled"}
    assert all(predicted == get_theme(entry_id) for entry_id, _, predicted in with_text)
    assert without_text[2] in THEMES

    untrained_predictions, accuracy = predict_categories(
        vectors.join(predictions, "id", "left_semi")
    )
    assert (set(values(untrained_predictions, "predicted_category")), accuracy) == (
        {None},
        0,
    )


def test_topic_model_recovers_known_themes(themed):
    rows = collect_rows(extract_topics(themed, [], topics=8))
    assert [row["id"] for row in rows if row["topic"] is None] == [hex_id(400)]
    total_shares, theme_shares = Counter(), Counter()
    for row in (row for row in rows if row["topic"] is not None):
        total_shares[row["id"]] += row["share"]
        matches_theme = [
            term[:-1] == get_theme(row["id"]) for term in row["leading_terms"]
        ]
        theme_shares[row["id"]] += row["share"] * np.mean(matches_theme)
    assert list(total_shares.values()) == pytest.approx([1] * 400)
    assert theme_shares.total() / total_shares.total() > 0.9
