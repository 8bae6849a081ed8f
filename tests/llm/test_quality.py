import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col

from courseshelf.llm import queries
from courseshelf.llm.language_model import LanguageModel
from courseshelf.llm.quality import classify_quality, drop_low_quality
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


class KneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(gram for text in texts for gram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            self.discounts[length] = [
                0,
                *(
                    self.discount(count, Counter(counts.values()))
                    for count in (1, 2, 3)
                ),
            ]
            counts = Counter(gram[1:] for gram in counts)

    @staticmethod
    def discount(count, n):
        if not n[count] or not n[1] + n[2]:
            return count / 2
        estimate = (
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / 255
        counts = self.followers[gram[:-1]]
        discounts = self.discounts[len(gram)]
        backoff = self.probability(gram[1:])
        if not counts:
            return backoff
        count, total_discount = counts.get(gram[-1], 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (count - discounts[min(count, 3)] + total_discount * backoff) / sum(
            counts.values()
        )

    def perplexity(self, text):
        grams = Counter(self.grams(text))
        return math.exp(
            -sum(
                count * math.log(self.probability(gram))
                for gram, count in grams.items()
            )
            / grams.total()
        )


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey([generate_text(seed, 40) for seed in range(9)], 3)
    for context in (b"\xff\xff", b"ba", b"?a", b"??"):
        assert sum(
            model.probability(context + bytes([byte])) for byte in range(255)
        ) == pytest.approx(1)


def test_perplexities_match_reference_for_any_replication_limit(spark):
    trusted = {
        "xx": [generate_text(seed, 60) for seed in range(20)] + ["", None],
        None: ["aaaa ab", "aaaa ab", "b"],
    }
    training_rows = [(0, text, lang) for lang in trusted for text in trusted[lang]]
    model = LanguageModel.train(spark.createDataFrame(training_rows, SCHEMA))
    texts = [
        generate_text(1, 60),
        generate_text(99, 5000),
        "UNSEEN 語 \0",
        "a",
        "",
        None,
    ]
    rows = [
        (doc_id, text, lang)
        for doc_id, text in enumerate(texts)
        for lang in (*trusted, "untrained")
    ]
    rows += [rows[0], (None, "ba ce", "xx")]
    reference = {lang: KneserNey(texts, 5) for lang, texts in trusted.items()}
    expected = {
        (doc_id, lang): (
            pytest.approx(reference[lang].perplexity(text), rel=1e-5)
            if lang in reference
            else None
        )
        for doc_id, text, lang in rows
    }
    for max_replicated in (0, 200, 10**6):
        result = model.perplexities(
            spark.createDataFrame(rows, SCHEMA), max_replicated
        ).collect()
        assert len(result) == len(rows)
        assert {(row.doc_id, row.lang): row.perplexity for row in result} == expected


def test_applies_per_language_thresholds_and_handles_edge_cases(spark):
    good = [(seed, generate_text(seed, 150), "xx") for seed in range(60)]
    good += [(seed, generate_text(seed, 150).upper(), None) for seed in range(60, 120)]
    good += [
        good[1],
        (None, generate_text(500, 150), "xx"),
        (200, "no model for this", "untrained"),
    ]
    bad = [
        (300, generate_text(300, 150).upper(), "xx"),
        (301, generate_text(301, 150), None),
    ]
    bad += [(302, None, "xx"), (None, "#$%" * 9, "xx")]
    trusted = spark.createDataFrame(
        [(None,), (0,), *((seed,) for seed in range(0, 120, 3))], "doc_id bigint"
    )
    docs = with_conflicting_columns(spark.createDataFrame(good + bad, SCHEMA))
    result = drop_low_quality(docs, trusted, order=3).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(good)
    assert preserves_conflicting_columns(result)


def test_duplicate_group_with_a_third_of_rows_does_not_affect_other_predictions(spark):
    # The junk text is synthetic. Each language gets one type of group.
    junk = "$$$ ### !!! " * 20
    groups = {
        "junk": [junk] * 31,
        "similar junk": [f"{junk}{i}" for i in range(31)],
        "fluent junk": [
            f"{'kim ' * 200}{generate_text(seed, 2)}" for seed in range(31)
        ],
        "trusted": [generate_text(0, 150)] * 31,
    }
    texts = [generate_text(seed, 150) for seed in range(60)] + [
        junk,
        generate_text(61, 150).upper(),
    ]
    rows = [
        (doc_id, text, lang) for lang in groups for doc_id, text in enumerate(texts)
    ]
    added = [
        (100 * n + i, text, lang)
        for n, lang in enumerate(groups, 1)
        for i, text in enumerate(groups[lang])
    ]
    trusted_ids = [
        *range(0, 60, 3),
        *(doc_id for doc_id, _, lang in added if lang == "trusted"),
    ]
    trusted = spark.createDataFrame(
        [(doc_id,) for doc_id in trusted_ids], "doc_id bigint"
    )
    before, after = (
        classify_quality(
            spark.createDataFrame(input_rows, SCHEMA), trusted, order=3
        ).collect()
        for input_rows in (rows, rows + added + added[-1:])
    )
    assert sort_rows(row for row in after if row.doc_id < len(texts)) == sort_rows(
        before
    )
    assert not any(row.keep for row in before if row.doc_id >= 60)
    assert not any(
        row.keep
        for row in after
        if row.doc_id >= 60 and row.lang in ("junk", "similar junk")
    )


def test_computes_held_out_threshold_from_one_or_two_trusted_texts(spark):
    first = generate_text(1, 150)
    second = generate_text(2, 150)
    folds = {
        "one": (first[: len(first) // 2], first[len(first) // 2 :]),
        "two": (first, second),
    }
    docs = spark.createDataFrame(
        [(1, first, "one"), (2, first, "two"), (3, second, "two")], SCHEMA
    )
    thresholds = {
        row.lang: row.max_perplexity
        for row in classify_quality(docs, docs, order=3).collect()
    }
    assert thresholds == {
        lang: pytest.approx(
            max(KneserNey([a], 3).perplexity(b), KneserNey([b], 3).perplexity(a)),
            rel=2e-3,
        )
        for lang, (a, b) in folds.items()
    }


def test_empty_input_returns_no_predictions(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert classify_quality(empty_df, empty_df, order=2).collect() == []


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    predictions = classify_quality(
        docs, queries.read_trusted_ids(spark, sample_dir).filter(~is_held_out)
    )
    eval_df = predictions.join(labels, "doc_id").filter(
        is_held_out | (col("quality") == 0)
    )
    keep_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97
    assert keep_rates[0] <= 0.4
