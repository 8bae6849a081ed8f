import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover, Tokenizer

from courseshelf.operators.features import (
    build_text,
    english_stop_words,
    fit_vectors,
    remove_stop_words,
    tokenize,
    vectorize,
    with_term_bucket,
)
from courseshelf.sources.inputs import Inputs
from tests.helpers import entry, evaluate_expression, make_df, collect_rows, values


def test_tokenize_and_remove_stop_words(spark):
    texts = ["", " ", "a  b ", " the the, the"]
    assert evaluate_expression(spark, tokenize, texts) == [
        [""],
        [],
        ["a", "", "b"],
        ["", "the", "the,", "the"],
    ]
    terms = evaluate_expression(
        spark, lambda text: remove_stop_words(tokenize(text), ["A", "the"]), texts
    )
    assert terms == [[""], [], ["", "b"], ["", "the,"]]
    assert evaluate_expression(
        spark, lambda text: remove_stop_words(tokenize(text), []), ["a b"]
    ) == [["a", "b"]]


def test_buckets_match_standard_murmur_hash(spark):
    expected = {
        "": 348,
        "a": 611,
        "data": 991,
        "learning": 144,
        "é": 671,
        "δεδομένα": 218,
    }
    terms = spark.createDataFrame([(term,) for term in expected], "term string")
    assert dict(values(with_term_bucket(terms), "term", "bucket")) == expected


def test_tfidf_weights_for_small_corpus(spark):
    titles = ["data spark spark", "data spark python", "data learning", "the"]
    vectors, idf_model = fit_vectors(
        make_df(spark, [entry(*pair) for pair in enumerate(titles)]),
        english_stop_words(),
    )
    assert idf_model.entry_count == 4
    assert [idf_model.idf[bucket] for bucket in (991, 502, 125)] == pytest.approx(
        [0.223144, 0.510826, 0.916291], abs=1e-6
    )
    assert [
        sum(np.square(weights)) for _, weights in values(vectors, "id", "weights")
    ] == pytest.approx([1, 1, 1, 0])


def test_bucket_present_in_every_entry_has_zero_weight(spark):
    assert values(
        vectorize(make_df(spark, [entry(1, "same"), entry(2, "same")]), []), "weights"
    ) == [[0.0], [0.0]]


def test_vectors_match_mllib_pipeline(spark, awkward_dir):
    catalog = Inputs(spark, awkward_dir).catalog()
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=1024),
        IDF(inputCol="counts", outputCol="raw"),
        Normalizer(inputCol="raw", outputCol="unit"),
    ]
    texts = catalog.select("id", build_text().alias("text"))
    expected = dict(
        Pipeline(stages=stages)
        .fit(texts)
        .transform(texts)
        .select("id", "unit")
        .collect()
    )
    for row in collect_rows(vectorize(catalog, english_stop_words())):
        vector = expected.pop(row["id"])
        assert row["buckets"] == list(vector.indices)
        assert row["weights"] == pytest.approx(list(vector.values), abs=1e-12)
    assert not expected
