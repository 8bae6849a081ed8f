import pytest
from pyspark.sql.functions import col, lit, xxhash64

from courseshelf.llm.syncmers import (
    CHAR_TOKEN_PATTERN,
    WORD_TOKEN_PATTERN,
    SyncmerConfig,
    align_document_pairs,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "k, s, symbol, split",
    [(6, 2, WORD_TOKEN_PATTERN, str.split), (12, 5, CHAR_TOKEN_PATTERN, list)],
)
def test_anchors_are_kmers_whose_smallest_smer_is_first_or_last(
    spark, k, s, symbol, split
):
    text = f"{generate_text(1, 300)} ba ba ba ba ba ba ba ba 🎓 {generate_text(2, 20)}"
    tokens = split(text)
    smers = spark.createDataFrame(
        [tokens[start : start + s] for start in range(len(tokens) - s + 1)]
    )
    smer_hashes = [
        value
        for (value,) in smers.select(xxhash64(*map(xxhash64, smers.columns))).collect()
    ]
    windows = [
        smer_hashes[start : start + k - s + 1] for start in range(len(tokens) - k + 1)
    ]
    expected = [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]

    anchors = (
        fingerprint_documents(documents(spark, [text]), SyncmerConfig(k, s, symbol))
        .first()
        .anchors
    )
    assert [anchor.position for anchor in anchors] == expected
    assert (
        max(later - earlier for earlier, later in zip(expected, expected[1:])) <= k - s
    )
    assert len({anchor.hash for anchor in anchors}) == len(
        {tuple(tokens[start : start + k]) for start in expected}
    )


def test_embedded_passage_has_same_anchors_and_is_aligned(spark):
    passage = generate_text(1, 100)
    texts = [
        passage,
        f"{generate_text(2, 37)} {passage} {generate_text(3, 63)}",
        generate_text(4, 100),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, texts))
    original, embedded, _ = fingerprints_df.orderBy("doc_id").collect()
    assert {(position + 37, value) for position, value in original.anchors} <= set(
        map(tuple, embedded.anchors)
    )
    pairs = spark.createDataFrame(
        [(0, 1), (0, 1), (0, 2), (None, 1)], "doc_id bigint, other_id bigint"
    )
    expected = (
        0,
        1,
        37,
        len(original.anchors),
        original.anchors[0].position,
        original.anchors[-1].position,
    )
    assert align_document_pairs(pairs, fingerprints_df).collect() == [expected]

    similarities = fingerprints_df.orderBy("doc_id").select(
        fingerprint_similarity(col("fingerprint"), lit(original.fingerprint))
    )
    assert [value for (value,) in similarities.collect()] == [
        1,
        pytest.approx(0.5, abs=0.08),
        0,
    ]


def test_aligns_document_present_in_every_pair_on_either_side(spark):
    passage = generate_text(0, 60)
    offsets = range(1, 40)
    fingerprints_df = fingerprint_documents(
        documents(
            spark, [passage, *(f"{generate_text(n, n)} {passage}" for n in offsets)]
        )
    )
    expected = sorted([(0, n, n) for n in offsets] + [(n, 0, -n) for n in offsets])
    pairs = spark.createDataFrame(
        [row[:2] for row in expected], "doc_id bigint, other_id bigint"
    )
    assert (
        sorted(
            row[:3] for row in align_document_pairs(pairs, fingerprints_df).collect()
        )
        == expected
    )


def test_fingerprints_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "two words",
        (3, "two  words"),
        (None, "words two"),
        "漢字" * 9,
        generate_text(1, 200_000),
    ]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, texts)).withColumn("anchors", lit(0))
    )
    rows = fingerprints_df.withColumn(
        "own", fingerprint_similarity(col("fingerprint"), col("fingerprint"))
    ).collect()
    fingerprints = {row.text: row.fingerprint for row in rows}
    assert fingerprints[None] == fingerprints[""] == fingerprints[" \n"] == []
    assert (
        fingerprints["two words"]
        == fingerprints["two  words"]
        != fingerprints["words two"]
    )
    assert len(fingerprints[texts[-1]]) == pytest.approx(200_000 * 2 / 5, rel=0.02)
    assert [row.own for row in rows] == [1] * len(
        texts
    ) and preserves_conflicting_columns(rows)
    assert "Python" not in get_physical_plan(
        fingerprints_df
    ) and "Arrow" not in get_physical_plan(fingerprints_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []
