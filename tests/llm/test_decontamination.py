import hashlib
import re
import string

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseshelf.llm import queries
from courseshelf.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    find_contamination,
)
from courseshelf.operators import skew
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def occurrences(text, items, window):
    """Return ``(item_id, start, stop)`` for every benchmark n-gram found in ``text``, using word offsets."""
    words = [word[0] for word in find_words(text)]
    matches = []
    for item_id, item_text in items:
        item_words = [word[0] for word in find_words(item_text)]
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        matches += [
            (item_id, i, i + n)
            for i in range(len(words))
            if tuple(words[i : i + n]) in ngrams
        ]
    return matches


@settings(deadline=None, max_examples=300)
@given(
    st.text("aAbÉ🎓\xa0  ,\0", max_size=30),
    st.lists(st.text("aAbÉ  _", max_size=9), max_size=4),
    st.integers(1, 3),
)
def test_automaton_matches_brute_force(text, item_texts, window):
    items = [(str(index), item) for index, item in enumerate(item_texts)]
    result = WindowMatcher(
        [(item_id, item.encode()) for item_id, item in items], window
    ).scan(text.encode())
    words = find_words(text)
    expected = occurrences(text, items, window)
    assert (result["n_words"], set(result["items"])) == (
        len(words),
        {item_id for item_id, *_ in expected},
    )
    assert set(result["words"]) == {(start, stop) for _, start, stop in expected}
    assert set(result["characters"]) == {
        (words[start].start(), words[stop - 1].end()) for _, start, stop in expected
    }


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 30], ids=["one_automaton", "several"]
)
def test_detects_questions_and_answers_in_edge_case_rows(spark, automaton_bytes):
    # Synthetic benchmark items.
    items = [
        (9, "Which river is the longest?", "Forty two"),
        (10, "river is the", None),
    ]
    items += [(None, "", "secret"), (11, "?", "")]
    benchmark = spark.createDataFrame(
        items * 2, "item_id bigint, question string, answer string"
    )
    options = {
        "item_texts": ["question", "answer"],
        "window": 3,
        "automaton_bytes": automaton_bytes,
    }
    clean_rows = [
        (3, None),
        (4, ""),
        (None, "forty twofold secrets"),
        (5, "é"),
        (5, "é"),
    ]
    contaminated_rows = [
        (0, "🎓é: WHICH river,  is the... widest? forty-two"),
        (1, f"{generate_text(1, 200_000)} Secret"),
    ]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))

    first, second = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .orderBy("doc_id")
        .collect()
    )
    assert (first.n_words, first.n_hit, first.item_ids) == (8, 6, ["10", "9"])
    assert [first.text[start:stop] for start, stop in first.hit_spans] == [
        "WHICH river,  is the",
        "forty-two",
    ]
    assert (second.n_words, second.n_hit, second.item_ids) == (200_001, 1, [])
    result = drop_contaminated(docs, benchmark, **options).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(
        clean_rows
    ) and preserves_conflicting_columns([first, *result])


def test_result_is_unchanged_when_hits_exceed_broadcast_threshold(spark, monkeypatch):
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(6)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    contaminated_text = " and ".join(text for _, text in items)
    docs = documents(
        spark,
        [
            *[contaminated_text] * 30,
            (0, contaminated_text),
            (None, items[0][1]),
            generate_text(9, 12),
            None,
        ],
    )
    expected = find_contamination(docs, benchmark).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert sort_rows(
        find_contamination(docs, benchmark, automaton_bytes=150).collect()
    ) == sort_rows(expected)


def test_handles_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "text")], "item_id bigint, text string")
    assert (
        drop_contaminated(documents(spark, ["text"]), benchmark.limit(0)).count() == 1
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_benchmark_overlap_query_matches_brute_force(spark, small_dir):
    items = [
        (str(row["item_id"]), row["text"])
        for row in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        matches = occurrences(row["text"], items, 10)
        hit_positions = {i for _, *span in matches for i in range(*span)}
        item_ids = sorted({item_id for item_id, *_ in matches})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(find_words(row["text"])),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert sort_rows(
        queries.benchmark_overlap(spark, small_dir).collect()
    ) == sort_rows(expected)
    assert any(contaminated for *_, contaminated in expected)
