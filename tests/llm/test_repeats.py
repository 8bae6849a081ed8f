import hashlib
import os
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courseshelf.llm import queries, segments
from courseshelf.llm.repeats import find_repeats, remove_duplicate_substrings
from courseshelf.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def expected_removal_masks(texts, length, keep_first):
    """Return a mask of the bytes to remove for each text, in order, by indexing every window in one dictionary."""
    occurrences_by_window = defaultdict(list)
    for doc_index, data in enumerate(texts):
        for start in range(len(data) - length + 1):
            occurrences_by_window[data[start : start + length]].append(
                (doc_index, start)
            )
    masks = [np.zeros(len(data), bool) for data in texts]
    for occurrences in occurrences_by_window.values():
        for doc_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            masks[doc_index][start : start + length] = True
    return masks


def runs(mask):
    spans = [
        list(group)
        for is_set, group in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(span[0], span[-1] + 1) for span in spans]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=8, max_size=60),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_longest_previous_factors_match_brute_force(symbols, depth, min_length):
    data = bytes(symbols)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[i] for i in suffix_array] == sorted(windows)
    for i, (length, source) in enumerate(
        zip(*longest_previous_factors(suffix_array, lcp, min_length))
    ):
        prefix_lengths = [
            len(os.path.commonprefix([windows[i], earlier])) for earlier in windows[:i]
        ]
        assert length == max([0, *(n for n in prefix_lengths if n >= min_length)])
        assert prefix_lengths[source] == length if length else source == -1


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=5),
    st.integers(1, 9),
    st.integers(3, 50),
)
def test_segments_find_all_repeats_regardless_of_chunk_boundaries(
    texts, length, chunk_size
):
    texts = [text.encode() for text in texts]
    doc_ids = np.arange(len(texts))
    batch = pa.record_batch(
        {
            "doc": doc_ids,
            "variant": doc_ids,
            "start": 0 * doc_ids,
            "data": pa.array(texts),
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "HASHED_WINDOWS", chunk_size)
        spans = next(
            segments.cut_into_segments([batch], length, length // 4 + 1)
        ).to_pylist()
    candidates = [
        {**s, "data": texts[s["doc"]][s["start"] : s["stop"]]}
        for s in spans
        if not s["is_later"]
    ]
    candidates.sort(key=lambda s: (s["anchor"], s["doc"], s["start"]))
    for matches in segments.match_segments(
        [pa.RecordBatch.from_pylist([s]) for s in candidates], length
    ):
        spans += matches.to_pylist()
    for keep_first, flag in ((True, "is_later"), (False, "has_copy")):
        masks = [np.zeros(len(text), bool) for text in texts]
        for span in spans:
            masks[span["doc"]][span["start"] : span["stop"]] |= span[flag]
        assert list(map(runs, masks)) == list(
            map(runs, expected_removal_masks(texts, length, keep_first))
        )


@pytest.mark.parametrize(
    "keep_first, segments_per_anchor", [(True, 3), (False, 3), (True, 1024)]
)
def test_spans_match_brute_force_even_when_anchors_are_split(
    spark, keep_first, segments_per_anchor
):
    passage = generate_text(1, 30)
    short_passage = generate_text(2, 30)[:36]
    texts = [
        f"{generate_text(seed, 9)} {passage[seed % 7 :]} {generate_text(-seed, 9)}"
        for seed in range(3, 25)
    ]
    texts += [
        f"{seed:03}{short_passage}{seed:03} {generate_text(seed, 5)}"
        for seed in range(30, 60)
    ]
    texts += [
        None,
        "",
        "short",
        "a" * 500,
        "ab" * 90,
        "語" * 40,
        "\0" * 41,
        passage,
        passage,
        generate_text(0, 30_000) * 2,
    ]
    rows = (
        find_repeats(documents(spark, texts), 40, keep_first, segments_per_anchor)
        .orderBy("doc_id")
        .collect()
    )
    masks = expected_removal_masks(
        [(text or "").encode() for text in texts], 40, keep_first
    )
    assert [list(map(tuple, row.repeats)) for row in rows] == list(map(runs, masks))


def test_removal_preserves_first_occurrence_multibyte_characters_and_edge_case_rows(
    spark,
):
    shared = "0123456789abcdefghij"
    duplicate_text = "a row that is there twice"
    # The two accented letters share their first UTF-8 byte, so that byte is part of the repeat.
    unchanged = [
        (1, f"{shared}é"),
        (1, "another text"),
        (3, None),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    rows = [(2, f"<{shared}è"), (None, f"{shared}!"), *unchanged]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), 20
    ).collect()
    expected = [(2, "<è"), (None, "!"), *unchanged]
    assert sort_rows(row[:2] for row in result) == sort_rows(expected)
    assert preserves_conflicting_columns(result)


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    texts = [(row["text"] or "").encode() for row in rows]
    expected = [
        (
            row["doc_id"],
            len(data),
            mask.sum(),
            len(runs(mask)),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for row, data, mask in zip(
            rows, texts, expected_removal_masks(texts, 400, keep_first=False)
        )
        for remaining_bytes in [np.frombuffer(data, np.uint8)[~mask]]
    ]
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, small_dir).collect())
    ) == sorted(expected)
    assert any(removed for _, _, removed, _, _ in expected)
