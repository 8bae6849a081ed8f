import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from courseshelf.llm import queries, token_counts
from courseshelf.llm.batches import slice_by_size
from courseshelf.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

VOCABULARY_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]
TEXT_FRAGMENTS = [
    *"      \n\t\r\x1c\x85\xa0 　▁́Σİß語🎓'.1\0",
    "the",
    "'s",
    "e",
    "<|endoftext|>",
    "<s>",
]


def vocabulary_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def whole_length():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(VOCABULARY_FILES[0])))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_piecewise_counts_match_full_text_encoding(name):
    rng = random.Random(1)
    get_lengths = Vocabulary.from_file(vocabulary_file(name)).load()
    batch_sizes = []
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ] + [generate_text(1, 50_000), ""]

    def get_lengths_spy(batch):
        batch_sizes.append(sum(len(text.encode()) for text in batch))
        return get_lengths(batch)

    counter = TokenCounter(get_lengths_spy)
    assert counter.count(pa.array(texts)).tolist() == get_lengths(texts)
    assert max(batch_sizes) <= token_counts.ENCODER_BATCH_BYTES
    for small_batch in ([], [""], ["", ""], [" "], ["a "], ["a", " b"]):
        assert counter.count(
            pa.array(small_batch, pa.string())
        ).tolist() == get_lengths(small_batch)


def test_does_not_split_text_when_tokenizer_merges_across_spaces():
    counter = TokenCounter(
        lambda texts: [len(text.replace("of the", "#")) for text in texts]
    )
    assert counter.count(pa.array(["most of the day"])).tolist() == [10]


def test_splits_long_text_without_spaces_on_line_breaks(whole_length):
    get_lengths = Vocabulary.from_file(vocabulary_file(VOCABULARY_FILES[0])).load()
    max_lengths = []

    def get_lengths_spy(batch):
        max_lengths.append(max(map(len, batch)))
        return get_lengths(batch)

    text = "\n".join(f"第{line_no}行。" for line_no in range(20_000))
    assert TokenCounter(get_lengths_spy).count(pa.array([text])).tolist() == [
        whole_length(text)
    ]
    assert max(max_lengths) < 100


def test_splits_only_on_spaces_when_tokenizer_merges_line_breaks():
    counter = TokenCounter(
        lambda texts: [len(text.replace(".\n", "#")) for text in texts]
    )
    assert counter.count(pa.array(["a b.\nc"])).tolist() == [5]


def test_batches_are_balanced_by_bytes():
    sizes = np.array([4, 6, 25, 0, 9, 2])
    assert list(slice_by_size(sizes, 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_counts_tokens_in_edge_case_rows(spark, whole_length):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> x"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(1, 100_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    vocabulary = Vocabulary.from_file(vocabulary_file(VOCABULARY_FILES[0]))
    result = count_tokens(docs, vocabulary).collect()
    expected = [(doc_id, whole_length(text)) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.n_tokens) for row in result) == sort_rows(
        expected
    )
    assert preserves_conflicting_columns(result)
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_token_counts_query_matches_tokenizers_library(spark, small_dir, whole_length):
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), n_tokens, n_tokens > 2048)
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
        for n_tokens in [whole_length(row["text"])]
    ]
    assert sort_rows(
        queries.document_token_counts(spark, small_dir).collect()
    ) == sort_rows(expected)
