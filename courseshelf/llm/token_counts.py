"""Exact token counts for a published tokenizer, without returning the tokens to Spark.

Texts are split before single spaces, which tokenizers do not merge across, and before single line breaks, which covers
scripts written without spaces. This bounds encoder memory on very long texts and lets duplicate segments in a batch be
encoded once. Each tokenizer is probed at load time for a split strategy that preserves its counts; if there is none,
texts are encoded unsplit.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from courseshelf.llm.batches import slice_by_size, get_bytes_and_offsets
from courseshelf.llm.columns import text_or_empty
from courseshelf.operators.skew import repartition_if_small

MAX_VOCABULARY_BYTES = 128 * 2**20
# Batch sizes for splitting texts into segments and for a single encoder call.
TEXT_BATCH_BYTES = 32 * 2**20
ENCODER_BATCH_BYTES = 64 * 2**10
# GPT-2's pre-tokenization pattern, the default for rank files, which do not include one.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPACE, LINE_BREAK = 0x20, 0x0A
# (delimiter bytes, leading characters to strip from each segment after the first), finest split first. A tokenizer
# that adds a prefix space to every input needs the segment's own leading space stripped.
SPLIT_STRATEGIES = [((SPACE, LINE_BREAK), 0), ((SPACE,), 0), ((SPACE,), 1)]
# UTF-8 lead bytes of the non-ASCII whitespace characters, and the last byte of SentencePiece's space marker.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
SPACE_MARK_END = 0x81
PROBE_TEXTS = [
    "one of the cats sat in a hat , it 's 12 34 !",
    " a  b\n c \td é ß 中 文 x. (y) - z ",
    "I a m",
    *(f"x{end}\n{start}y" for end in "a1.,:;)}>。" for start in "aT/中"),
]

TokenLengthsFn = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ``.json`` for tokenizers, ``.model`` for SentencePiece or ``.tiktoken`` for BPE ranks."""

    suffix: str
    content: bytes
    pattern: str = GPT2_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = GPT2_PATTERN) -> "Vocabulary":
        """Read the file on the driver. Its content is sent to the executors, so they need no local copy."""
        path = Path(path)
        if path.suffix not in (".json", ".model", ".tiktoken"):
            raise ValueError(f"Unknown kind of tokenizer file: {path.name}")
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path.name} is too large to send to every executor")
        return cls(path.suffix, path.read_bytes(), pattern)

    def load(self) -> TokenLengthsFn:
        """Return a function that counts tokens for a batch of texts. Imports only the library this format needs."""
        if self.suffix == ".json":
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda texts: list(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )
        if self.suffix == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        from tiktoken import Encoding

        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda texts: [len(encoding.encode_ordinary(text)) for text in texts]


def split_at_safe_boundaries(
    texts: pa.Array, delimiters: tuple[int, ...] = (SPACE,)
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Split texts before each of the ``delimiters`` that occurs between two non-whitespace characters.

    Returns each text's first segment, all remaining segments with their leading delimiter, and the n + 1 offsets that
    map the remaining segments to their texts.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (
        np.isin(data[1:-1], np.uint8(delimiters), kind="sort")
        & (data[:-2] > SPACE)
        & (data[2:] > SPACE)
    )
    is_split[offsets] = is_split[offsets - 1] = False
    splits = np.flatnonzero(is_split)
    splits = splits[
        (data[splits - 1] != SPACE_MARK_END)
        & ~np.isin(data[splits + 1], WIDE_SPACE_LEADS)
    ]
    split_offsets = np.searchsorted(splits, offsets)
    bounds = np.insert(splits, split_offsets, offsets)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    is_first = np.insert(np.zeros(len(splits), bool), split_offsets[:-1], True)
    return segments.filter(is_first), segments.filter(~is_first), split_offsets


class TokenCounter:
    """Counts tokens in Arrow string arrays within a single task."""

    def __init__(self, lengths: TokenLengthsFn):
        self._lengths = lengths
        probes = pa.array(PROBE_TEXTS)
        safe_strategies = (
            s
            for s in SPLIT_STRATEGIES
            if np.array_equal(self._by_pieces(probes, *s), self._encode(probes))
        )
        self._cut = next(safe_strategies, None)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if self._cut is None:
            return self._encode(texts)
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), TEXT_BATCH_BYTES
        ):
            counts[batch_slice] = self._by_pieces(texts[batch_slice], *self._cut)
        return counts

    def _by_pieces(
        self, texts: pa.Array, delimiters: tuple[int, ...], strip_len: int
    ) -> np.ndarray:
        first, rest, offsets = split_at_safe_boundaries(texts, delimiters)
        dict_array = pc.dictionary_encode(rest)
        lengths = self._encode(
            pc.utf8_replace_slice(dict_array.dictionary, 0, strip_len, "")
        )[dict_array.indices.to_numpy()]
        return self._encode(first) + np.diff(np.append(0, np.cumsum(lengths))[offsets])

    def _encode(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), ENCODER_BATCH_BYTES
        ):
            counts[batch_slice] = self._lengths(texts[batch_slice].to_pylist())
        return counts


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added special tokens, truncation or padding.

    Rows are counted independently, so duplicates are kept. A null or empty text has 0 tokens.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.suffix, vocabulary.content, vocabulary.pattern)
    )

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or TokenCounter(Vocabulary(*vocab_broadcast.value).load())
            yield pa.array(counter.count(texts))

    return repartition_if_small(docs).withColumn(
        "n_tokens", token_count(text_or_empty(text_col))
    )
