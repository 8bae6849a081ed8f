"""Detect benchmark contamination in documents with an Aho-Corasick automaton, in a single scan of each text.

Texts are normalised and split into words: A-Z is lower-cased, and any non-alphanumeric ASCII character is a separator.
The automaton holds every sliding window of words from every test question and answer. Matches are mapped back to
character offsets in the original text, so they can be displayed or removed. The scan itself needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from courseshelf.functions.keys import digest
from courseshelf.llm.columns import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    unique_column_name,
    to_utf8_bytes,
)
from courseshelf.operators.skew import lookup_join, repartition_if_small
from courseshelf.scratch import stage

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. The trie needs several hundred times as much memory.
MAX_AUTOMATON_BYTES = 2**20
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

MATCHES_SCHEMA = (
    f"n_words bigint, words {SPANS_TYPE}, characters {SPANS_TYPE}, items array<string>"
)
_ARRAY_FIELDS = ("words", "characters", "items")
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _SPANS_ARROW_TYPE,
        "characters": _SPANS_ARROW_TYPE,
        "items": pa.list_(pa.string()),
    }
)


def _to_automaton_input(words: Sequence[bytes]) -> str:
    """Join words into a string with one character per byte. The outer spaces restrict matches to whole words."""
    return f" {b' '.join(words).decode('latin-1')} "


class WindowMatcher:
    """Aho-Corasick matcher over the word windows of ``(item id, UTF-8 text)`` pairs."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._owners: list[set[str]] = []
        lengths = []
        for item_id, text in items:
            words = text.translate(BYTE_NORMALIZATION_TABLE).split()
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                key = _to_automaton_input(words[start : start + length])
                if key not in self._automaton:
                    self._automaton.add_word(key, len(lengths))
                    self._owners.append(set())
                    lengths.append(length)
                if item_id is not None:
                    self._owners[self._automaton.get(key)].add(item_id)
        self._lengths = np.array(lengths)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Return a ``MATCHES_SCHEMA`` record with a word span and a character span for each match in ``text``."""
        normalized = text.translate(BYTE_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = (
            list(self._automaton.iter(_to_automaton_input(words)))
            if self._owners
            else []
        )
        if not matches:
            return {"n_words": len(words), "words": [], "characters": [], "items": []}
        match_ends, window_ids = np.array(matches).T
        word_boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(normalized, np.uint8) != 0x20, prepend=False, append=False
            )
        )
        word_starts = word_boundaries[::2]
        word_stops = word_boundaries[1::2]
        stops = np.searchsorted(np.cumsum(word_stops - word_starts + 1), match_ends) + 1
        starts = stops - self._lengths[window_ids]
        byte_to_char_offset = np.append(
            0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        )
        char_starts = byte_to_char_offset[word_starts[starts]]
        char_stops = byte_to_char_offset[word_stops[stops - 1]]
        return {
            "n_words": len(words),
            "words": list(zip(starts.tolist(), stops.tolist())),
            "characters": list(zip(char_starts.tolist(), char_stops.tolist())),
            "items": sorted(
                set().union(
                    *(self._owners[window_id] for window_id in np.unique(window_ids))
                )
            ),
        }


def _match_benchmark_items(items: DataFrame, window: int, text: Column) -> Column:
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [(item_id, bytes(data)) for item_id, data in items.collect()]
    )

    @arrow_udf(MATCHES_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = WindowMatcher(broadcast_items.value, window)
        for texts in batches:
            yield pa.array(
                [matcher.scan(value.as_py()) for value in texts], _MATCHES_ARROW_TYPE
            )

    return scan(text)


def _with_matches(
    docs: DataFrame, scans: Iterator[Column], output_col: str
) -> DataFrame:
    """Add the combined matches of all ``scans`` as ``output_col``.

    Only one automaton is in memory at a time, and only hits are staged between scans.
    """
    inline_scan = next(scans)
    key_col, salt_col, staged_col = (
        unique_column_name(docs, column) for column in ("text_key", "spread", "stored")
    )
    keyed_docs = docs.withColumn(key_col, unhex(sha2(to_utf8_bytes("text"), 256)))
    hits = [
        stage(
            keyed_docs.select(key_col, scan.alias("found")).filter(
                size("found.words") > 0
            )
        )
        for scan in scans
    ]
    if not hits:
        return docs.withColumn(output_col, inline_scan)

    # Duplicate texts have identical matches, so each set holds at most one element per scan.
    hits_by_text = (
        reduce(DataFrame.union, hits)
        .groupBy(key_col)
        .agg(collect_set("found").alias(staged_col))
    )
    joined = lookup_join(
        keyed_docs.withColumn(salt_col, digest(struct("*"))),
        hits_by_text,
        [key_col],
        salt_col,
        "left",
    )

    matches = col(output_col)
    staged_matches = col(staged_col)
    arrays = (
        concat(matches[field], coalesce(flatten(staged_matches[field]), array())).alias(
            field
        )
        for field in _ARRAY_FIELDS
    )
    combined = struct(matches["n_words"].alias("n_words"), *arrays)
    return (
        joined.withColumn(output_col, inline_scan)
        .withColumn(output_col, combined)
        .drop(key_col, salt_col, staged_col)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row of ``docs``.

    ``benchmark`` has an ``item_id`` and the ``item_texts`` columns, such as a question and an answer. A text shorter
    than ``window`` words forms a single window, and a text without words is ignored. ``n_hit`` counts the document's
    words covered by any match, and ``hit_spans`` are their code point offsets in the original text. ``item_ids`` are
    distinct and sorted as strings; an item with a null id still matches but is not listed. Duplicate documents are
    preserved.

    The benchmark's size is checked before it is broadcast. If it exceeds ``automaton_bytes``, it is hash-partitioned
    into shards of about that size and the documents are scanned once per shard, with the same result. The hits of
    those scans are joined back at the end, which shuffles the documents once if there are too many hits to broadcast.
    """
    texts = explode(array(*(to_utf8_bytes(name) for name in item_texts)))
    items = benchmark.select(col("item_id").cast("string"), texts.alias("data")).filter(
        F.length("data") > 0
    )
    total_bytes = items.agg(
        F.sum(F.length("data") + F.length(to_utf8_bytes("item_id")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    shard_id = pmod(xxhash64("item_id", "data"), lit(num_shards))
    scans = (
        _match_benchmark_items(
            items.filter(shard_id == shard), window, to_utf8_bytes("text")
        )
        for shard in range(num_shards)
    )

    matches_col = unique_column_name(docs, "findings")
    matches = col(matches_col)
    scanned = _with_matches(repartition_if_small(docs), scans, matches_col)
    output_columns = {
        "n_words": matches["n_words"],
        "n_hit": total_span_length(merge_spans(matches["words"])),
        "hit_spans": merge_spans(matches["characters"]),
        "item_ids": sort_array(array_distinct(matches["items"])),
        "contaminated": size(matches["words"]) > 0,
    }
    return scanned.withColumns(output_columns).drop(matches_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    rows = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(rows, benchmark, **options)
        .filter(~col("contaminated"))
        .select("row.*")
    )
