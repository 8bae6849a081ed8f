"""Executor-side code for ``language_model``: count byte n-grams and sum the weights of the frequent ones.

An n-gram is encoded as an integer: a leading 1 followed by its bytes, so the empty n-gram is 1. Texts are padded with
two byte values that never occur in UTF-8. An n-gram's key in the model is its encoding XOR a hash of the language.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courseshelf.llm.batches import get_bytes_and_offsets

BEGIN, END = 0xFF, 0xFE
MAX_ORDER = 7
MAX_POSITIONS_PER_CHUNK = 2**20
# Size in bits of the Bloom filter of rare n-grams (a prime).
FILTER_BITS = 2**26 - 5


class BroadcastModel(NamedTuple):
    """The part of a model that is broadcast to every task. Its size is bounded regardless of the model's size.

    ``keys`` (sorted) and ``weights`` hold the most frequent n-grams. ``rare`` is a single-hash Bloom filter of the
    rest, which lets most unseen n-grams skip the join with the full model.
    """

    keys: np.ndarray
    weights: np.ndarray
    rare: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of ``keys`` (0 if absent) and a mask of absent keys that may be in the full model."""
        indices = np.searchsorted(self.keys, keys)
        is_found = np.append(self.keys, 0)[indices] == keys
        word_indices, bit_offsets = np.divmod(keys % FILTER_BITS, 64)
        return (
            np.append(self.weights, 0)[indices] * is_found,
            (self.rare[word_indices] >> bit_offsets & 1).astype(bool) & ~is_found,
        )


class _NgramChunk(NamedTuple):
    """Consecutive n-gram positions in one language, each with its batch row and dictionary index into ``grams``."""

    language: int
    rows: np.ndarray
    codes: np.ndarray
    grams: np.ndarray


def _iter_ngram_chunks(batch: pa.RecordBatch, order: int) -> Iterator[_NgramChunk]:
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        language_rows = np.flatnonzero(languages == language).astype(np.int32)
        data, offsets = get_bytes_and_offsets(batch["padded"].take(language_rows))
        for start in range(0, len(data), MAX_POSITIONS_PER_CHUNK):
            count = min(MAX_POSITIONS_PER_CHUNK, len(data) - start)
            chunk = np.append(
                data[start : start + count + order], np.zeros(8, np.uint8)
            )
            packed = np.ndarray(count, ">u8", chunk, strides=1) >> np.uint64(
                64 - 8 * order
            )
            is_within_text = np.ones(count, bool)
            crossing_positions = (
                offsets[:, None] - np.arange(1, order) - start
            ).ravel()
            is_within_text[
                crossing_positions[
                    (crossing_positions >= 0) & (crossing_positions < count)
                ]
            ] = False
            rows = np.repeat(
                language_rows, np.diff(np.clip(offsets - start, 0, count))
            )[is_within_text]
            encoded = pc.dictionary_encode(packed[is_within_text].view(np.int64))
            yield _NgramChunk(
                language,
                rows,
                encoded.indices.to_numpy(),
                encoded.dictionary.to_numpy() | 1 << 8 * order,
            )


def count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts (``language``, ``gram``, ``uses``) from rows of ``language`` and ``padded`` text."""
    for batch in batches:
        for chunk in _iter_ngram_chunks(batch, order):
            language = np.full(len(chunk.grams), chunk.language)
            yield pa.record_batch(
                {
                    "language": language,
                    "gram": chunk.grams,
                    "uses": np.bincount(chunk.codes),
                }
            )


def weigh_grams(
    batches: Iterable[pa.RecordBatch], order: int, broadcast_model: BroadcastModel
) -> Iterator[pa.RecordBatch]:
    """Yield each document's log-probability terms from rows of ``document``, ``language`` and ``padded`` text.

    Each document gets one row with the sum of its broadcast weights (``settled``) and its number of predicted
    ``symbols``. Each of its rare n-grams gets a row with ``key`` and ``uses``, to be joined with the full model.
    """

    def make_terms_batch(documents: pa.Array, **columns: np.ndarray) -> pa.RecordBatch:
        defaults = dict.fromkeys(
            ("key", "uses", "settled", "symbols"), np.zeros(len(documents), np.int64)
        )
        return pa.record_batch({"document": documents, **defaults, **columns})

    for batch in batches:
        weight_sums = np.zeros(batch.num_rows, np.int64)
        for chunk in _iter_ngram_chunks(batch, order):
            leading_ones = 1 << 8 * np.arange(order + 1)
            keys = (chunk.grams[:, None] % leading_ones + leading_ones) ^ chunk.language
            distinct_keys, key_codes = np.unique(keys, return_inverse=True)
            weights, is_rare = (
                result[key_codes] for result in broadcast_model.look_up(distinct_keys)
            )
            np.add.at(weight_sums, chunk.rows, weights.sum(axis=1)[chunk.codes])

            needs_join = is_rare.any(axis=1)[chunk.codes]
            codes = chunk.codes[needs_join]
            rows = chunk.rows[needs_join].astype(np.int64)
            pairs = (rows[:, None] * len(distinct_keys) + key_codes[codes])[
                is_rare[codes]
            ]
            pairs, counts = np.unique(pairs, return_counts=True)
            rows, rare_key_codes = np.divmod(pairs, len(distinct_keys))
            yield make_terms_batch(
                batch["document"].take(rows),
                key=distinct_keys[rare_key_codes],
                uses=counts,
            )
        symbol_counts = (
            pc.binary_length(batch["padded"]).to_numpy().astype(np.int64) - order
        )
        yield make_terms_batch(
            batch["document"], settled=weight_sums, symbols=symbol_counts
        )
