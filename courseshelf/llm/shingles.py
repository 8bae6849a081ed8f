"""Executor-side functions for ``near_duplicates``: build shingle sets, compute signatures and cluster each block."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from courseshelf.llm.batches import slice_by_size, find_group_boundaries, mix_hash64

TEXT_BATCH_BYTES = 2 * 2**20
SIGNED_SHINGLES = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words has one shingle, or none if it is blank.
    """
    for batch_slice in slice_by_size(
        pc.binary_length(texts).to_numpy(), TEXT_BATCH_BYTES
    ):
        trimmed = pc.ascii_trim_whitespace(texts[batch_slice])
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
        encoded = pc.dictionary_encode(word_lists.flatten().cast(pa.large_binary()))
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        hashes_by_text = np.split(
            vocab_hashes[encoded.indices.to_numpy()],
            word_lists.offsets.to_numpy()[1:-1],
        )
        for word_hashes, n_bytes in zip(
            hashes_by_text, pc.binary_length(trimmed).to_numpy()
        ):
            n_shingles = max(len(word_hashes) - width + 1, 1) if n_bytes else 0
            shingles = word_hashes[:n_shingles]
            for offset in range(1, min(width, len(word_hashes))):
                shingles = (
                    mix_hash64(shingles) + word_hashes[offset : offset + n_shingles]
                )
            shingles = np.sort(shingles)
            yield shingles[find_group_boundaries(shingles)[:-1]]


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hashing (Ji et al., ICDM 2013): each permutation yields two values, the set's minimum and maximum.

    Each value matches between two sets with probability equal to their Jaccard similarity, so it needs half the
    permutations of MinHash for as many unbiased values, with slightly lower variance. Minima and maxima go into
    different bands.
    """

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def finding(
        cls, similarity: float, miss_rate: float = 1e-6, rows: int = 5, seed: int = 0
    ) -> "MinMaxHashing":
        """Create a hasher with enough bands for a false negative rate of at most ``miss_rate`` at ``similarity``."""
        bands = (
            math.log(miss_rate) / math.log1p(-(similarity**rows))
            if similarity < 1
            else 1
        )
        return cls(2 * math.ceil(bands / 2), rows, seed)

    @cached_property
    def _constants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            2**32, size=(2, self.bands * self.rows // 2, 1), dtype=np.uint32
        )
        return (
            multipliers | 1,
            increments,
            rng.integers(2**64, size=(self.bands, self.rows), dtype=np.uint64),
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set: the minimum of each permutation, followed by the maxima."""
        multipliers, increments, _ = self._constants
        minima, maxima = [], []
        for start in range(0, len(shingles), SIGNED_SHINGLES):
            permuted = multipliers * shingles[start : start + SIGNED_SHINGLES].astype(
                np.uint32
            )
            permuted += increments
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        return (
            (
                self.signature(shingles).reshape(self.bands, self.rows)
                * self._constants[2]
            )
            .sum(axis=1)
            .view(np.int64)
        )


def cluster_similar_sets(
    sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum label in each set's component, linking sets with Jaccard similarity of at least ``percent``.

    Sets with the same label are already connected and are not compared, so a block of near duplicates takes one pass.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
    shared_ids = np.split(shingle_ids[is_shared], np.cumsum(n_shared)[:-1])

    def meets_threshold(
        overlap: np.ndarray, current: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= percent * (sizes[current] + sizes[others] - overlap)

    labels = labels.copy()
    in_current_set = np.zeros(len(counts), bool)
    candidates = np.flatnonzero(100 * n_shared >= percent * sizes)
    for next_index, current in enumerate(candidates[:-1], 1):
        others = candidates[next_index:][
            labels[candidates[next_index:]] != labels[current]
        ]
        others = others[
            meets_threshold(
                np.minimum(n_shared[others], n_shared[current]), current, others
            )
        ]
        if not len(others):
            continue
        in_current_set[shared_ids[current]] = True
        hits = in_current_set[
            np.concatenate([shared_ids[other] for other in others.tolist()])
        ]
        in_current_set[shared_ids[current]] = False
        overlaps = np.add.reduceat(hits, np.cumsum(n_shared[others]) - n_shared[others])
        labels_to_merge = labels[
            np.append(others[meets_threshold(overlaps, current, others)], current)
        ]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
