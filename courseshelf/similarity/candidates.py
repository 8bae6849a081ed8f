"""Find and score candidate pairs (vectors that share a signature) for a pair of tiles within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow.compute as pc

from courseshelf.similarity.scoring import TilePair
from courseshelf.similarity.sparse import SparseRows

# Batch sizes that bound memory usage: left vectors, pairs, and (approximately) index entries or products.
OWNERS_AT_ONCE = 128
PAIRS_AT_ONCE = 512
ENTRIES_AT_ONCE = 2**13
# Sparse cells are gathered in runs of this length, which NumPy copies as contiguous blocks.
RUN_CELLS = 8

# Maps owner row indices (sorted ascending) and neighbor row indices to the score of each pair.
PairScores = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range index, position) arrays covering every position in the given ranges, in bounded chunks."""
    ends = np.cumsum(lengths)
    for chunk in np.split(
        np.arange(len(ends)), np.flatnonzero(np.diff(ends // ENTRIES_AT_ONCE)) + 1
    ):
        range_ids = chunk.repeat(lengths[chunk])
        offsets = starts[chunk] + lengths[chunk] - np.cumsum(lengths[chunk])
        yield range_ids, np.arange(len(range_ids)) + offsets.repeat(lengths[chunk])


def find_signature_candidates(
    tiles: TilePair,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct (left, right) row index pairs, with left < right, whose ``signatures`` overlap."""
    signatures = tiles.rows["signatures"].combine_chunks()
    num_rows = len(signatures)
    row_ids = pc.list_parent_indices(signatures).to_numpy()
    codes = (
        pc.list_flatten(signatures)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    right_slice = slice(row_ids.searchsorted(tiles.right.start), None)
    width = len(tiles.right)
    postings = (
        np.sort(codes[right_slice] * num_rows + row_ids[right_slice]) % num_rows
        - tiles.right.start
    )
    lengths = np.bincount(codes[right_slice], minlength=codes.max() + 1)
    starts = lengths.cumsum() - lengths
    for batch_start in tiles.left[::OWNERS_AT_ONCE]:
        left_slice = slice(
            *row_ids.searchsorted(
                [batch_start, min(batch_start + OWNERS_AT_ONCE, tiles.left.stop)]
            )
        )
        is_candidate = np.zeros(OWNERS_AT_ONCE * width, bool)
        offsets = (row_ids[left_slice] - batch_start) * width
        for probes, positions in _expand_ranges(
            starts[codes[left_slice]], lengths[codes[left_slice]]
        ):
            is_candidate[offsets[probes] + postings[positions]] = True
        owners, neighbors = np.divmod(np.flatnonzero(is_candidate), width)
        owners = owners + batch_start
        neighbors = neighbors + tiles.right.start
        if (is_upper_triangle := owners < neighbors).any():
            yield owners[is_upper_triangle], neighbors[is_upper_triangle]


def make_signature_filter(
    tiles: TilePair,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a predicate that checks whether the distinct ``signatures`` of each owner and neighbor overlap."""
    lengths = pc.list_value_length(tiles.rows["signatures"]).to_numpy()
    flattened = pc.list_flatten(tiles.rows["signatures"]).to_numpy()
    starts = lengths.cumsum() - lengths
    padded = flattened.take(
        starts[:, None] + np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
    )

    def has_shared_signature(owners: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(owners), bool)
        for start in range(0, len(owners), PAIRS_AT_ONCE):
            left_rows = owners[start : start + PAIRS_AT_ONCE]
            right_rows = neighbors[start : start + PAIRS_AT_ONCE]
            left = padded.take(left_rows, 0)
            right = padded.take(right_rows, 0)
            # Fast path: most shared signatures are at the same index in both lists, so those pairs skip the sort.
            has_overlap = (left == right).any(axis=1)
            combined = np.sort(np.hstack([left[~has_overlap], right[~has_overlap]]))
            distinct_counts = 1 + np.count_nonzero(
                combined[:, 1:] != combined[:, :-1], axis=1
            )
            has_overlap[~has_overlap] = (
                distinct_counts
                < (lengths[left_rows] + lengths[right_rows])[~has_overlap]
            )
            mask[start : start + PAIRS_AT_ONCE] = has_overlap
        return mask

    return has_shared_signature


def dot_products(tiles: TilePair) -> PairScores:
    """Return a dot product scorer that densifies owners in batches and gathers their weights at neighbor buckets."""
    sparse = SparseRows.of(tiles.rows["buckets"], tiles.rows["weights"])
    indptr = sparse.row.searchsorted(np.arange(sparse.size + 1))
    width = sparse.bucket.max() + 1
    run_counts = -(-np.diff(indptr) // RUN_CELLS)
    run_starts = run_counts.cumsum() - run_counts
    buckets, weights = (
        np.zeros((run_counts.sum(), RUN_CELLS), dtype) for dtype in (np.intp, float)
    )
    positions = (
        np.arange(len(sparse.row)) + (run_starts * RUN_CELLS - indptr[:-1])[sparse.row]
    )
    buckets.ravel()[positions], weights.ravel()[positions] = (
        sparse.bucket,
        sparse.weight,
    )
    dense = np.zeros(OWNERS_AT_ONCE * width)

    def score_pairs(owners: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        scores, start = np.zeros(len(owners)), 0
        while start < len(owners):
            stop = owners.searchsorted(owners[start] + OWNERS_AT_ONCE)
            batch = sparse.slice(owners[start], owners[stop - 1] + 1)
            neighbor_rows = neighbors[start:stop]
            offsets = (owners[start:stop] - owners[start]) * width
            dense_indices = batch.row * width + batch.bucket
            dense[dense_indices] = batch.weight
            for pair_ids, run_ids in _expand_ranges(
                run_starts[neighbor_rows], run_counts[neighbor_rows]
            ):
                gathered = dense.take(
                    buckets.take(run_ids, 0) + offsets[pair_ids, None]
                )
                np.add.at(
                    scores[start:stop],
                    pair_ids,
                    np.einsum("ij,ij->i", gathered, weights.take(run_ids, 0)),
                )
            dense[dense_indices], start = 0, stop
        return scores

    return score_pairs
