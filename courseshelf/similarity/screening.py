"""Prune the pairs of two tiles that cannot reach a score threshold, within a task and with no false negatives.

One side's weights are quantized upward to a few levels, and their products with the other side are rounded up to a byte.
The sum of those bytes is an upper bound on the exact score and is much faster to compute.
"""

from collections.abc import Iterator

import numpy as np

from courseshelf.similarity.scoring import TilePair
from courseshelf.similarity.sparse import SparseRows

STEPS = 128
LEVELS = 1.3 ** np.arange(-11.0, 1.0)
# These sizes keep the quantized products in the CPU cache.
COLUMNS_AT_ONCE = 256
CELLS_AT_ONCE = 1536
MAX_WIDTH = 4096
PAIRS_AT_ONCE = 500_000

# Batches of row indices: the owners (query rows) in ascending order, and their neighbors.
Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


def within_reach(tiles: TilePair, floors: np.ndarray) -> Candidates:
    """Find pairs of a left and a later right unit vector whose dot product may exceed the left vector's threshold."""
    vectors = SparseRows.of(tiles.rows["buckets"], tiles.rows["weights"])
    left, right = (
        vectors.slice(side.start, side.stop) for side in (tiles.left, tiles.right)
    )
    width = vectors.bucket.max() + 1
    thresholds = np.clip(np.ceil(floors * STEPS - 1e-6), 0, 255).astype(np.uint8)

    def generate_candidates() -> Candidates:
        # Cost scales with the nonzeros on the query side, so query with the side that has the sparser vectors.
        if len(left.row) * right.size <= len(right.row) * left.size:
            for rows, columns, bounds in _compute_score_bounds(left, right, width):
                row_idx, column_idx = np.divmod(
                    np.flatnonzero(bounds >= thresholds[rows, None]), len(columns)
                )
                yield rows[row_idx], columns[column_idx]
        else:
            for rows, columns, bounds in _compute_score_bounds(right, left, width):
                row_idx, column_idx = np.divmod(
                    np.flatnonzero(bounds >= thresholds[columns]), len(columns)
                )
                yield columns[column_idx], rows[row_idx]

    return sort_pairs_by_owner(
        (
            (owners, neighbors + tiles.right.start)
            for owners, neighbors in generate_candidates()
        ),
        vectors.size,
    )


def sort_pairs_by_owner(candidates: Candidates, size: int) -> Candidates:
    """Yield sorted batches of the ``candidates`` whose owner precedes its neighbor. ``size`` is the total row count."""
    batch, count = [], 0
    for owners, neighbors in candidates:
        batch.append((owners * size + neighbors)[owners < neighbors])
        count += len(batch[-1])
        if count >= PAIRS_AT_ONCE:
            yield np.divmod(np.sort(np.concatenate(batch)), size)
            batch, count = [], 0
    if count:
        yield np.divmod(np.sort(np.concatenate(batch)), size)


def _compute_score_bounds(
    queries: SparseRows, targets: SparseRows, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of targets, yield query indices, target indices and score upper bounds scaled by ``STEPS``."""
    rows, groups = _group_by_length(queries, width)
    for start in range(0, targets.size, COLUMNS_AT_ONCE):
        chunk = targets.slice(start, min(start + COLUMNS_AT_ONCE, targets.size))
        if start == 0 or chunk.size < COLUMNS_AT_ONCE:
            products = np.zeros((len(LEVELS) * width + 1, chunk.size), np.uint8)
            bounds = np.zeros((queries.size, chunk.size), np.uint8)
        flat_indices = (np.arange(len(LEVELS)) * width * chunk.size)[:, None] + (
            chunk.bucket * chunk.size + chunk.row
        )
        products.ravel()[flat_indices] = np.ceil(
            STEPS * LEVELS[:, None] * np.abs(chunk.weight)
        ).astype(np.uint8)
        for group_slice, codes, dtype in groups:
            if dtype == np.uint8:
                np.add.reduce(products.take(codes, 0), 0, dtype, bounds[group_slice])
            else:
                bounds[group_slice] = np.minimum(
                    np.add.reduce(products.take(codes, 0), 0, dtype), 255
                )
        products.fill(0)
        yield rows, np.arange(start, start + chunk.size), bounds


def _group_by_length(
    queries: SparseRows, width: int
) -> tuple[np.ndarray, list[tuple[slice, np.ndarray, np.dtype]]]:
    """Return query indices, most nonzeros first, and groups of (slice, padded level/bucket codes, accumulator dtype)."""
    level = np.minimum(LEVELS.searchsorted(np.abs(queries.weight)), len(LEVELS) - 1)
    codes = np.append(level * width + queries.bucket, len(LEVELS) * width)
    lengths = np.bincount(queries.row, minlength=queries.size)
    max_sums = (
        STEPS * np.sqrt(np.bincount(queries.row, LEVELS[level] ** 2, queries.size))
        + lengths
        + 1
    )
    offsets = lengths.cumsum() - lengths
    rows = np.argsort(-lengths, kind="stable")
    groups, start = [], 0
    while start < queries.size and (max_length := lengths[rows[start]]):
        group_slice = slice(start, start + max(CELLS_AT_ONCE // max_length, 1))
        group_rows = rows[group_slice]
        positions = np.arange(max_length)[:, None]
        padded = codes[
            np.where(
                positions < lengths[group_rows], offsets[group_rows] + positions, -1
            )
        ]
        groups.append(
            (group_slice, padded, np.min_scalar_type(int(max_sums[group_rows].max())))
        )
        start = group_slice.stop
    return rows, groups
