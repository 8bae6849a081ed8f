"""Score a pair of tiles within a task, one cache-sized block at a time."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courseshelf.similarity.sparse import SparseRows

BLOCK_SCORES, BLOCK_COLUMNS = 49_152, 768
# For buckets shared by more than this fraction of pairs, dense multiplication is cheaper than an index lookup.
DENSE_SHARE = 0.008


class TilePair(NamedTuple):
    """The vectors of two tiles in one table, left rows first. A tile paired with itself has ``left == right``.

    ``bars`` holds the score threshold each left vector's pairs must exceed to compete with those from earlier tiles.
    """

    rows: pa.Table
    left: range
    right: range
    bars: np.ndarray | float = -np.inf

    @classmethod
    def of(cls, left: pa.Table, right: pa.Table) -> "TilePair":
        """Pair two tiles, or a tile with itself if both arguments are the same object."""
        if left is right:
            return cls(left, range(len(left)), range(len(left)))
        rows = pa.concat_tables([left, right], promote_options="default")
        return cls(rows, range(len(left)), range(len(left), len(rows)))

    def floors(self, floor: float) -> np.ndarray:
        """Return each left vector's effective threshold: the maximum of ``floor`` and its value in ``bars``."""
        return np.maximum(np.full(len(self.left), floor), self.bars)


class Block(NamedTuple):
    """A submatrix of pairwise ``scores``, starting at ``first_row`` and ``first_column``."""

    first_row: int
    first_column: int
    scores: np.ndarray

    @property
    def rows(self) -> slice:
        """The slice of the table that corresponds to the block's rows."""
        return slice(self.first_row, self.first_row + self.scores.shape[0])

    @property
    def columns(self) -> slice:
        """The slice of the table that corresponds to the block's columns."""
        return slice(self.first_column, self.first_column + self.scores.shape[1])

    def mirrored(self) -> "Block":
        """Return the transposed block."""
        return Block(self.first_column, self.first_row, self.scores.T)


def score_blocks(tiles: TilePair) -> Iterator[Block]:
    """Yield blocks of left-right dot products. Within one tile, self-pairs and reversed duplicates are ``-inf``.

    Most buckets are rare, and their products come from an inverted index of the right side, so a pair's
    cost depends mainly on how many buckets it shares. The few frequent buckets use dense multiplication.
    """
    vectors = SparseRows.of(tiles.rows["buckets"], tiles.rows["weights"])
    is_frequent = _find_frequent_buckets(vectors, tiles)
    frequent = vectors.only_buckets(is_frequent)
    rare = vectors.only_buckets(~is_frequent)
    dense_width = int(is_frequent.sum())
    for first_column in tiles.right[::BLOCK_COLUMNS]:
        column_stop = min(first_column + BLOCK_COLUMNS, tiles.right.stop)
        dense_columns = frequent.slice(first_column, column_stop).dense(dense_width).T
        index = _InvertedIndex(rare.slice(first_column, column_stop), len(is_frequent))
        row_starts = range(
            0,
            min(tiles.left.stop, column_stop),
            math.ceil(BLOCK_SCORES / max(dense_columns.shape)),
        )
        for first_row in row_starts:
            row_stop = min(first_row + row_starts.step, row_starts.stop)
            scores = (
                frequent.slice(first_row, row_stop).dense(dense_width) @ dense_columns
            )
            index.add_products(rare.slice(first_row, row_stop), scores)
            if row_stop > first_column:
                scores[np.tri(*scores.shape, first_row - first_column, dtype=bool)] = (
                    -np.inf
                )
            yield Block(first_row, first_column, scores)


def _find_frequent_buckets(vectors: SparseRows, tiles: TilePair) -> np.ndarray:
    left_freq, right_freq = (
        np.bincount(
            vectors.slice(side.start, side.stop).bucket,
            minlength=vectors.bucket.max() + 1,
        )
        / len(side)
        for side in (tiles.left, tiles.right)
    )
    return left_freq * right_freq > DENSE_SHARE


class _InvertedIndex:
    """Posting lists that map each of ``width`` buckets to the vectors containing it and their weights."""

    def __init__(self, vectors: SparseRows, width: int):
        order = np.argsort(vectors.bucket, kind="stable")
        self.holders = vectors.row[order]
        self.weights = vectors.weight[order]
        self.lengths = np.bincount(vectors.bucket, minlength=width)
        self.ends = np.cumsum(self.lengths)

    def add_products(self, queries: SparseRows, scores: np.ndarray) -> None:
        """Add each query's dot products with the indexed vectors to its row of ``scores``, in place."""
        hit_counts = self.lengths[queries.bucket]
        postings = (self.ends[queries.bucket] - hit_counts.cumsum()).repeat(hit_counts)
        postings += np.arange(len(postings))
        flat_indices = self.holders.take(postings)
        products = self.weights.take(postings)
        flat_indices += (queries.row * scores.shape[1]).repeat(hit_counts)
        products *= queries.weight.repeat(hit_counts)
        np.add.at(scores.ravel(), flat_indices, products)
