"""Select the output of a similarity join task: all pairs above the threshold, each vector's top k,
or the edges that span its connected components. All other scores are discarded block by block.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courseshelf.functions.scores import SCORE_SCALE, raw_score_threshold
from courseshelf.similarity.candidates import (
    PairScores,
    dot_products,
    find_signature_candidates,
    make_signature_filter,
)
from courseshelf.similarity.scoring import Block, TilePair, score_blocks
from courseshelf.similarity.screening import MAX_WIDTH, Candidates, within_reach

BATCH_PAIRS = 500_000
# Screening pays off for tiles of at least this many rows, unless over this fraction of sampled pairs is near the threshold.
MIN_SCREENED_ROWS = 256
MAX_NEAR_SHARE = 0.08
TRIAL_ROWS = 48
# Scoring this fraction of the pairs individually takes about as long as screening all of them.
MAX_UNSCREENED_SHARE = 0.015


class Pairs(NamedTuple):
    """Scored pairs, as the row indices of owners (query rows) and their neighbors in a ``TilePair``."""

    owners: np.ndarray
    neighbors: np.ndarray
    scores: np.ndarray

    @classmethod
    def marked(cls, block: Block, mask: np.ndarray) -> "Pairs":
        """Return the pairs of a block where ``mask`` is true."""
        rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
        return cls(
            rows + block.first_row,
            columns + block.first_column,
            block.scores[rows, columns],
        )

    @classmethod
    def joined(cls, chunks: Iterable["Pairs"]) -> "Pairs":
        """Concatenate ``chunks`` of pairs."""
        return cls(*map(np.concatenate, zip(*chunks)))

    def mirrored(self) -> "Pairs":
        """Return the pairs with owners and neighbors swapped."""
        return Pairs(self.neighbors, self.owners, self.scores)

    def take(self, indexer: np.ndarray | slice) -> "Pairs":
        """Select pairs by boolean mask, index array or slice."""
        return Pairs(*(array[indexer] for array in self))


def all_pairs(tiles: TilePair, min_score: float, mutual: bool) -> Iterator[Pairs]:
    """Yield the left-to-right pairs above ``min_score``, plus the reversed pairs if ``mutual``."""
    threshold = raw_score_threshold(min_score)
    full_scan = (
        Pairs.marked(block, block.scores > threshold) for block in score_blocks(tiles)
    )
    for pairs in _batch_pairs(_screen_pairs(tiles, threshold) or full_scan):
        yield from _directions(pairs, mutual)


def best_pairs(
    tiles: TilePair, min_score: float, mutual: bool, k: int, one_per: str | None = None
) -> Iterator[Pairs]:
    """Yield each owner's top ``k`` pairs from ``all_pairs``, including ties.

    With ``one_per``, neighbors that share a value in that column count as one, and those whose
    value is null or equal to the owner's are excluded.
    """
    threshold = raw_score_threshold(min_score)
    labels = _encode_labels(tiles.rows, one_per)

    def get_candidates(block: Block) -> list[Pairs]:
        mask = block.scores > threshold
        if np.count_nonzero(mask) <= k * sum(mask.shape):
            return _directions(Pairs.marked(block, mask), mutual)
        return [
            _prefilter_top_pairs(side, threshold, k, labels)
            for side in _directions(block, mutual)
        ]

    if screened := _screen_pairs(tiles, threshold):
        yield from _merge_top_pairs(
            (chunk for pairs in screened for chunk in _directions(pairs, mutual)),
            k,
            labels,
        )
    else:
        yield from _merge_top_pairs(
            (chunk for block in score_blocks(tiles) for chunk in get_candidates(block)),
            k,
            labels,
        )


def select_strip_top_pairs(
    strip: Iterable[TilePair],
    selector: Callable,
    columns: list[str],
    k: int,
    one_per: str | None,
) -> Iterator[tuple[pa.Table, Pairs]]:
    """Yield a left tile's top pairs across its strip, along with the ``columns`` of the rows they index.

    ``selector`` is called like ``best_pairs``. Only neighbors that are still in the top ``k`` stay in memory.
    """
    rows, running_top, thresholds = None, [], -np.inf
    for tiles in _split_first_tile(strip):
        left_size = len(tiles.left)
        is_self_join = tiles.left == tiles.right
        if is_self_join and running_top:
            # A threshold applies to only one side of a pair, so join the tile with a copy and drop self-pairs.
            tiles = TilePair.of(tiles.rows, tiles.rows.slice(0))
        tile_rows = tiles.rows.select(columns)
        for pairs in selector(
            tiles._replace(bars=thresholds),
            mutual=tiles.left == tiles.right,
            k=k + is_self_join,
            one_per=one_per,
        ):
            pairs = (
                pairs.take(pairs.neighbors != pairs.owners + left_size)
                if is_self_join
                else pairs
            )
            rows = tile_rows if rows is None else pa.concat_tables([rows, tile_rows])
            labels = _encode_labels(rows, one_per)
            candidates = pairs._replace(
                neighbors=pairs.neighbors + len(rows) - len(tile_rows)
            )
            top_pairs, cutoffs = _top_k_per_owner(
                Pairs.joined([*running_top, candidates]), k, labels
            )
            retained, new_indices = np.unique(
                np.append(np.arange(left_size), top_pairs.neighbors),
                return_inverse=True,
            )
            rows, running_top = rows.take(retained), [
                top_pairs._replace(neighbors=new_indices[left_size:])
            ]
            thresholds = (cutoffs[:left_size] - 2) / SCORE_SCALE
    yield from ((rows, pairs) for pairs in running_top)


def hashed_pairs(
    tiles: TilePair,
    min_score: float,
    k: int | None,
    one_per: str | None = None,
    scorer: Callable[[TilePair], PairScores] = dot_products,
    screen: Callable[[TilePair, np.ndarray], Candidates] = within_reach,
    mutual: bool = True,
) -> Iterator[Pairs]:
    """Yield ``best_pairs``, or ``all_pairs`` if ``k`` is None, considering only pairs that share a signature.

    If many pairs share a signature, ``screen`` first prunes those that cannot reach the threshold. The result is the same.
    """
    score = scorer(tiles)
    shares_signature = make_signature_filter(tiles)
    thresholds = tiles.floors(raw_score_threshold(min_score))
    if (
        _can_screen(tiles, screen)
        and shares_signature(*_sample_benchmark_pairs(tiles)).mean()
        > MAX_UNSCREENED_SHARE
    ):
        matches = (
            pairs.take(shares_signature(*pairs[:2]))
            for pairs in _filter_above_thresholds(
                screen(tiles, thresholds), score, thresholds
            )
        )
    else:
        matches = _filter_above_thresholds(
            find_signature_candidates(tiles), score, thresholds
        )
    chunks = (chunk for pairs in matches for chunk in _directions(pairs, mutual))
    yield from (
        _batch_pairs(chunks)
        if k is None
        else _merge_top_pairs(chunks, k, _encode_labels(tiles.rows, one_per))
    )


def spanning_pairs(tiles: TilePair, min_score: float) -> Iterator[Pairs]:
    """Yield at most one edge per vector, giving the same connected components as ``all_pairs``. Scores are NaN."""
    root = np.arange(len(tiles.rows))
    for owners, neighbors, _ in all_pairs(tiles, min_score, mutual=False):
        root = merge_roots(root, owners, neighbors)
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    yield Pairs(non_roots, root[non_roots], np.full(len(non_roots), np.nan))


def merge_roots(
    root: np.ndarray, owners: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's ``root``, the smallest row index in its connected component."""
    while (is_unmerged := root[owners] != root[neighbors]).any():
        owners = root[owners[is_unmerged]]
        neighbors = root[neighbors[is_unmerged]]
        np.minimum.at(
            root, np.maximum(owners, neighbors), np.minimum(owners, neighbors)
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _split_first_tile(strip: Iterable[TilePair]) -> Iterator[TilePair]:
    """Split the strip's first right tile into growing chunks, so few pairs are scored before top-k thresholds exist."""
    for index, tiles in enumerate(strip):
        if (
            index
            or tiles.left == tiles.right
            or len(tiles.right) < 16 * MIN_SCREENED_ROWS
        ):
            yield tiles
            continue
        left, right, step = (
            tiles.rows[: tiles.left.stop],
            tiles.rows[tiles.right.start :],
            len(tiles.right) // 16,
        )
        yield from (
            TilePair.of(left, chunk)
            for chunk in (right[:step], right[step : 4 * step], right[4 * step :])
        )


def _sample_benchmark_pairs(tiles: TilePair) -> tuple[np.ndarray, np.ndarray]:
    """Sample a few pairs for choosing the faster of two equivalent strategies."""
    owners = np.array(tiles.left[:TRIAL_ROWS])
    neighbors = np.array(tiles.right[-TRIAL_ROWS:])
    return owners.repeat(len(neighbors)), np.tile(neighbors, len(owners))


def _filter_above_thresholds(
    candidates: Candidates, score: PairScores, thresholds: np.ndarray
) -> Iterator[Pairs]:
    for indices in candidates:
        pairs = Pairs(*indices, score(*indices))
        yield pairs.take(pairs.scores > thresholds[pairs.owners])


def _can_screen(tiles: TilePair, screen: Callable = within_reach) -> bool:
    if min(len(tiles.left), len(tiles.right)) < MIN_SCREENED_ROWS:
        return False
    return (
        screen is not within_reach
        or pc.max(pc.list_flatten(tiles.rows["buckets"])).as_py() < MAX_WIDTH
    )


def _screen_pairs(tiles: TilePair, floor: float) -> Iterator[Pairs] | None:
    """Return the pairs above both ``floor`` and their owner's threshold, or None if a full scan would be faster."""
    if not _can_screen(tiles):
        return None
    score = dot_products(tiles)
    thresholds = tiles.floors(floor)
    sample = _sample_benchmark_pairs(tiles)
    if (
        np.mean(score(*sample) > 0.8 * thresholds[sample[0]]) > MAX_NEAR_SHARE
        or thresholds.max() <= 0
    ):
        return None
    return _filter_above_thresholds(within_reach(tiles, thresholds), score, thresholds)


def _directions(forward: Pairs | Block, mutual: bool) -> list:
    return [forward, forward.mirrored()] if mutual else [forward]


def _batch_pairs(chunks: Iterable[Pairs]) -> Iterator[Pairs]:
    batch, size = [], 0
    for chunk in chunks:
        batch.append(chunk)
        size += len(chunk.owners)
        if size >= BATCH_PAIRS:
            yield Pairs.joined(batch)
            batch, size = [], 0
    if size:
        yield Pairs.joined(batch)


def _merge_top_pairs(
    candidates: Iterable[Pairs], k: int, labels: np.ndarray
) -> list[Pairs]:
    running_top = []
    for batch in _batch_pairs(candidates):
        running_top = [
            _top_k_per_owner(Pairs.joined([*running_top, batch]), k, labels)[0]
        ]
    return running_top


def _encode_labels(rows: pa.Table, column: str | None) -> np.ndarray:
    """Dictionary-encode ``column``, using -1 for null. Without a column, every row gets a unique label."""
    if column is None:
        return np.arange(len(rows))
    return (
        rows[column]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )


def _prefilter_top_pairs(
    block: Block, floor: float, k: int, labels: np.ndarray
) -> Pairs:
    """Return a superset of each row's top pairs without sorting scores, for blocks where many pairs exceed ``floor``."""
    owner_labels = labels[block.rows, None]
    neighbor_labels = labels[block.columns]
    eligible_scores = np.where(
        (neighbor_labels >= 0) & (neighbor_labels != owner_labels),
        block.scores,
        -np.inf,
    )
    _, first_indices, label_ids = np.unique(
        neighbor_labels, return_index=True, return_inverse=True
    )
    label_max = eligible_scores[:, first_indices]
    for repeated_id in np.flatnonzero(np.bincount(label_ids) > 1):
        label_max[:, repeated_id] = eligible_scores[:, label_ids == repeated_id].max(
            axis=1
        )
    kth_best = (
        np.partition(label_max, -k, axis=1)[:, -k, None]
        if len(first_indices) > k
        else -np.inf
    )
    cutoffs = np.maximum(np.maximum(label_max, kth_best) - 2 / SCORE_SCALE, floor)
    return Pairs.marked(block, eligible_scores > cutoffs[:, label_ids])


def _top_k_per_owner(
    pairs: Pairs, k: int, labels: np.ndarray
) -> tuple[Pairs, np.ndarray]:
    """Return the best pairs of each owner's top ``k`` labels, including ties, and each owner's k-th quantized score."""
    pairs = pairs.take(
        (labels[pairs.neighbors] >= 0)
        & (labels[pairs.neighbors] != labels[pairs.owners])
    )
    pairs = pairs.take(np.lexsort((-pairs.scores, pairs.owners)))
    owners = pairs.owners
    quantized = np.rint(pairs.scores * SCORE_SCALE)
    _, best_indices, group_ids = np.unique(
        owners * len(labels) + labels[pairs.neighbors],
        return_index=True,
        return_inverse=True,
    )

    best_per_label = np.sort(best_indices)
    ranks = np.arange(len(best_per_label)) - np.searchsorted(
        owners[best_per_label], owners[best_per_label]
    )
    kth_indices = best_per_label[ranks == k - 1]
    cutoffs = np.full(len(labels), -np.inf)
    cutoffs[owners[kth_indices]] = quantized[kth_indices]
    return (
        pairs.take(
            (quantized >= cutoffs[owners])
            & (quantized == quantized[best_indices[group_ids]])
        ),
        cutoffs,
    )
