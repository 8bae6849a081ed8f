"""Suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008) for the suffixes of one task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns their indices in sorted order and the LCP array: the length of each suffix's longest common prefix with
    its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    differs = prefixes[1:] != prefixes[:-1]
    first_diff = differs.argmax(axis=1)
    return order, np.append(
        0, np.where(differs[np.arange(len(first_diff)), first_diff], first_diff, depth)
    )


def _previous_smaller(
    order: np.ndarray, lcp: np.ndarray, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, find the nearest predecessor in ``order`` that starts earlier; return the LCP and its index.

    The search is vectorized with pointer jumping: each suffix skips the entries its current neighbor already skipped.
    """
    neighbor = np.arange(len(order)) - 1
    lcp = lcp.copy()
    active = np.arange(len(order))
    while len(
        active := active[
            (lcp[active] >= floor) & (order[neighbor[active]] > order[active])
        ]
    ):
        skipped = neighbor[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        neighbor[active] = neighbor[skipped]
    lengths = np.empty_like(lcp)
    sources = np.empty_like(order)
    lengths[order], sources[order] = lcp, order[neighbor]
    return lengths, sources


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest match with an earlier suffix.

    ``order`` and ``lcp`` come from ``build_suffix_array``. The best earlier suffix is the previous or the next smaller
    position in suffix order. Matches shorter than ``floor`` are pruned and reported with length 0 and index -1.
    """
    lengths_before, sources_before = _previous_smaller(order, lcp, floor)
    lengths_after, sources_after = _previous_smaller(
        order[::-1], np.append(0, lcp[:0:-1]), floor
    )
    lengths = np.maximum(lengths_before, lengths_after)
    sources = np.where(lengths_before == lengths, sources_before, sources_after)
    return np.where(lengths >= floor, lengths, 0), np.where(
        lengths >= floor, sources, -1
    )
