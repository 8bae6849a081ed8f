"""Executor-side functions for ``repeats``: split texts into segments and find duplicates within each anchor group.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the smallest hash among its substrings
of a shorter length, so identical windows have the same anchor. A segment is a run of windows that share an anchor at
the same position. No window occurs twice in a segment, because the anchor is at a different offset in each.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from courseshelf.llm.batches import (
    slice_by_size,
    get_bytes_and_offsets,
    find_group_boundaries,
    mix_hash64,
    rebatch_by_group,
)
from courseshelf.llm.suffix_arrays import longest_previous_factors, build_suffix_array

# Number of windows hashed, and approximate number sorted, at once. Both bound task memory regardless of the text.
HASHED_WINDOWS, SORTED_WINDOWS = 2**17, 2**13

# Segment schema: a document's byte range from ``start`` to ``stop`` (exclusive). ``has_copy`` means that all its
# windows also occur elsewhere, and ``is_later`` that they all occur earlier. ``digest_high`` and ``digest_low`` are the
# content hash, and ``origin`` is the start offset of the input row that the segment came from.
_NUMBERS = (
    "doc",
    "variant",
    "origin",
    "start",
    "stop",
    "anchor",
    "digest_high",
    "digest_low",
)
_SEGMENT = np.dtype(
    [*((name, np.int64) for name in _NUMBERS), ("has_copy", bool), ("is_later", bool)]
)
SEGMENTS = ", ".join(
    f"{name} {'bigint' if name in _NUMBERS else 'boolean'}" for name in _SEGMENT.names
)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in a logarithmic number of passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _build_segments(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Build segments from ranges of the batch's flat byte buffer, converting them to document offsets."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    segments = np.zeros(len(starts), _SEGMENT)
    for name, column in (("doc", "doc"), ("variant", "variant"), ("origin", "start")):
        segments[name] = batch[column].to_numpy()[rows]
    shift = segments["origin"] - offsets[rows]
    segments["start"], segments["stop"] = starts + shift, stops + shift
    return segments


def _cut(
    batch: pa.RecordBatch, length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    data, offsets = get_bytes_and_offsets(batch["data"])
    view = memoryview(data)
    text_boundaries = np.append(offsets, offsets - length + 1)
    for chunk_start in range(0, len(data) - length + 1, HASHED_WINDOWS):
        chunk = data[chunk_start : chunk_start + HASHED_WINDOWS + length - 1].astype(
            np.uint64
        )
        hashes = mix_hash64(
            _rolling_reduce(
                chunk, anchor_length, lambda left, right: mix_hash64(left) + right
            )
        ).view(np.int64)
        anchors = _rolling_reduce(hashes, length - anchor_length + 1, np.minimum)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            hashes[: len(anchors) - 1] == anchors[:-1]
        )
        is_boundary[np.clip(text_boundaries - chunk_start, 0, len(anchors))] = True
        boundaries = np.flatnonzero(is_boundary) + chunk_start
        starts, stops = boundaries[:-1], boundaries[1:] + length - 1
        is_within_text = stops <= offsets[np.searchsorted(offsets, starts, "right")]
        starts, stops = starts[is_within_text], stops[is_within_text]

        segments = _build_segments(batch, offsets, starts, stops)
        segments["anchor"] = anchors[starts - chunk_start]
        digests = b"".join(
            [
                xxh3_128_digest(view[start:stop])
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
        )
        segments["digest_high"], segments["digest_low"] = (
            np.frombuffer(digests, np.int64).reshape(-1, 2).T
        )
        yield segments


def _has_different_position(segments: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce(
        [segments[name] != others[name] for name in ("doc", "variant", "start")]
    )


def _split_duplicates(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into the first occurrence of each digest and its later duplicates."""
    segments = segments[
        np.lexsort(
            [segments[name] for name in ("start", "variant", "doc", "digest_high")]
        )
    ]
    boundaries = find_group_boundaries(segments["digest_high"], segments["digest_low"])
    first_occurrences = segments[boundaries[:-1]]
    counts = np.diff(boundaries)
    first_occurrences["has_copy"] |= counts > 1
    return (
        first_occurrences,
        segments[
            _has_different_position(segments, np.repeat(first_occurrences, counts))
        ],
    )


def _to_record_batch(segments: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(segments[name]) for name in _SEGMENT.names}
    )


def _mark_duplicates(segments: np.ndarray, is_later: bool) -> np.ndarray:
    """Mark segments as duplicates, merging those that overlap."""
    segments = segments[
        np.lexsort([segments[name] for name in ("start", "variant", "doc")])
    ]
    run_ids = np.cumsum(segments["start"] > np.roll(segments["stop"], 1))
    run_starts = find_group_boundaries(segments["doc"], segments["variant"], run_ids)[
        :-1
    ]
    runs = segments[run_starts]
    runs["stop"], runs["has_copy"], runs["is_later"] = (
        np.maximum.reduceat(segments["stop"], run_starts),
        True,
        is_later,
    )
    return runs


def cut_into_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split rows of ``doc``, ``variant``, ``start`` and ``data`` into segments with the ``SEGMENTS`` schema.

    Duplicates within a batch are marked here, so only the first occurrence needs to be compared downstream.
    """
    for batch in batches:
        first_occurrences = [np.zeros(0, _SEGMENT)]
        later_occurrences = []
        for segments in _cut(batch, length, anchor_length):
            distinct, duplicates = _split_duplicates(segments)
            first_occurrences.append(distinct)
            later_occurrences.append(_mark_duplicates(duplicates, is_later=True))
        distinct, duplicates = _split_duplicates(np.concatenate(first_occurrences))
        yield _to_record_batch(
            np.concatenate(
                [
                    distinct,
                    *later_occurrences,
                    _mark_duplicates(duplicates, is_later=True),
                ]
            )
        )


def match_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate windows as ``SEGMENTS`` rows, given segments with ``data`` sorted by anchor and position."""
    for batch in rebatch_by_group(batches, "anchor"):
        data, offsets = get_bytes_and_offsets(batch["data"])
        window_counts = np.diff(offsets) - length + 1
        boundaries = find_group_boundaries(batch["anchor"].to_numpy())
        matches = []
        for group_slice in slice_by_size(
            np.add.reduceat(window_counts, boundaries[:-1]), SORTED_WINDOWS
        ):
            rows = np.arange(
                boundaries[group_slice.start], boundaries[group_slice.stop]
            )
            skipped_bytes = np.repeat(
                (rows - rows[0]) * (length - 1), window_counts[rows]
            )
            starts = offsets[rows[0]] + np.arange(len(skipped_bytes)) + skipped_bytes
            factors, sources = longest_previous_factors(
                *build_suffix_array(data, starts, length), floor=length
            )
            later_starts, earlier_starts = (
                starts[factors > 0],
                starts[sources[factors > 0]],
            )
            duplicates, originals = (
                _build_segments(batch, offsets, pos, pos + length)
                for pos in (later_starts, earlier_starts)
            )
            matches.append(
                _mark_duplicates(
                    duplicates[_has_different_position(duplicates, originals)],
                    is_later=True,
                )
            )
            matches.append(_mark_duplicates(originals, is_later=False))
        yield _to_record_batch(np.concatenate(matches))
