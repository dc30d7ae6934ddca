"""Split texts into excerpts so that identical windows anywhere in a corpus get the same anchor.

A window's anchor is its minimizer: the minimum hash of its n-grams (Roberts et al., 2004). It depends only
on the window's bytes, and adjacent windows usually share it, so an excerpt (a run of windows with the same
anchor) covers about `window_size / 3` start positions. Windows with a hot anchor use the hash of the whole
window instead, which reduces skew while still grouping identical windows together.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelbook.llm.arrays import (
    to_bytes_and_offsets,
    concat_ranges,
    find_run_starts,
    iter_slices_by_size,
)

# Hash texts in chunks of about this many bytes so that the arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's source `row`, `start` offset, number of `windows` and `anchor`.

    `recurs` flags excerpts whose anchor occurs more than once in them; only these can contain duplicate windows.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    def take(self, selection: np.ndarray) -> "Excerpts":
        return Excerpts(*(column[selection] for column in self))


def split_into_excerpts(
    texts: pa.Array, window_size: int, hot_anchors: np.ndarray
) -> Excerpts:
    """Split non-null texts into ordered excerpts, with each window in exactly one. `hot_anchors` must be sorted."""
    data, offsets = to_bytes_and_offsets(texts)
    results = [Excerpts(*np.empty((4, 0), np.int64), np.empty(0, bool))]
    for low, high in _iter_chunk_ranges(offsets):
        chunk = data[low : high + window_size - 1]
        if len(chunk) < window_size:
            continue
        anchors, min_is_first = _compute_anchors(chunk, window_size, hot_anchors)
        # Also split at text boundaries, and where windows would start to overlap the next text.
        bounds = (
            offsets[
                np.searchsorted(offsets, low) : np.searchsorted(
                    offsets, high + window_size
                )
            ]
            - low
        )
        bounds = np.concatenate([bounds, bounds - window_size + 1])
        starts = np.union1d(
            find_run_starts(anchors), bounds[(bounds >= 0) & (bounds < len(anchors))]
        )
        window_counts = np.diff(starts, append=len(anchors))
        min_is_first[starts + window_counts - 1] = False
        row = np.searchsorted(offsets, low + starts, "right") - 1
        recurs = np.logical_or.reduceat(min_is_first, starts)
        excerpts = Excerpts(
            row, low + starts - offsets[row], window_counts, anchors[starts], recurs
        )
        results.append(excerpts.take(low + starts + window_size <= offsets[row + 1]))
    return Excerpts(*map(np.concatenate, zip(*results)))


def _iter_chunk_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ranges of window starts. Long texts are split at fixed relative offsets, independent of other texts."""
    counts = -(-np.diff(offsets) // _CHUNK_BYTES)
    relative_offsets = concat_ranges(np.zeros_like(counts), counts) * _CHUNK_BYTES
    bounds = np.append(np.repeat(offsets[:-1], counts) + relative_offsets, offsets[-1])
    return (
        (bounds[span.start], bounds[span.stop])
        for span in iter_slices_by_size(np.diff(bounds), _CHUNK_BYTES)
    )


def _compute_anchors(
    data: np.ndarray, window_size: int, hot_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether its minimizer is its first n-gram, which the next window drops."""
    gram_size = max(window_size // 3, min(window_size, 8))
    gram_hashes = _hashes(data, gram_size)
    anchors, span = gram_hashes, 1
    while span < window_size - gram_size + 1:
        step = min(span, window_size - gram_size + 1 - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step
    min_is_first = anchors == gram_hashes[: len(anchors)]
    if len(hot_anchors):
        starts = find_run_starts(anchors)
        is_hot = (
            hot_anchors.take(np.searchsorted(hot_anchors, anchors[starts]), mode="clip")
            == anchors[starts]
        )
        hot_positions = concat_ranges(
            starts[is_hot], np.diff(starts, append=len(anchors))[is_hot]
        )
        window_hashes = np.zeros(len(hot_positions), np.uint64)
        for offset in (
            *range(0, window_size - gram_size, gram_size),
            window_size - gram_size,
        ):
            window_hashes = _mix_hash_bits(
                window_hashes + gram_hashes[hot_positions + offset].view(np.uint64)
            )
        anchors[hot_positions] = window_hashes.view(np.int64)
    return anchors, min_is_first


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position, starting from the first eight and repeatedly doubling the span."""
    span = min(length, 8)
    words = np.ndarray(
        len(data) - span + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=1,
    )
    hashes = words << np.uint64(64 - 8 * span)
    while span < length:
        step = min(span, length - span)
        hashes = _mix_hash_bits(hashes[:-step]) + hashes[step:]
        span = span + step
    return _mix_hash_bits(hashes).view(np.int64)


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
