"""Task-local sparse suffix array operations: selecting, sorting and comparing suffixes.

A *window* is a substring of ``width`` bytes. Its *anchor* is the position within it whose prefix has
the lowest hash (a minimizer; Roberts et al., 2004). The anchor depends only on the window's content, so
equal windows have their anchors at the same offset, and only suffixes that start at anchors need to
be sorted. Adjacent windows usually share an anchor; the bytes they cover are that anchor's *context*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mark_run_starts

_TILE_WINDOWS = 2**15
_POSITION_BITS = 24


class Anchors(NamedTuple):
    """The text index, position and context bounds of each anchor. Offsets refer to the concatenated texts."""

    texts: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Anchors:
        return Anchors(*(column[indexer] for column in self))


def get_prefix_length(width: int) -> int:
    """Return the prefix length, in bytes, used to select anchors and assign suffixes to buckets."""
    if width < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    return 32 if width >= 64 else 16 if width >= 32 else 8


def choose_anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> Anchors:
    """Return the anchors of all windows that do not cross a text boundary."""
    n_windows = max(len(data) - width + 1, 0)
    changes = [np.empty((2, 0), np.int64)]
    for start in range(0, n_windows, _TILE_WINDOWS):
        changes.append(
            start
            + _find_anchor_changes(
                data[start : start + _TILE_WINDOWS + width - 1], width
            )
        )
    changes = np.hstack(changes)
    first_windows, positions = changes[:, mark_run_starts(changes[1])]
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    starts = np.maximum(first_windows, offsets[text_indices])
    ends = np.minimum(
        np.append(first_windows, n_windows)[1:] - 1 + width, offsets[text_indices + 1]
    )
    return Anchors(text_indices, positions, starts, ends).take(ends - starts >= width)


def _find_anchor_changes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the start and anchor position of each window whose anchor differs from the previous window's."""
    prefix_length = get_prefix_length(width)
    hashes = sliding_uint64(data)[: len(data) - 7] * GOLDEN_GAMMA
    hashed_bytes = 8
    while hashed_bytes < prefix_length:
        hashes ^= hashes >> 29
        hashes = hashes[:-hashed_bytes] * GOLDEN_GAMMA + hashes[hashed_bytes:]
        hashed_bytes *= 2
    # Pack the position into the low bits, so the minimum also gives the argmin and the leftmost position wins ties.
    hashes &= np.uint64(2**64 - 2**_POSITION_BITS)
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = width - prefix_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    window_starts = np.flatnonzero(mark_run_starts(hashes))
    return np.array(
        [window_starts, hashes[window_starts].view(np.int64) & (2**_POSITION_BITS - 1)]
    )


def sort_suffixes(data: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` by at least their first ``limit`` bytes.

    Uses multikey quicksort (Bentley and Sedgewick, 1997) with 8-byte digits. Each pass does a three-way
    partition of every unsorted group; suffixes equal to the group's pivot advance to the next digit.
    """
    digits = sliding_uint64(data, ">", beyond=limit + 1)
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    active = np.arange(len(starts))
    depths = np.zeros(len(starts), np.int64)
    is_group_start = active == 0
    while len(active):
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        digit = digits[starts[order[active]] + depths].astype(np.uint64)
        pivot = digit[
            group_starts + rng.integers(np.diff(group_starts, append=len(active)))
        ][group_ids]
        sort_keys = 3 * group_ids + (digit >= pivot) + (digit > pivot)
        permutation = np.argsort(sort_keys, kind="stable")
        order[active] = order[active[permutation]]
        depths = (depths + 8 * (digit == pivot))[permutation]
        is_group_start = mark_run_starts(sort_keys[permutation])
        is_unsorted = ~(is_group_start & np.roll(is_group_start, -1)) & (depths < limit)
        active = active[is_unsorted]
        depths = depths[is_unsorted]
        is_group_start = is_group_start[is_unsorted]
    return order


class _SuffixArray:
    """Suffix ranks and their longest common prefix (LCP) array, compared to a depth of at least ``limit`` bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, limit: int) -> None:
        order = sort_suffixes(data, starts, limit)
        self._ranks = np.argsort(order)
        self._shared = np.zeros(len(starts), np.int32)
        digits = sliding_uint64(data, beyond=limit + 1)
        sorted_starts = starts[order]
        active = np.arange(1, len(starts))
        for depth in range(0, limit, 8):
            diff_bits = (
                digits[sorted_starts[active] + depth]
                ^ digits[sorted_starts[active - 1] + depth]
            )
            self._shared[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            active = active[diff_bits == 0]

    def classes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix. Suffixes with the same first ``length`` bytes share an id."""
        return np.cumsum(self._shared < length)[self._ranks[suffixes]]


def find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, bytes_before: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows among contexts, where ``bytes_before`` is each anchor's offset in its context.

    Two windows are equal if they match both forward and backward from their anchors, which is checked
    with suffix arrays over the original and the reversed bytes. Returns two masks indexed by context
    and window: one marks duplicates, and the other marks one representative of each distinct window.
    """
    anchors = offsets[:-1] + bytes_before
    bytes_after = np.diff(offsets) - bytes_before
    n_candidates = width - get_prefix_length(width) + 1
    forward = _SuffixArray(data, anchors, width)
    backward = _SuffixArray(data[::-1], len(data) - anchors, n_candidates - 1)
    is_duplicate, is_representative = np.zeros((2, len(anchors), n_candidates), bool)
    for shift in range(n_candidates):
        contexts = np.flatnonzero(
            (bytes_before >= shift) & (bytes_after >= width - shift)
        )
        class_ids = forward.classes(contexts, width - shift) * (
            len(anchors) + 1
        ) + backward.classes(contexts, shift)
        order = np.argsort(class_ids)
        contexts = contexts[order]
        is_run_start = mark_run_starts(class_ids[order])
        windows = contexts, bytes_before[contexts] - shift
        is_duplicate[windows], is_representative[windows] = (
            ~(is_run_start & np.roll(is_run_start, -1)),
            is_run_start,
        )
    return is_duplicate, is_representative


def find_marked_runs(
    mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context index and context-relative byte range (end exclusive) of each run of marked windows."""
    contexts, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return contexts[::2], edges[::2], edges[1::2] - 1 + width


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Offsets refer to the concatenated texts."""
    order = np.argsort(starts)
    text_indices = text_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = mark_run_starts(text_indices) | (starts > np.roll(max_ends, 1))
    return (
        text_indices[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )
