"""NumPy helpers for ragged arrays, stored as a flat values array plus row offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of every element, given the row lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of booleans or integers. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of ``keys`` changes value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def split_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Split into consecutive, non-empty slices whose cost exceeds ``budget`` by at most one element."""
    starts = np.flatnonzero(
        mark_run_starts(counts_to_offsets(costs)[:-1] // budget)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(costs)])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", beyond: int = 1
) -> np.ndarray:
    """Read the 8-byte window at every offset as a uint64, zero-padding ``data`` to add ``beyond`` extra windows."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)


class HashLookup:
    """Binary search over sorted 64-bit hashes, with a prefix bitmap that rejects most misses up front."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._hashes = sorted_hashes
        prefix_bits = min(len(sorted_hashes).bit_length() + 5, 26)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``query_hashes`` and the first position of each in the sorted array."""
        candidates = np.flatnonzero(
            self._occupied[(query_hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._hashes, query_hashes[candidates]),
            len(self._hashes) - 1,
        )
        is_match = self._hashes[positions] == query_hashes[candidates]
        return candidates[is_match], positions[is_match]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array that has no nulls."""
    _, offset_buffer, data_buffer = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
