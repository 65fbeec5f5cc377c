"""Static range asymmetric numeral systems (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. All lanes advance in lockstep and share one
stream of 32-bit words. A block is split into segments, each with a checkpoint (lane states and stream
position) and a checksum, so it can be decoded and verified independently.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

PRECISION_BITS = 20

SYMBOL_DTYPE = np.dtype("<u4")
_WORD_DTYPE = np.dtype("<u4")
_HEADER_DTYPE = np.dtype(
    [
        ("magic", "S4"),
        ("table", "<u4"),
        ("symbols", "<u8"),
        ("lanes", "<u4"),
        ("steps", "<u4"),
    ]
)
_MAGIC = b"ANS1"
_STATE_LOWER_BOUND = np.uint64(2**32)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies normalized to a total of ``2 ** PRECISION_BITS`` slots."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts using the largest remainder method. Every observed symbol gets at least one slot."""
        is_present = counts > 0
        spare_slots = 2**PRECISION_BITS - int(is_present.sum())
        if spare_slots <= 0:
            raise ValueError(
                f"at most {2**PRECISION_BITS - 1} distinct symbols can be coded"
            )
        scaled_counts = counts / max(int(counts.sum()), 1) * spare_slots
        frequencies = scaled_counts.astype(np.int64) + is_present
        remainder_order = np.flatnonzero(is_present)[
            np.argsort(-(scaled_counts[is_present] % 1), kind="stable")
        ]
        frequencies[remainder_order[: 2**PRECISION_BITS - frequencies.sum()]] += 1
        return cls(frequencies.astype("<u8"))

    @cached_property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.frequencies)


def encode_block(
    symbols: np.ndarray, table: FrequencyTable, max_lanes: int = 1024, steps: int = 512
) -> bytes:
    """Encode symbols as a header, a checkpoint every ``steps`` symbols per lane, and the word stream.

    Short blocks use fewer lanes.
    """
    symbols = np.ascontiguousarray(symbols, SYMBOL_DTYPE)
    if len(symbols) and (
        symbols.max() >= len(table.frequencies) or not table.frequencies[symbols].all()
    ):
        raise ValueError("a symbol is missing from the frequency table")
    num_segments = -(-len(symbols) // (max_lanes * steps))
    num_lanes = -(-len(symbols) // (num_segments * steps)) if num_segments else 1
    segment_size = num_lanes * steps

    checkpoints = np.zeros(
        -(-len(symbols) // segment_size), _checkpoint_dtype(num_lanes)
    )
    states = np.full(num_lanes, _STATE_LOWER_BOUND)
    words = []
    # rANS is last-in, first-out, so encode in reverse to decode in forward order.
    for segment_idx in reversed(range(len(checkpoints))):
        segment = symbols[segment_idx * segment_size : (segment_idx + 1) * segment_size]
        words.append(_encode_segment(segment, states, table))
        checkpoints[segment_idx] = (len(words[-1]), zlib.crc32(segment), states)
    header = np.array(
        (_MAGIC, table.checksum, len(symbols), num_lanes, steps), _HEADER_DTYPE
    )
    return b"".join(part.tobytes() for part in (header, checkpoints, *reversed(words)))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the symbols in ``[start, end)``, decoding only the segments that contain them."""
    try:
        magic, table_checksum, num_symbols, num_lanes, steps = np.frombuffer(
            block, _HEADER_DTYPE, 1
        )[0].item()
        segment_size = num_lanes * steps
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(num_lanes),
            -(-num_symbols // segment_size),
            _HEADER_DTYPE.itemsize,
        )
        words = np.frombuffer(
            block, _WORD_DTYPE, offset=_HEADER_DTYPE.itemsize + checkpoints.nbytes
        )
    except (ValueError, ZeroDivisionError) as error:
        raise CorruptBlockError(
            "the block is cut off or its header is damaged"
        ) from error
    if magic != _MAGIC or table_checksum != table.checksum:
        raise CorruptBlockError("the block was not written with this frequency table")

    end = num_symbols if end is None else end
    streams = np.split(words, np.cumsum(checkpoints["words"], dtype=np.int64))
    segments = [np.empty(0, SYMBOL_DTYPE)]
    for segment_idx in range(start // segment_size, -(-end // segment_size)):
        actual_size = min(segment_size, num_symbols - segment_idx * segment_size)
        segments.append(
            _decode_segment(
                actual_size,
                checkpoints["states"][segment_idx].copy(),
                streams[segment_idx],
                table,
            )
        )
        if zlib.crc32(segments[-1]) != checkpoints["checksum"][segment_idx]:
            raise CorruptBlockError(f"segment {segment_idx} fails its checksum")
    return np.concatenate(segments)[start % segment_size :][: end - start]


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("words", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def _encode_segment(
    symbols: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode symbols into ``states`` in place. Return the words emitted by renormalization, in decoding order."""
    num_lanes = len(states)
    frequencies = table.frequencies[symbols]
    first_slots = table.first_slots[symbols]
    emitted_words = []
    for start in reversed(range(0, len(symbols), num_lanes)):
        frequency = frequencies[start : start + num_lanes]
        state = states[: len(frequency)]
        (overflow_lanes,) = (state >> (64 - PRECISION_BITS) >= frequency).nonzero()
        emitted_words.append(state[overflow_lanes])
        state[overflow_lanes] = emitted_words[-1] >> 32
        state += (
            state // frequency * (2**PRECISION_BITS - frequency)
            + first_slots[start : start + num_lanes]
        )
    return np.concatenate(emitted_words[::-1]).astype(_WORD_DTYPE)


def _decode_segment(
    num_symbols: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    num_lanes = len(states)
    symbols = np.empty(num_symbols, SYMBOL_DTYPE)
    position = 0
    for start in range(0, num_symbols, num_lanes):
        state = states[: num_symbols - start]
        slot = state & (2**PRECISION_BITS - 1)
        symbols[start : start + num_lanes] = symbol = table.symbol_of_slot[
            slot.view(np.int64)
        ].astype(np.int64)
        state >>= PRECISION_BITS
        state *= table.frequencies[symbol]
        state += slot - table.first_slots[symbol]
        (underflow_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
        if position + len(underflow_lanes) > len(words):
            raise CorruptBlockError("a segment needs more words than it has")
        state[underflow_lanes] = (
            state[underflow_lanes] << 32
            | words[position : position + len(underflow_lanes)]
        )
        position += len(underflow_lanes)
    return symbols
