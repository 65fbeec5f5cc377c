"""Vectorized splitting of texts into hashed words and word n-grams.

A word is a case-insensitive run of letters and digits. Every non-ASCII character counts as a letter,
except those in the Latin-1, general and CJK punctuation blocks.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    hash_spans,
    counts_to_row_indices,
)

_WORD_BYTE_TABLE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

# UTF-8 prefixes of the punctuation blocks: (lead byte, min second byte, max second byte, bytes per character).
_PUNCTUATION_BLOCKS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


class HashedWords:
    """Word hashes for a batch of ``texts``. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        self._data, self._text_starts = flatten_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
        )
        boundaries = np.flatnonzero(
            np.diff(_compute_word_mask(self._data), prepend=False)
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.hashes = hash_spans(self._data, self._starts, self._ends)
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_row_indices(self.counts)

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``size``-byte prefix hash and the index of each word longer than ``size`` bytes."""
        word_indices = np.flatnonzero(self._ends - self._starts > size)
        return (
            ~hash_spans(
                self._data,
                self._starts[word_indices],
                self._starts[word_indices] + size,
            ),
            word_indices,
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram of ``size`` words within a single text."""
        hashes = hash_ngrams(self.hashes, size)
        first_indices = np.flatnonzero(
            self.text_of[: len(hashes)] == self.text_of[size - 1 :]
        )
        return hashes[first_indices], first_indices

    def character_spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to [start, end) code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = np.array(
            [
                self._text_starts[self.text_of[first_indices]],
                self._starts[first_indices],
                self._ends[last_indices],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def _compute_word_mask(data: np.ndarray) -> np.ndarray:
    raw = bytearray(data)
    is_word_byte = np.frombuffer(raw.translate(_WORD_BYTE_TABLE), bool)
    for lead_byte, low, high, width in _PUNCTUATION_BLOCKS:
        if lead_byte in raw:
            starts = np.flatnonzero(data == lead_byte)
            starts = starts[(data[starts + 1] >= low) & (data[starts + 1] <= high)]
            is_word_byte[starts[:, None] + np.arange(width)] = False
    return is_word_byte
