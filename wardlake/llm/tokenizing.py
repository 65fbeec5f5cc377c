"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word only once per worker.

Byte-level and word-level BPE never merge tokens across a word boundary. Texts are therefore split
into fragments at those boundaries, only uncached fragments are tokenized, and token ids are read
from the cache. The result is identical to encoding whole texts, which is the fallback for
tokenizers that may merge across word boundaries.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_spans,
    counts_to_offsets,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Every slice copies the fragment cache, so tokenization uses larger slices than other kernels.
TOKENIZING_SLICE_BYTES = 3 * 2**20

_MAX_KNOWN_BYTES = 20 * 2**20
_FRAGMENTS_PER_TEXT = 64
_TEXTS_PER_CALL = 32

# Normalizer and pre-tokenizer configs, in tokenizer file format, that always split at word boundaries.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRE_TOKENIZERS = (
    [_BYTE_LEVEL_PRE_TOKENIZER],
    [_WORD_LEVEL_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": False}],
)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_IS_WHITESPACE_PENULTIMATE_BYTE = np.isin(
    np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2]
)


class _RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> _RaggedArray:
        starts = self.offsets[rows]
        counts = self.offsets[1:][rows] - starts
        return _RaggedArray(
            self.values[concat_ranges(starts, counts)], counts_to_offsets(counts)
        )

    def extended(self, other: _RaggedArray) -> _RaggedArray:
        return _RaggedArray(
            np.append(self.values, other.values),
            np.append(self.offsets, len(self.values) + other.offsets[1:]),
        )


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._wordwise = _splits_at_word_ends(config)
        self._token_bytes = _get_token_byte_lengths(config)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        entries = self._look_up(data, boundaries)
        cached_bytes, cached_offsets = self._spellings.take(entries)
        if np.array_equal(cached_offsets, boundaries) and np.array_equal(
            cached_bytes, data
        ):
            ids, offsets = self._ids.take(entries)
            offsets = offsets[np.searchsorted(boundaries, text_offsets)]
        else:
            ids, offsets = self._tokenize(_RaggedArray(data, text_offsets))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Look up each fragment's cache entry by hash, adding entries for cache misses. Hashes may collide."""
        if len(self._spellings.values) > _MAX_KNOWN_BYTES:
            self._forget()
        hashes, inverse = np.unique(
            hash_spans(data, boundaries[:-1], boundaries[1:]), return_inverse=True
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero(self._hashes[positions] != hashes)
        entries[misses] = len(self._entries) + np.arange(len(misses))

        new_fragments = _RaggedArray(data, boundaries).take(unique_indices[misses])
        self._ids = self._ids.extended(self._tokenize_fragments(new_fragments))
        self._spellings = self._spellings.extended(new_fragments)
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return entries.astype(np.int64)[inverse]

    def _tokenize_fragments(self, fragments: _RaggedArray) -> _RaggedArray:
        """Tokenize fragments, concatenating them first when their token ids can be split apart afterwards.

        The tokenizer's overhead per input text is about the cost of encoding one word.
        """
        if not self._wordwise or self._token_bytes is None:
            return self._tokenize(fragments)
        is_joined = _find_word_boundaries(fragments.values)[fragments.offsets]
        is_joined[::_FRAGMENTS_PER_TEXT] = False
        ids = self._tokenize(
            _RaggedArray(fragments.values, fragments.offsets[~is_joined])
        ).values
        return _RaggedArray(
            ids,
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), fragments.offsets
            ),
        )

    def _tokenize(self, text_bytes: _RaggedArray) -> _RaggedArray:
        texts = to_binary_array(*text_bytes).view(pa.large_string())
        ids, counts = array("I"), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                counts.append(len(encoding))
        return _RaggedArray(
            np.array(ids, TOKEN_ID_DTYPE), counts_to_offsets(np.array(counts, np.int64))
        )

    def _forget(self) -> None:
        """Reset the cache to one empty sentinel entry at the maximum hash, which keeps lookups in bounds."""
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._spellings, self._ids = (
            _RaggedArray(np.empty(0, dtype), np.zeros(2, np.int64))
            for dtype in (np.uint8, TOKEN_ID_DTYPE)
        )


_worker_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition, read once and broadcast to the executors, with its end-of-document token id."""

    definition: Broadcast[str]
    digest: str
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> SharedTokenizer:
        content = Path(path).read_bytes()
        return cls(
            spark.sparkContext.broadcast(content.decode()),
            hashlib.sha256(content).hexdigest(),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """See ``Encoder.encode``. Each worker reuses its latest encoder and fragment cache across tasks."""
        if self.digest not in _worker_encoder_cache:
            _worker_encoder_cache.clear()
            _worker_encoder_cache[self.digest] = Encoder(self.definition.value)
        return _worker_encoder_cache[self.digest].encode(texts, self.end_id)


def _splits_at_word_ends(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    return (
        get_steps("pre_tokenizer", "pretokenizers") in _WORDWISE_PRE_TOKENIZERS
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None if tokens may not cover the input bytes exactly."""
    model = config["model"]
    is_plain_bpe = model.get("type") == "BPE" and not (
        model["continuing_subword_prefix"] or model["end_of_word_suffix"]
    )
    if (
        not is_plain_bpe
        or config["normalizer"]
        or config["pre_tokenizer"] != _BYTE_LEVEL_PRE_TOKENIZER
    ):
        return None
    lengths = np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(np.int64)
    return lengths if model["vocab"].keys() >= set(ByteLevel.alphabet()) else None


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions that no token spans: ends of Latin-script words and starts of whitespace."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Lead byte 0xC3 covers the accented Latin-1 letters. Exclude the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    space_starts = (
        np.flatnonzero(is_space[2:] & ~is_letter[1:-1] & (data[1:-1] > ord(" "))) + 2
    )
    is_boundary[
        space_starts[
            (data[space_starts - 1] < 128)
            | ~_IS_WHITESPACE_PENULTIMATE_BYTE[data[space_starts - 2]]
        ]
    ] = True
    return is_boundary
