"""Word shingling, MinHash paths for an LSH forest of prefix tries, and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    row_sums,
    counts_to_row_indices,
    mark_run_starts,
)
from wardlake.llm.words import HashedWords

# A path is packed into a 64-bit integer: the tree index, followed by one MinHash byte per level.
LEVELS = 7

_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class LshForest:
    """An LSH forest (Bawa, Condie and Ganesan, 2005) with a target ``recall`` for pairs at similarity ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 40
    recall: float = 0.99999

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees < 127):
            raise ValueError(
                "the threshold must lie in (0, 1] and the number of trees between 1 and 126"
            )

    def paths(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's path in each tree. Tree 0 is an extra tree, held out of the search to estimate recall."""
        tree_ids = np.arange(self.trees + 1)
        multipliers = (
            mix64(np.arange(1, len(tree_ids) * LEVELS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes = mix64(shingles).astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, permuted), offsets[:-1])
            for multiplier in multipliers
        ]
        labels = (
            (np.array(minhashes) * GOLDEN_GAMMA >> 56)
            .view(np.int64)
            .T.reshape(-1, len(tree_ids), LEVELS)
        )
        return tree_ids << 8 * LEVELS | labels @ 256 ** np.arange(LEVELS)[::-1]

    def prefix_length(self, prefix_histogram: Mapping[int, int]) -> int:
        """Return the longest prefix length whose theoretical and sampled recall meet the target, or 1 if none does.

        ``prefix_histogram`` counts sampled similar pairs by their longest common prefix in any tree.
        """
        for length in range(LEVELS, 1, -1):
            expected_recall = 1 - (1 - self.threshold**length) ** self.trees
            recalled_pairs = sum(
                count
                for common_length, count in prefix_histogram.items()
                if common_length >= length
            )
            if expected_recall >= self.recall and recalled_pairs >= self.recall * sum(
                prefix_histogram.values()
            ):
                return length
        return 1


def compare_path_levels(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether pairs of paths in the same tree match at each level, along a new last axis."""
    return (left ^ right)[..., None] >> 8 * np.arange(LEVELS)[::-1] & 0xFF == 0


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes and the offsets that delimit each set.

    A text with fewer than ``shingle_size`` words yields one shingle: a hash of its words, or of its raw text if it has none.
    """
    words = HashedWords(texts)
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    short_rows = np.flatnonzero(counts == 0)
    fallback_hashes = [
        blake2b(
            words.of(row).tobytes() or texts[row].as_py().encode(), digest_size=8
        ).digest()
        for row in short_rows
    ]
    shingles = np.insert(
        words.grams(shingle_size)[0],
        counts_to_offsets(counts)[short_rows],
        np.frombuffer(b"".join(fallback_hashes), np.uint64),
    )
    offsets = counts_to_offsets(np.maximum(counts, 1))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = mark_run_starts(shingles)
    is_first_occurrence[offsets[:-1]] = True
    return shingles[is_first_occurrence], counts_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in pairwise(offsets.tolist())
    ]


def compute_jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity with a matrix product over shared shingles. The diagonal is 0."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = counts_to_row_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(columns // chunk_size)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] % chunk_size + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % chunk_size] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)
