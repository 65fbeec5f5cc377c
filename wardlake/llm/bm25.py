"""BM25 inverted index for batched threshold queries using block-max WAND (Ding and Suel, 2011).

Scores are normalized by each entry's self-score, so 1 means the query contains all of the entry's
terms and a single threshold works for entries of any length. Duplicate query terms count once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import (
    HashLookup,
    split_by_cost,
    distinct,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    mark_run_starts,
)

_POSTINGS_BATCH_SIZE = 2**20

# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-7


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """A collection's entry and word counts, plus the document frequency (``holders``) of the given sorted ``terms``."""

    entries: int
    words: int
    terms: np.ndarray
    holders: np.ndarray


class Bm25Index:
    """Inverted index over entries of hashed words that retrieves every entry scoring at least ``threshold``.

    If ``enough`` is given, each entry's threshold is lowered so that any ``enough[entry]`` of its words reach it.
    Pass ``collection`` statistics to score a subset of entries as an index of the full collection would.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        threshold: float,
        k1: float = 1.2,
        b: float = 0.75,
        block_postings: int = 16,
        enough: np.ndarray | None = None,
        collection: CollectionStats | None = None,
    ) -> None:
        lengths = np.diff(offsets)
        self._threshold = threshold
        self._end = len(lengths)
        vocabulary, term_ids = np.unique(words, return_inverse=True)
        self._vocabulary = HashLookup(vocabulary)

        keys, term_freqs = np.unique(
            self._key(term_ids, counts_to_row_indices(lengths)), return_counts=True
        )
        terms, entries = np.divmod(keys, self._end + 1)
        stats = collection or CollectionStats(
            len(lengths), len(words), vocabulary, np.bincount(terms)
        )
        doc_freqs = stats.holders[np.searchsorted(stats.terms, vocabulary)][terms]
        idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (
            1 - b + b * lengths[entries] * stats.entries / max(stats.words, 1)
        )
        weights = idf * term_freqs * (k1 + 1) / (term_freqs + length_norm)
        weights /= np.bincount(entries, weights)[entries]

        # Search uses a single threshold, so emulate a lower per-entry threshold by boosting that entry's weights.
        self._boosts = np.ones(len(lengths))
        if enough is not None:
            posting_indices = counts_to_row_indices(term_freqs)
            min_scores = _sum_smallest_weights(
                (weights / term_freqs)[posting_indices],
                entries[posting_indices],
                enough,
            )
            self._boosts = np.maximum((threshold + _SCORE_TOLERANCE) / min_scores, 1)
        weights *= self._boosts[entries]

        self._build_lists(keys, weights, len(vocabulary), block_postings)
        self._build_first_tier(terms, entries, weights, doc_freqs, len(vocabulary))

    def search(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Hits:
        """Run each ``words[start:end]`` as a query."""
        positions, terms = self._vocabulary.find(words)
        term_starts = np.searchsorted(positions, starts)
        term_ends = np.searchsorted(positions, ends)
        cumulative_cost = counts_to_offsets(1 + self._tier_counts[terms])
        results = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in split_by_cost(
            cumulative_cost[term_ends] - cumulative_cost[term_starts],
            _POSTINGS_BATCH_SIZE,
        ):
            active_queries, min_entries, max_entries = self._live_ranges(
                terms, term_starts[batch], term_ends[batch]
            )
            active_queries += batch.start
            counts = term_ends[active_queries] - term_starts[active_queries]
            query_term_keys = distinct(
                counts_to_row_indices(counts) << 32
                | terms[concat_ranges(term_starts[active_queries], counts)]
            )
            for hits in self._block_max_wand(
                query_term_keys >> 32,
                query_term_keys & 0xFFFFFFFF,
                min_entries,
                max_entries,
            ):
                results.append(hits._replace(queries=active_queries[hits.queries]))
        return Hits(*map(np.concatenate, zip(*results)))

    def _key(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return terms * (self._end + 1) + entries

    def _build_lists(
        self,
        keys: np.ndarray,
        weights: np.ndarray,
        vocab_size: int,
        block_postings: int,
    ) -> None:
        """Build concatenated, sentinel-terminated posting lists and the maximum weight of each list and block."""
        sentinel_keys = self._key(np.arange(vocab_size), self._end)
        positions = np.searchsorted(keys, sentinel_keys)
        self._keys, self._weights = np.insert(
            keys, positions, sentinel_keys
        ), np.insert(weights, positions, 0)
        terms, self._entries = np.divmod(self._keys, self._end + 1)
        self._list_maxima = np.maximum.reduceat(
            self._weights, np.flatnonzero(mark_run_starts(terms))
        )
        is_block_start = concat_ranges(0, np.bincount(terms)) % block_postings == 0
        self._block_maxima = np.maximum.reduceat(
            self._weights, np.flatnonzero(is_block_start)
        )
        self._block_last_keys = self._keys[np.roll(is_block_start, -1)]

    def _build_first_tier(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        doc_freqs: np.ndarray,
        vocab_size: int,
    ) -> None:
        """Build a tier that prunes each entry's most common terms while their total weight is under half the threshold."""
        order = np.lexsort((-doc_freqs, entries))
        cumulative_weights = _segmented_cumsum(
            weights[order], mark_run_starts(entries[order])
        )
        pruned = order[cumulative_weights < self._threshold / 2]
        retained = order[cumulative_weights >= self._threshold / 2]
        self._left_out = np.bincount(
            entries[pruned], weights[pruned], minlength=self._end
        )
        self._tier_entries, self._tier_weights = entries[retained], weights[retained]
        self._tier_by_term = np.argsort(terms[retained], kind="stable")
        self._tier_counts = np.bincount(terms[retained], minlength=vocab_size)
        self._tier_offsets = counts_to_offsets(self._tier_counts)

    def _live_ranges(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries that may reach the threshold, with the lowest and highest candidate entry of each.

        A passage has so many common words that their posting list maxima alone exceed any threshold. The
        short first-tier lists give a much tighter upper bound without causing false negatives.
        """
        tier_positions = np.flatnonzero(self._tier_counts[terms])
        starts = np.searchsorted(tier_positions, starts)
        ends = np.searchsorted(tier_positions, ends)
        query_terms = terms[tier_positions][concat_ranges(starts, ends - starts)]
        counts = self._tier_counts[query_terms]
        postings = self._tier_by_term[
            concat_ranges(self._tier_offsets[query_terms], counts)
        ]
        matches = distinct(
            np.repeat(counts_to_row_indices(ends - starts) << 32, counts) | postings
        )
        queries, postings = matches >> 32, matches & 0xFFFFFFFF
        pair_starts = np.flatnonzero(
            mark_run_starts(queries, self._tier_entries[postings])
        )
        queries, entries = (
            queries[pair_starts],
            self._tier_entries[postings[pair_starts]],
        )
        upper_bounds = (
            np.add.reduceat(self._tier_weights[postings], pair_starts)
            + self._left_out[entries]
        )
        queries, entries = (
            column[upper_bounds >= self._threshold - _SCORE_TOLERANCE]
            for column in (queries, entries)
        )
        is_query_start = mark_run_starts(queries)
        return (
            queries[is_query_start],
            entries[is_query_start],
            entries[np.roll(is_query_start, -1)],
        )

    def _block_max_wand(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        min_entries: np.ndarray,
        max_entries: np.ndarray,
    ) -> list[Hits]:
        """Traverse the posting lists with one cursor per (query, term) pair, vectorizing each step across queries."""
        results, num_queries = [], len(min_entries)
        cursors = np.searchsorted(self._keys, self._key(terms, min_entries[queries]))
        while len(cursors):
            order = np.argsort(
                self._key(queries, self._entries[cursors]), kind="stable"
            )
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            entries = self._entries[cursors]

            # The pivot is the first entry at which the cumulative list maxima reach the threshold.
            meets_threshold = (
                _segmented_cumsum(self._list_maxima[terms], mark_run_starts(queries))
                >= self._threshold - _SCORE_TOLERANCE
            )
            pivots = np.full(num_queries, self._end)
            np.minimum.at(pivots, queries[meets_threshold], entries[meets_threshold])
            is_active = (pivots <= max_entries)[queries] & (
                entries <= max_entries[queries]
            )
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
            entries = entries[is_active]

            # Score the pivot only if its block-max upper bound reaches the threshold.
            up_to_pivot = entries <= pivots[queries]
            pivot_queries = queries[up_to_pivot]
            pivot_keys = self._key(terms[up_to_pivot], pivots[queries[up_to_pivot]])
            blocks = np.searchsorted(self._block_last_keys, pivot_keys)
            is_candidate = (
                np.bincount(pivot_queries, self._block_maxima[blocks], num_queries)
                >= self._threshold - _SCORE_TOLERANCE
            )
            should_score = is_candidate[pivot_queries]
            postings = np.searchsorted(self._keys, pivot_keys[should_score])
            term_scores = self._weights[postings] * (
                self._keys[postings] == pivot_keys[should_score]
            )
            scores = np.bincount(pivot_queries[should_score], term_scores, num_queries)
            hits = np.flatnonzero(scores >= self._threshold)
            results.append(
                Hits(hits, pivots[hits], scores[hits] / self._boosts[pivots[hits]])
            )

            # Otherwise skip ahead: no entry can qualify until one of these blocks ends or the next cursor is reached.
            skip_targets = np.full(num_queries, self._end)
            np.minimum.at(
                skip_targets,
                pivot_queries,
                self._block_last_keys[blocks] % (self._end + 1) + 1,
            )
            np.minimum.at(skip_targets, queries[~up_to_pivot], entries[~up_to_pivot])
            next_entries = np.where(is_candidate, pivots + 1, skip_targets)
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, self._key(terms[up_to_pivot], next_entries[pivot_queries])
            )
        return results


def _sum_smallest_weights(
    weights: np.ndarray, entries: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the ``counts[entry]`` smallest weights of each entry."""
    order = np.lexsort((weights, entries))
    smallest_indices = order[
        concat_ranges(0, np.bincount(entries)) < counts[entries[order]]
    ]
    return np.bincount(
        entries[smallest_indices], weights[smallest_indices], minlength=len(counts)
    )


def _segmented_cumsum(values: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets at each segment start. Values must be non-negative."""
    totals = np.cumsum(values)
    return totals - np.maximum.accumulate(
        np.where(is_segment_start, totals - values, 0)
    )
