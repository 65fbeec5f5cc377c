"""Detect license texts and notices, including reformatted or lightly edited copies.

Templates and documents are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003). Each document
fingerprint is looked up in an inverted index of the templates and votes for a template and a start offset.
Only these candidates are verified, using banded Smith-Waterman word alignment around that diagonal.
The template set has a fixed size and is broadcast, so the scan is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.llm.arrays import HashLookup, concat_ranges, mark_run_starts
from wardlake.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlake.llm.tasks import Columns, select_id_and_text, map_texts
from wardlake.llm.words import HashedWords, hash_ngrams

_MATCH_SCHEMA = "doc_id long, license string, form string, start long, end long, coverage double, identity double"

# Winnowing parameters: (n-gram size, window size). They guarantee detection of 3 consecutive
# matching words for short templates and 6 for long ones.
_FINE, _COARSE = (2, 2), (3, 4)
_LONG_TEMPLATE_WORDS = 24
_MIN_VOTE_SHARE = 0.25

# Templates this long contain repeated phrases, so one occurrence votes for many start offsets near the true one.
_REPETITIVE_TEMPLATE_WORDS = 500

# Pack an alignment's score, match count and start offset into one integer so that a max propagates all three.
_SCORE, _MATCH = 2**40, 2**20
_REWARD, _PENALTY = 2 * _SCORE + _MATCH, _SCORE


class Alignment(NamedTuple):
    score: int
    matches: int
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``license``, ``form``, ``start``, ``end``, ``coverage`` and ``identity``.

    Spans are in code points, end exclusive. ``coverage`` is the fraction of template words matched in order,
    and ``identity`` is the fraction of words in the span that matched. When matches overlap, the highest
    score is kept, with ties broken by template order. Null and empty texts produce no matches. Rows are scanned
    independently regardless of id, and other columns are ignored. Templates must have at least three words.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(
        _Matcher(templates, min_coverage)
    )
    return map_texts(
        select_id_and_text(docs), lambda batch: matcher.value.scan(batch), _MATCH_SCHEMA
    )


def winnow(
    word_hashes: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of the n-grams that have the minimum hash in any sliding window."""
    ngrams = hash_ngrams(word_hashes, ngram_size)
    num_windows = max(len(ngrams) - window_size + 1, 0)
    window_minima = ngrams[:num_windows].copy()
    for shift in range(1, window_size):
        np.minimum(
            window_minima, ngrams[shift : shift + num_windows], out=window_minima
        )
    is_selected = np.zeros(len(ngrams), bool)
    for shift in range(window_size):
        is_selected[shift : shift + num_windows] |= (
            ngrams[shift : shift + num_windows] == window_minima
        )
    return ngrams[is_selected], np.flatnonzero(is_selected)


def align_in_band(
    template: np.ndarray,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    bounds: np.ndarray,
    band_width: int,
) -> list[Alignment]:
    """Return the best local alignment for each start offset. Template word i may align with any of the
    ``band_width`` words beginning at start + i. ``bounds`` gives each alignment's allowed word range, end exclusive.
    """
    columns = np.arange(band_width)
    candidate_ids = np.arange(len(starts))
    cells = np.zeros((len(starts), band_width), np.int64)
    best, last_positions = np.zeros((2, len(starts)), np.int64)
    for row, word in enumerate(template):
        positions = starts[:, None] + row + columns
        is_match = (
            (word_hashes.take(positions, mode="clip") == word)
            & (positions >= bounds[:, :1])
            & (positions < bounds[:, 1:])
        )
        scores = np.where(cells >= _SCORE, cells, row + columns) + np.where(
            is_match, _REWARD, -_PENALTY
        )
        np.maximum(scores[:, :-1], cells[:, 1:] - _PENALTY, out=scores[:, :-1])
        cells = (
            np.maximum.accumulate(scores + columns * _PENALTY, axis=1)
            - columns * _PENALTY
        )
        best_columns = cells.argmax(axis=1)
        improved = cells[candidate_ids, best_columns] > best
        best[improved], last_positions[improved] = (
            cells[candidate_ids, best_columns][improved],
            positions[candidate_ids, best_columns][improved],
        )
    fields = (
        best // _SCORE,
        best % _SCORE // _MATCH,
        starts + best % _MATCH,
        last_positions,
    )
    return list(map(Alignment, *(field.tolist() for field in fields)))


class _FingerprintIndex:
    """Inverted index from fingerprint to template and position, for one set of winnowing parameters."""

    def __init__(
        self, templates: dict[int, np.ndarray], scale: tuple[int, int]
    ) -> None:
        self._scale = scale
        fingerprints = [
            winnow(word_hashes, *scale) for word_hashes in templates.values()
        ]
        hashes, positions = map(np.concatenate, zip(*fingerprints))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._positions = positions[order]
        self.templates = np.repeat(
            list(templates),
            [len(template_hashes) for template_hashes, _ in fingerprints],
        )[order]
        self._lookup = HashLookup(self._hashes)

    def votes(self, words: HashedWords) -> np.ndarray:
        """Return the template index, text index and implied start word offset for each matching fingerprint."""
        hashes, positions = winnow(words.hashes, *self._scale)
        hits, posting_starts = self._lookup.find(hashes)
        counts = (
            np.searchsorted(self._hashes, hashes[hits], side="right") - posting_starts
        )
        postings = concat_ranges(posting_starts, counts)
        hit_positions = np.repeat(positions[hits], counts)
        return np.array(
            [
                self.templates[postings],
                words.text_of[hit_positions],
                hit_positions - self._positions[postings],
            ]
        )


class _Matcher:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        template_words = HashedWords(
            pa.array([template.text for template in templates], pa.string())
        )
        required_words = HashedWords(
            pa.array([template.key_words for template in templates], pa.string())
        )
        excluded_words = HashedWords(
            pa.array([template.foreign_words for template in templates], pa.string())
        )
        if not len(templates) or template_words.counts.min() < 3:
            raise ValueError(
                "there must be a template, and each needs at least three words"
            )
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._wording = [
            template_words.of(template_id) for template_id in range(len(templates))
        ]
        self._key_words = [
            set(required_words.of(template_id).tolist())
            for template_id in range(len(templates))
        ]
        self._foreign_words = [
            set(excluded_words.of(template_id).tolist())
            for template_id in range(len(templates))
        ]
        # Keep the band radius below the template length so an alignment cannot shift to an adjacent occurrence.
        self._drift = np.clip(template_words.counts // 4, 3, template_words.counts - 1)
        self._repetitive = template_words.counts >= _REPETITIVE_TEMPLATE_WORDS

        templates_by_scale: dict[tuple[int, int], dict[int, np.ndarray]] = {}
        for template_id, word_hashes in enumerate(self._wording):
            templates_by_scale.setdefault(
                _COARSE if len(word_hashes) >= _LONG_TEMPLATE_WORDS else _FINE, {}
            )[template_id] = word_hashes
        self._indexes = [
            _FingerprintIndex(group, scale)
            for scale, group in templates_by_scale.items()
        ]
        self._min_votes = _MIN_VOTE_SHARE * np.bincount(
            np.concatenate([index.templates for index in self._indexes])
        )

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = HashedWords(batch["text"])
        is_covered = np.zeros(len(words.hashes), bool)
        selected = []
        for template_id, alignment in sorted(
            self._alignments(words), key=lambda pair: (-pair[1].score, *pair)
        ):
            if not is_covered[alignment.first : alignment.last + 1].any():
                is_covered[alignment.first : alignment.last + 1] = True
                selected.append(
                    (
                        alignment.first,
                        alignment.last,
                        alignment.matches,
                        template_id,
                        len(self._wording[template_id]),
                    )
                )
        (
            first_positions,
            last_positions,
            match_counts,
            template_ids,
            template_lengths,
        ) = (
            np.array(sorted(selected), np.int64).reshape(-1, 5).T
        )
        return (
            batch["doc_id"].take(words.text_of[first_positions]),
            [self._templates[template_id].license for template_id in template_ids],
            [self._templates[template_id].form for template_id in template_ids],
            *words.character_spans(first_positions, last_positions),
            match_counts / template_lengths,
            match_counts / (last_positions - first_positions + 1),
        )

    def _alignments(self, words: HashedWords) -> Iterator[tuple[int, Alignment]]:
        template_ids, text_ids, starts = self._candidates(words)
        for template_id in np.unique(template_ids).tolist():
            mask = template_ids == template_id
            template = self._wording[template_id]
            band_radius = self._drift[template_id]
            bounds = np.column_stack(
                [words.offsets[text_ids[mask]], words.offsets[text_ids[mask] + 1]]
            )
            for alignment in set(
                align_in_band(
                    template,
                    words.hashes,
                    starts[mask] - band_radius,
                    bounds,
                    2 * band_radius + 1,
                )
            ):
                if alignment.matches >= self._min_coverage * len(template):
                    span_words = set(
                        words.hashes[alignment.first : alignment.last + 1].tolist()
                    )
                    if (
                        self._key_words[template_id] <= span_words
                        and not self._foreign_words[template_id] & span_words
                    ):
                        yield template_id, alignment

    def _candidates(self, words: HashedWords) -> np.ndarray:
        """Return (template, text, start) candidates with enough votes, counting nearby offsets to tolerate edits."""
        votes = np.hstack([index.votes(words) for index in self._indexes])
        candidates, vote_counts = np.unique(votes, axis=1, return_counts=True)
        template_ids, text_ids, starts = candidates
        vote_keys = np.sort((votes[0] << 40) + votes[2])
        candidate_keys = (template_ids << 40) + starts
        min_keys = candidate_keys - self._drift[template_ids]
        max_keys = candidate_keys + self._drift[template_ids]
        support = np.searchsorted(vote_keys, max_keys, side="right") - np.searchsorted(
            vote_keys, min_keys
        )
        # For repetitive templates, keep only the start offset with the most votes in each band.
        bands = starts // np.where(self._repetitive, self._drift, 1)[template_ids]
        order = np.lexsort((-vote_counts, bands, text_ids, template_ids))
        order = order[(support >= self._min_votes[template_ids])[order]]
        return candidates[
            :,
            order[mark_run_starts(template_ids[order], text_ids[order], bands[order])],
        ]
