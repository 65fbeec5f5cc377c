"""Detect and redact PII by scoring high-recall candidate spans with boosted trees.

Well-formed values are always redacted. In addition, high-recall patterns generate overlapping candidates
(``personal_spans``), boosted trees score each on its format and context, and a per-kind threshold on the
calibrated probability selects the spans to redact. Scanning reads each text in full and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.boosting import BoostedTrees, fit_boosted_trees
from wardlake.llm.personal_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    candidate_spans,
    find_rule_based_spans,
    extract_span_features,
)
from wardlake.llm.tasks import (
    Columns,
    map_text_column,
    select_id_and_text,
    map_texts,
    sanitize_text,
)

# (kind, start, end, certain, probability), where ``certain`` marks a rule-based match.
Finding = tuple[str, int, int, bool, float]

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"
_FEATURE_COUNT = len(extract_span_features("", Span(KINDS[0], 0, 0)))
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by kind."""
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        matched_texts = dict(
            zip(matched_rows.to_pylist(), texts.take(matched_rows).to_pylist())
        )
        accepted = {row: [] for row in matched_texts}
        for row, span, probability in self._accept(matched_texts):
            accepted[row].append((span, probability))
        return [
            (
                _resolve_overlapping_spans(matched_texts[row], accepted[row])
                if row in matched_texts
                else []
            )
            for row in range(len(texts))
        ]

    def _accept(self, texts: Mapping[int, str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (row, span) for row, text in texts.items() for span in candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            probabilities = self.trees.probabilities(
                _build_feature_matrix((texts[row], span) for row, span in batch)
            )
            for (row, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    yield row, span, probability


def train_detector(
    annotations: DataFrame, max_texts: int = 20_000, false_negative_cost: float = 2.0
) -> PiiDetector:
    """Train a detector on at most ``max_texts`` annotated passages, sampled by hash.

    ``annotations`` has ``text`` and ``spans`` (kind, start, end) columns; nulls are treated as empty. A
    candidate is labelled positive if it exactly matches an annotated span. A quarter of the texts is held
    out to calibrate the trees and tune each kind's threshold, with one false negative costing as much as
    ``false_negative_cost`` false positives. Without annotations, every candidate is redacted.
    """
    passages_df = annotations.select(sanitize_text(), "spans").distinct()
    sample = passages_df.orderBy(F.xxhash64("text", "spans")).limit(max_texts).collect()
    candidates = [
        (row, text, span)
        for row, (text, _) in enumerate(sample)
        for span in candidate_spans(text)
    ]
    ground_truth = [
        {Span(span.kind, span.start, span.end) for span in spans or () if span}
        for _, spans in sample
    ]

    features = _build_feature_matrix((text, span) for _, text, span in candidates)
    labels = np.array([span in ground_truth[row] for row, _, span in candidates], bool)
    kinds = np.array([span.kind for _, _, span in candidates], str)
    is_holdout = np.array([row % 4 == 3 for row, _, _ in candidates], bool)
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout]).calibrated(
        features[is_holdout], labels[is_holdout]
    )

    probabilities = trees.probabilities(features)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _find_min_cost_threshold(
            probabilities[mask], labels[mask], false_negative_cost
        )
        for kind, mask in holdout_masks.items()
    }
    return PiiDetector(trees, thresholds)


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end, certain, probability) per row, with code point offsets.

    Null or empty texts have no spans. Rows are scanned independently, regardless of id, and other columns
    are ignored. Overlapping candidates are resolved by highest probability, then earliest start, then longest span.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], detector.find(batch["text"])

    return map_texts(
        select_id_and_text(docs), scan_batch, f"doc_id long, spans {_FINDINGS_TYPE}"
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving all rows, other columns and nulls."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        findings_per_text = detector.find(texts)
        redacted = [
            _redact(text.as_py(), findings) if findings else None
            for text, findings in zip(texts, findings_per_text)
        ]
        return pa.array(redacted, texts.type)

    return docs.withColumn(
        "text",
        F.coalesce(map_text_column(docs.sparkSession, redact_batch, "string"), "text"),
    )


def _build_feature_matrix(candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
    return np.array(
        [extract_span_features(text, span) for text, span in candidates], float
    ).reshape(-1, _FEATURE_COUNT)


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest holdout cost, breaking ties by proximity to the theoretical optimum."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probabilities >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )


def _resolve_overlapping_spans(
    text: str, accepted: list[tuple[Span, float]]
) -> list[Finding]:
    """Return all rule-based spans, plus accepted candidates that overlap nothing or extend a same-kind rule-based span."""
    findings = [(*span, True, 1.0) for span in find_rule_based_spans(text)]
    unassigned, candidate_label = 0, len(KINDS) + 1
    char_labels = np.full(len(text), unassigned, np.uint8)
    for kind, start, end, _, _ in findings:
        char_labels[start:end] = KINDS.index(kind) + 1
    for span, probability in sorted(
        accepted, key=lambda pair: (-pair[1], pair[0].start, -pair[0].end)
    ):
        span_labels = set(char_labels[span.start : span.end].tolist())
        if unassigned in span_labels and span_labels <= {
            unassigned,
            KINDS.index(span.kind) + 1,
        }:
            char_labels[span.start : span.end] = candidate_label
            findings.append((*span, False, probability))
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
