"""Test PII detection and redaction. All addresses and numbers are synthetic test data."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import create_corpus_df
from tests.support import create_df
from wardlake.llm import queries
from wardlake.llm.boosting import fit_boosted_trees
from wardlake.llm.personal_data import redact_personal_data, train_detector
from wardlake.llm.personal_spans import (
    PREFILTER_PATTERN,
    candidate_spans,
    find_rule_based_spans,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "25",
    "6",
    "1.2.3",
    "4111 1111 1111 1111",
    "5550100",
    "é",
]


def reference_spans(text):
    spans = []
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(digits[::-1])
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 14 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return spans


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@example("a@b.c_d@e.f@g.h @i.j@k.l")
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_rule_based_spans(text) == reference_spans(text)


def test_prefilter_accepts_all_texts_with_candidate_spans():
    def separator_variants(word, symbol):
        obfuscations = product(("", " "), "[(", [word], "])", ("", " "))
        return [symbol, f" {word} ", *map("".join, obfuscations)]

    domains = ["example", "a_b", "-", "é", "٣", "²"]
    addresses = product(
        ["jane"],
        separator_variants("at", "@"),
        domains,
        separator_variants("dot", "."),
        domains,
    )
    texts = [*map("".join, addresses), "dead:beef::cafe", "FE::AB"]
    assert all(map(candidate_spans, texts))
    assert pc.match_substring_regex(pa.array(texts), PREFILTER_PATTERN).false_count == 0


def test_boosted_tree_probabilities_are_calibrated_on_holdout_set():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (9000, 3)).astype(float)
    true_probabilities = np.where(
        (features[:, 0] > 1) ^ (features[:, 1] > 3), 0.85, 0.1
    )
    labels = rng.random(9000) < true_probabilities
    model = fit_boosted_trees(features[:5000], labels[:5000], trees=10, depth=3)
    probabilities = model.calibrated(
        features[5000:7000], labels[5000:7000]
    ).probabilities(features[7000:])
    assert np.abs(probabilities - true_probabilities[7000:]).mean() < 0.03


def test_redacts_all_candidates_when_trained_without_annotations(spark):
    unannotated_df = create_df(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        [(None, None)],
    )
    redacted_df = redact_personal_data(
        create_corpus_df(spark, [(1, "order 000-12-3456")]),
        train_detector(unannotated_df),
    )
    assert re.fullmatch(r"order \[\w+\]", redacted_df.first().text)
