"""Rule-based PII matching, candidate span generation and feature extraction for candidate scoring.

Every pattern runs in linear time in the text length, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date", "address")
RULE_BASED_KINDS = KINDS[:4]

_AT = r"(?:@| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

# PREFILTER_PATTERN runs in Arrow, where \w is ASCII-only, so allow any non-ASCII character in a domain.
_DOMAIN_CHAR_PATTERN = r"(?:[\w-]|[^\x00-\x7f])"

# Every span contains a digit or an @, except obfuscated email addresses and letter-only IPv6 addresses.
PREFILTER_PATTERN = rf"[0-9@]|{_AT}{_DOMAIN_CHAR_PATTERN}+{_DOT}{_DOMAIN_CHAR_PATTERN}|[A-Fa-f]:[A-Fa-f]*:"


class Span(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_EMAIL_LOCAL_PART_RE = re.compile(r"[A-Za-z0-9._%+-]*+")
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_SEQUENCE_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_STREET_SUFFIX_PATTERN = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"
)
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?:{pattern})(?!\w)"))
    for kind, pattern in (
        (
            "email",
            rf"\w[\w.%+-]{{0,63}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}",
        ),
        ("ip", r"[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}"),
        ("ip", r"[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}"),
        ("card", r"[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}"),
        ("phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
        ("phone", r"[0-9](?:[ ./-]?[0-9]){6,12}"),
        ("ssn", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        (
            "birth_date",
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        ),
        (
            "address",
            rf"[0-9]{{1,5}}(?: [A-Z][a-z]{{1,30}}){{1,3}} (?:{_STREET_SUFFIX_PATTERN})",
        ),
    )
]

# A four-digit group may belong to a card number or to an adjacent number, so every group starts a candidate.
_CARD_LOOKAHEAD_RE = re.compile(
    r"(?<!\w)(?=([0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{1,7})(?!\w))"
)

# Context keywords grouped by PII kind; the last group indicates a non-PII number.
_CONTEXT_KEYWORD_PATTERNS = [
    re.compile(rf"\b(?:{keywords})", re.IGNORECASE)
    for keywords in (
        "e-?mail|write to|contact|reach",
        "phone|tel|call|mobile|cell|fax",
        "card|visa|master|amex|paid|payment",
        "ssn|social security|taxpayer",
        "iban|account|bank",
        "born|birth|dob",
        "order|tracking|invoice|isbn|serial|ticket|reference|sku|version|total|published|updated",
    )
]
_CONTEXT_CHARACTERS = 32

# Issuer identification number (IIN) prefixes of the major card networks.
_CARD_ISSUER_PREFIXES = ("22", "23", "24", "25", "26", "27", "3", "4", "5", "6")


def find_rule_based_spans(text: str) -> list[Span]:
    """Find well-formed email addresses, IP addresses, card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IPV4_RE, _has_valid_octets),
        (
            "card",
            _DIGIT_SEQUENCE_RE,
            lambda value: 14 <= len(_extract_digits(value)) <= 19
            and _passes_luhn(_extract_digits(value)),
        ),
        (
            "phone",
            _INTERNATIONAL_PHONE_RE,
            lambda value: 10 <= len(_extract_digits(value)) <= 15,
        ),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def candidate_spans(text: str) -> list[Span]:
    """Find possible PII, including loosely formatted or obfuscated values. The spans may overlap."""
    pattern_spans = (
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    )
    card_spans = (
        Span("card", *match.span(1)) for match in _CARD_LOOKAHEAD_RE.finditer(text)
    )
    return list(dict.fromkeys([*pattern_spans, *card_spans]))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Extract features describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARACTERS]
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        sum(map(str.isalpha, value)),
        *(
            sum(group_lengths),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            max(group_lengths),
        ),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", ":", "/", "@", "(", "[", "dot")
        ),
        value.startswith("0"),
        value.startswith(_CARD_ISSUER_PREFIXES)
        and _passes_luhn(_extract_digits(value)),
        bool(re.search(r"[0-9][ .)/:-]{1,2}\Z", left_context)),
        bool(re.match(r"[ ./:-][0-9]", right_context)),
        *(
            bool(pattern.search(context))
            for pattern in _CONTEXT_KEYWORD_PATTERNS
            for context in (left_context, right_context)
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain; a forward scan would retry at every letter of a long word."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        local_part_length = _EMAIL_LOCAL_PART_RE.match(
            text[min_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield Span("email", domain.start() - local_part_length, domain.end())
        min_start = domain.end() if local_part_length else domain.start()


def _has_valid_octets(address: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in address.split(".")
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
