"""Tests for secret detection and forest-based false-positive filtering. All credentials here are synthetic."""

import re
from random import Random

import pytest

from tests.llm.support import create_corpus_df
from tests.support import assert_rows_equal, create_df
from wardlake.llm.queries import read_table
from wardlake.llm.secret_scan import find_candidates, scan_secrets, train_forest

HEX = "0123456789abcdef"


def random_string(alphabet, length):
    return "".join(Random(length).choices(alphabet, k=length))


def test_quoted_value_is_single_candidate_unless_it_contains_nested_candidate(spark):
    cases = [
        ('passphrase = "{}"', r"four small \"green\" boats"),
        ('"Authorization": "Bearer {}"', random_string(HEX, 40)),
        ('auth_url = "mysql://app:{}@db/"', random_string(HEX, 12)),
        ('query = "user=jo&token={}&page=2"', random_string(HEX, 12)),
        ('note: "I pasted {} by mistake"', random_string(HEX, 40)),
        ('password = "{}', random_string(HEX, 12)),
        ('password = "{}"', "a@" * 50_000),
    ]
    docs_df = create_corpus_df(
        spark, enumerate(template.format(value) for template, value in cases)
    )
    assert_rows_equal(
        find_candidates(docs_df).select("doc_id", "value"),
        enumerate(value for _, value in cases),
    )


def test_reports_all_candidates_when_trained_without_labels(spark):
    schema = "path string, before string, value string, after string, is_secret boolean"
    docs_df = create_corpus_df(spark, [(1, "x" * 30)])
    for label, expected_count in ((None, 1), (False, 0)):
        assert (
            scan_secrets(
                docs_df, train_forest(create_df(spark, schema, [(*[None] * 4, label)]))
            ).count()
            == expected_count
        )
