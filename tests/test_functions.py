"""Tests for parsing and normalizing dirty input. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df
from wardlake.functions.numbers import sum_money, parse_number
from wardlake.functions.text import as_code, as_title
from wardlake.functions.times import parse_time, utc_date


def assert_column_mapping(spark, column_func, cases):
    input_df = create_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(input_df.select("text", column_func("text")), cases.items())


def test_parse_time_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2025-03-01": at("2025-03-01 00:00"),
        " 2025-03-01 10:20:30 ": at("2025-03-01 10:20:30"),
        "2025-03-09T02:30:00": at("2025-03-09 02:30"),
        "2025-03-01T10:20:30.1234567891Z": at("2025-03-01 10:20:30.123456"),
        "2025-03-01T23:30:00-02:00": at("2025-03-02 01:30"),
        "2025-03-01 00:30:00+0530": at("2025-02-28 19:00"),
        "2024-02-29T12:00:00+01": at("2024-02-29 11:00"),
    }
    assert_column_mapping(spark, parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(spark):
    out_of_range = [
        "2025-02-29",
        "2025-13-01",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01 10:00:00+25:00",
    ]
    malformed = [
        None,
        "",
        "now",
        "10:30",
        "03/01/2025",
        "\t2025-03-01",
        "2025-03-01\n",
        "2025-03-01 10:00:00 EST",
    ]
    assert_column_mapping(spark, parse_time, dict.fromkeys(out_of_range + malformed))


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    cases = {
        "1969-12-31 23:59:59.999999": date(1969, 12, 31),
        "2025-03-01 00:00:00": date(2025, 3, 1),
    }
    assert_column_mapping(spark, lambda column: utc_date(parse_time(column)), cases)


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {"12": 12.0, " -1.50 ": -1.5, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    invalid_inputs = [
        None,
        "",
        " ",
        "$1,200.00",
        "12,50",
        "<0.10",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "٣",
    ]
    assert_column_mapping(
        spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_casing_is_unicode_aware_and_trimming_preserves_tabs(spark):
    assert_column_mapping(
        spark,
        as_code,
        {" straße ": "STRASSE", "β-hcg\t": "Β-HCG\t", "": "", None: None},
    )
    title_cases = {
        " WALK-IN  clinic ": "Walk-in  Clinic",
        "o'neil élan": "O'neil Élan",
        "\tER": "\ter",
    }
    assert_column_mapping(spark, as_title, title_cases)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.001] * 5, 0.01),
        ([1e12, 0.005, -1e12], 0.01),
        ([1e300, 1.0], 1e300),
        ([None], 0.0),
        ([], 0.0),
    ],
)
def test_sum_money_is_exact_and_rounds_half_up(spark, amounts, total):
    amounts_df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    assert amounts_df.agg(sum_money(F.col("amount"))).first()[0] == total
