"""Tests that approximate and iterative plans match exact results within their error bounds."""

import math
from fractions import Fraction

import pytest

from tests.brute_force import compute_exact_pagerank
from tests.support import assert_rows_equal, collect_rows, run_sql
from wardlake.plans import (
    activity,
    activity_sql,
    monitoring,
    monitoring_sql,
    patients,
    patients_sql,
    streams,
    streams_sql,
)


def pair_with_exact_results(result, sql, archive, num_key_columns):
    """Assert that the keys match, then pair each row's non-key values with the exact values for the same key."""
    exact_by_key = {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_rows(run_sql(sql, archive))
    }
    assert_rows_equal(result.select(range(num_key_columns)), exact_by_key)
    return [
        (row[num_key_columns:], exact_by_key[row[:num_key_columns]])
        for row in collect_rows(result)
    ]


def assert_near_rank(estimate, sorted_values, quantile, rank_tolerance):
    min_rank = max(
        1,
        math.floor(
            (Fraction(quantile) - Fraction(rank_tolerance)) * len(sorted_values)
        ),
    )
    max_rank = math.ceil(
        (Fraction(quantile) + Fraction(rank_tolerance)) * len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("plan", [monitoring.feed_profile])
def test_profile_is_exact_except_for_distinct_counts(archive, result):
    for (*stats, approx_distinct), (
        *exact_stats,
        exact_distinct,
    ) in pair_with_exact_results(
        result, monitoring_sql.EXACT_COLUMN_PROFILES_SQL, archive, 2
    ):
        assert stats == exact_stats
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


@pytest.mark.parametrize("plan", [activity.unique_patients_approx])
def test_merged_sketches_do_not_double_count_patients(archive, result):
    for (encounter_count, approx_distinct), (
        exact_count,
        exact_distinct,
    ) in pair_with_exact_results(
        result, activity_sql.EXACT_PATIENTS_BY_PERIOD_SQL, archive, 3
    ):
        assert encounter_count == exact_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


@pytest.mark.parametrize("plan", [patients.lab_ranges_approx])
def test_lab_range_rank_error_is_within_half_percent(archive, result):
    for (count, *estimates), (sorted_values,) in pair_with_exact_results(
        result, patients_sql.RESULTS_BY_TEST_AND_SEX, archive, 2
    ):
        assert count == len(sorted_values)
        for estimate, quantile in zip(
            estimates, ("0.025", "0.5", "0.975"), strict=True
        ):
            assert_near_rank(estimate, sorted_values, quantile, "0.005")


@pytest.mark.parametrize("plan", [streams.stream_latency_approx])
def test_streaming_latency_rank_error_is_within_one_percent(archive, result):
    for (count, *estimates), (sorted_values,) in pair_with_exact_results(
        result, streams_sql.LATENCIES_BY_HOUR, archive, 2
    ):
        assert count == len(sorted_values)
        for estimate, quantile in zip(estimates, ("0.5", "0.95"), strict=True):
            assert_near_rank(estimate, sorted_values, quantile, "0.01")


@pytest.mark.parametrize("plan", [activity.provider_handoff_rank])
def test_provider_ranks_match_exact_pagerank(archive, result):
    edges = collect_rows(run_sql(activity_sql.HANDOFFS_SQL, archive))
    exact_scores = compute_exact_pagerank(
        run_sql("FROM providers", archive)["provider_id"].to_pylist(), edges
    )
    assert sorted(result["provider_id"].to_pylist()) == sorted(exact_scores)
    for provider_id, handoffs_in, handoffs_out, score in collect_rows(result):
        assert handoffs_in == sum(
            weight for _, target, weight in edges if target == provider_id
        )
        assert handoffs_out == sum(
            weight for source, _, weight in edges if source == provider_id
        )
        assert score == pytest.approx(exact_scores[provider_id], rel=1e-3)
