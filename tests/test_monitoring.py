"""Boundary tests for table health checks and service level objectives (SLOs)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df, collect_rows
from wardlake.monitoring.availability import (
    compute_error_budget,
    compute_monthly_availability,
)
from wardlake.monitoring.facilities import detect_volume_anomalies
from wardlake.monitoring.health import TableExpectations, check_table_health
from wardlake.monitoring.scorecard import scorecard
from wardlake.sources.feeds import ARCHIVE_SCHEMAS

EXPECTATIONS = TableExpectations(
    columns=("id", "day"), date_column="day", rarely_null=("id",)
)
DAY = date(2025, 3, 1)


def table(spark, row_count, null_count=0):
    return spark.range(row_count).select(
        F.when(F.col("id") >= null_count, F.col("id")).alias("id"),
        F.lit(DAY).alias("day"),
    )


def run_table_checks(df, **options):
    return {
        name: tuple(result)
        for _, name, *result, _ in collect_rows(
            check_table_health(df, EXPECTATIONS, **options)
        )
    }


@pytest.mark.parametrize(
    ("nulls", "status", "verdict"), [(1999, "OK", "MET"), (2000, "ALERT", "BREACHED")]
)
def test_null_rate_threshold_is_checked_before_rounding(spark, nulls, status, verdict):
    checks = run_table_checks(table(spark, 100_000, nulls))
    assert checks["null_anomaly[id]"] == (status, 0.02, None)
    assert checks["SLA/SLO"] == (verdict, None, None)


def test_empty_table_fails_only_row_count_check(spark):
    assert run_table_checks(table(spark, 0)) == {
        "freshness": ("OK", None, "None"),
        "schema_drift": ("OK", None, "missing=[] unexpected=[]"),
        "null_anomaly[id]": ("OK", 0.0, None),
        "row_count": ("ALERT", 0.0, None),
        "SLA/SLO": ("BREACHED", None, None),
    }


def test_missing_column_is_reported_without_failing_job(spark):
    checks = run_table_checks(
        table(spark, 3).withColumnRenamed("id", "key").withColumn("extra", F.lit(1))
    )
    assert checks["schema_drift"] == (
        "ALERT",
        None,
        "missing=['id'] unexpected=['extra', 'key']",
    )
    assert checks["null_anomaly[id]"] == ("ALERT", 1.0, None)


@pytest.mark.parametrize(
    ("not_before", "status"), [(DAY, "OK"), (date(2025, 3, 2), "ALERT")]
)
def test_freshness_check_enforces_not_before_date(spark, not_before, status):
    assert run_table_checks(table(spark, 3), not_before=not_before)["freshness"] == (
        status,
        None,
        "2025-03-01",
    )


def test_availability_slo_is_checked_before_rounding(spark):
    reports = [
        ("just", DAY, 9999.0, 10000.0),
        ("nearly", DAY, 9998.999, 10000.0),
        ("retired", DAY, 0.0, 0.0),
    ]
    monthly_df = compute_monthly_availability(
        create_df(spark, ARCHIVE_SCHEMAS["service_uptime"], reports * 2)
    )
    assert_rows_equal(
        monthly_df.select("service", "availability", "status"),
        [
            ("just", 0.9999, "MET"),
            ("nearly", 0.9999, "BREACHED"),
            ("retired", 0.0, "BREACHED"),
        ],
    )


def test_error_budget_uses_rolling_30_day_window(spark):
    reports = [
        ("a", DAY.replace(day=day), uptime, 10000.0)
        for day, uptime in {1: 9997.0, 30: 1e4, 31: 1e4}.items()
    ]
    budget_df = compute_error_budget(
        create_df(spark, ARCHIVE_SCHEMAS["service_uptime"], reports)
    )
    assert_rows_equal(
        budget_df.select(F.day("report_date"), "budget_used"),
        [(1, 3.0), (30, 1.5), (31, 0.0)],
    )


def test_zero_volume_is_low_and_volumes_at_thresholds_are_ok(spark):
    latest_counts = {"silent": 0, "half": 3, "double": 12, "surge": 13}
    baseline_rows = [
        (facility, DAY.replace(day=day))
        for facility in latest_counts
        for day in (1, 8, 15, 22)
    ] * 6
    latest_rows = [
        (facility, DAY.replace(day=29))
        for facility, count in latest_counts.items()
        for _ in range(count)
    ]
    volume_status_df = detect_volume_anomalies(
        create_df(
            spark, "facility string, event_date date", baseline_rows + latest_rows
        )
    )
    assert_rows_equal(
        volume_status_df.filter("day(event_date) = 29").select("facility", "status"),
        [("silent", "LOW"), ("half", "OK"), ("double", "OK"), ("surge", "HIGH")],
    )


def test_scorecard_compares_metrics_to_slos(spark):
    """Latencies span 27 to 46 seconds, so p95 (the 19th of 20) equals the target and breaches the strict limit."""
    event_times = [*(f"2025-03-01 00:00:{second}" for second in range(14, 34)), "soon"]
    message_rows = [(event_time, at("2025-03-01 00:01")) for event_time in event_times]
    messages_df = create_df(
        spark, "event_time string, received_at timestamp", message_rows
    )
    scored_df = create_df(spark, "risk_tier string", [("HIGH",), ("HIGH",), ("LOW",)])
    uptime_df = create_df(
        spark,
        ARCHIVE_SCHEMAS["service_uptime"],
        [("a", DAY, 9999.0, 1e4), ("b", DAY, 1e4, 1e4)],
    )
    health_df = create_df(
        spark, "status string", [("OK",), ("OK",), ("OK",), ("ALERT",), ("BREACHED",)]
    )
    assert_rows_equal(
        scorecard(messages_df, scored_df, uptime_df, health_df),
        [
            ("messages", 21.0, None, None),
            ("p95_latency_seconds", 45.0, 45.0, "BREACHED"),
            ("high_risk_patients", 2.0, None, None),
            ("availability", 0.99995, 0.9999, "MET"),
            ("checks_passed", 0.75, 1.0, "BREACHED"),
        ],
    )
