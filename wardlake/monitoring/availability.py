"""Service availability from daily uptime reports.

Identical reports are deduplicated, and reports with a null or non-finite value contribute zero minutes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import is_finite, share
from wardlake.monitoring.health import to_slo_status

# Availability service-level objective (SLO): 99.99%.
AVAILABILITY_SLO = 0.9999

_MINUTE_COLUMNS = ("uptime_minutes", "window_minutes")


def compute_monthly_availability(
    reports: DataFrame, slo: float = AVAILABILITY_SLO
) -> DataFrame:
    """Compute availability (uptime / window minutes) per service and month, or 0 for an empty window.

    The SLO status is based on the unrounded value.
    """
    availability = share(*_MINUTE_COLUMNS)
    return _sum_minutes_by_period(
        reports, F.trunc("report_date", "month").alias("month_start")
    ).select(
        "*",
        F.round(availability, 6).alias("availability"),
        F.lit(slo).alias("slo"),
        to_slo_status(availability >= slo).alias("status"),
    )


def compute_error_budget(
    reports: DataFrame, slo: float = AVAILABILITY_SLO, days: int = 30
) -> DataFrame:
    """Compute the fraction of the error budget used over the trailing ``days`` days, per service and date."""
    allowed_downtime_rate = float(1 - Decimal(str(slo)))
    trailing_window = (
        Window.partitionBy("service")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(1 - days, 0)
    )
    window_minutes = F.col("window_minutes")
    return (
        _sum_minutes_by_period(reports, F.col("report_date"))
        .select(
            "service",
            "report_date",
            F.sum(window_minutes).over(trailing_window).alias("window_minutes"),
            F.sum(window_minutes - F.col("uptime_minutes"))
            .over(trailing_window)
            .alias("downtime_minutes"),
        )
        .withColumn(
            "budget_used",
            F.try_divide("downtime_minutes", window_minutes * allowed_downtime_rate),
        )
    )


def _sum_minutes_by_period(reports: DataFrame, period: Column) -> DataFrame:
    is_valid = is_finite(F.col("uptime_minutes")) & is_finite(F.col("window_minutes"))
    return (
        reports.select("service", "report_date", *_MINUTE_COLUMNS)
        .distinct()
        .groupBy("service", period)
        .agg(
            *[
                F.sum(F.when(is_valid, F.col(name)).otherwise(0.0)).alias(name)
                for name in _MINUTE_COLUMNS
            ]
        )
    )
