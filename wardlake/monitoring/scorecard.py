"""Headline KPIs for the operations dashboard, computed from observed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.risk import is_high_risk
from wardlake.functions.numbers import share
from wardlake.monitoring.availability import (
    AVAILABILITY_SLO,
    compute_monthly_availability,
)
from wardlake.monitoring.health import to_slo_status
from wardlake.monitoring.transport import LATENCY_TARGET_SECONDS, latency_report
from wardlake.operators.relational import union_with_labels
from wardlake.sources.scratch import Materializer, pins_its_steps


@pins_its_steps
def scorecard(
    messages: DataFrame,
    scored: DataFrame,
    uptime: DataFrame,
    health: DataFrame,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return one ``value`` per ``indicator``, with a ``target`` and ``status`` for those that have an SLO."""
    latency_df = latency_report(messages.withColumn("facility", F.lit("all")), pin=pin)
    p95_latency = F.max("p95_seconds")
    availability = share(F.sum("uptime_minutes"), F.sum("window_minutes"))
    pass_rate = share(
        F.count_if(F.col("status") == "OK"),
        F.count_if(F.col("status").isin("OK", "ALERT")),
    )
    indicators = {
        "messages": _aggregate_metric(messages, F.count("*")),
        "p95_latency_seconds": _aggregate_metric(
            latency_df,
            p95_latency,
            LATENCY_TARGET_SECONDS,
            p95_latency < LATENCY_TARGET_SECONDS,
        ),
        "high_risk_patients": _aggregate_metric(scored, F.count_if(is_high_risk())),
        "availability": _aggregate_metric(
            compute_monthly_availability(uptime),
            availability,
            AVAILABILITY_SLO,
            availability >= AVAILABILITY_SLO,
        ),
        "checks_passed": _aggregate_metric(health, pass_rate, 1, pass_rate == 1),
    }
    return union_with_labels("indicator", indicators)


def _aggregate_metric(
    df: DataFrame,
    value: Column,
    target: float | None = None,
    meets_target: Column | None = None,
) -> DataFrame:
    return df.agg(
        value.cast("double").alias("value"),
        F.lit(target).cast("double").alias("target"),
        to_slo_status(F.lit(meets_target).cast("boolean")).alias("status"),
    )
