"""Detect stale encounter feeds and volume drops or spikes per facility, which table-level checks can miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.monitoring.health import to_check_status
from wardlake.operators.relational import scalar_aggregate


def compute_feed_lag(encounters: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Compute how many days each facility's latest encounter lags the latest across all facilities."""
    facility_stats = encounters.groupBy("facility").agg(
        F.count("*").alias("encounters"), F.max("event_date").alias("latest_event_date")
    )
    return (
        facility_stats.withColumn(
            "as_of_date", scalar_aggregate(facility_stats, F.max("latest_event_date"))
        )
        .withColumn("lag_days", F.datediff("as_of_date", "latest_event_date"))
        .withColumn("status", to_check_status(F.col("lag_days") <= max_lag_days))
    )


def detect_volume_anomalies(
    encounters: DataFrame,
    lookback_weeks: int = 4,
    min_active_weeks: int = 3,
    min_baseline: float = 5,
    max_ratio: float = 2,
) -> DataFrame:
    """Compare each facility's daily volume with its same-weekday mean over the previous ``lookback_weeks``.

    A day is LOW or HIGH if it differs from the baseline by more than a factor of ``max_ratio``, and
    UNKNOWN if the baseline has too little data. Each daily count is exploded to the later dates whose
    baseline includes it, which also produces rows for zero-volume days without a calendar table.
    """
    daily_counts = encounters.groupBy("facility", "event_date").count()
    weeks_ago = F.col("weeks_ago")
    count = F.col("count")
    volume = F.col("encounters")
    baseline = F.col("baseline")
    status = (
        F.when(
            (baseline < min_baseline) | (F.col("active_weeks") < min_active_weeks),
            "UNKNOWN",
        )
        .when(volume * max_ratio < baseline, "LOW")
        .when(volume > baseline * max_ratio, "HIGH")
        .otherwise("OK")
    )
    return (
        daily_counts.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .withColumn("event_date", F.date_add("event_date", weeks_ago * 7))
        .filter(
            F.col("event_date") <= scalar_aggregate(daily_counts, F.max("event_date"))
        )
        .groupBy("facility", "event_date")
        .agg(
            F.sum(F.when(weeks_ago == 0, count).otherwise(0)).alias("encounters"),
            (F.sum(F.when(weeks_ago > 0, count).otherwise(0)) / lookback_weeks).alias(
                "baseline"
            ),
            F.count_if(weeks_ago > 0).alias("active_weeks"),
        )
        .select("facility", "event_date", volume, baseline, status.alias("status"))
    )
