"""Reconstruct hospital stays from admission messages and derive the hourly census."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.times import period_index, seconds_between
from wardlake.operators.relational import first_per_key, scalar_aggregate, union_by_name

_HOUR = timedelta(hours=1)


def get_current_stays(admissions: DataFrame) -> DataFrame:
    """Return the latest admission record per encounter, excluding stays cancelled or discharged before admission."""
    complete_df = admissions.dropna(
        subset=["encounter_id", "event_time", "admitted_at"]
    )
    latest_df = first_per_key(
        complete_df,
        ["encounter_id"],
        list(map(F.desc, ("event_time", "receipt_no", "item_no"))),
    )
    is_excluded = (F.col("event_type") == "cancel") | (
        F.col("discharged_at") < F.col("admitted_at")
    )
    columns = (
        "encounter_id",
        "patient_id",
        "facility",
        "patient_class",
        "admitted_at",
        "discharged_at",
    )
    return latest_df.filter(~is_excluded.eqNullSafe(True)).select(*columns)


def compute_hourly_census(stays: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute hourly occupancy, patient flow and length of stay per facility over the arrival range of ``messages``.

    ``present`` counts the stays in progress at the start of the hour. Each stay produces at most two
    events regardless of its length, and the running total is computed over pre-aggregated hourly counts.
    """

    def to_hour_index(timestamp: Column | str) -> Column:
        return period_index(timestamp, _HOUR).alias("hour")

    first_hour, last_hour = (
        scalar_aggregate(messages, to_hour_index(agg_fn("received_at")))
        for agg_fn in (F.min, F.max)
    )
    stay_hours = seconds_between("admitted_at", "discharged_at") / _HOUR.total_seconds()
    hour_spine = (
        stays.select("facility")
        .distinct()
        .withColumn("hours", F.sequence(first_hour, last_hour))
    )
    events = [
        stays.select(
            "facility", to_hour_index("admitted_at"), F.lit(True).alias("begins")
        ),
        stays.dropna(subset=["discharged_at"]).select(
            "facility", to_hour_index("discharged_at"), stay_hours.alias("length")
        ),
        hour_spine.select(
            "facility",
            F.explode("hours").alias("hour"),
            F.lit(True).alias("is_reported"),
        ),
    ]
    net_admissions = F.col("admitted") - F.col("discharged")
    return (
        union_by_name(events)
        .groupBy("facility", "hour")
        .agg(
            F.count("begins").alias("admitted"),
            F.count("length").alias("discharged"),
            F.avg("length").alias("mean_stay_hours"),
            F.bool_or("is_reported").alias("is_reported"),
        )
        .withColumn(
            "present",
            F.sum(net_admissions).over(Window.partitionBy("facility").orderBy("hour"))
            - net_admissions,
        )
        .filter("is_reported")
        .withColumn(
            "hour_start",
            F.timestamp_seconds(F.col("hour") * int(_HOUR.total_seconds())),
        )
        .select(
            "facility",
            "hour_start",
            "present",
            "admitted",
            "discharged",
            "mean_stay_hours",
        )
    )
