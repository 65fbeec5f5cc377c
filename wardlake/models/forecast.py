"""Daily encounter forecasts per facility, from a weekly level and day-of-week seasonality.

The level is the mean of recent weeks. If the latest week differs significantly from that mean, it is
treated as a level shift and only the latest week is used. Each facility's seasonality is shrunk
toward the pooled seasonality of all facilities, which stabilizes forecasts for small facilities.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import share
from wardlake.sources.scratch import Materializer, pins_its_steps

_LEVEL_WEEKS = 4
_SEASONALITY_WEEKS = 8

# A week more than this many Poisson standard deviations from the recent mean is a level shift.
_LEVEL_SHIFT_DEVIATIONS = 3

# Weight of the pooled seasonality prior, as a pseudo-count of a facility's own encounters.
_GROUP_SEASONALITY_WEIGHT = 200


def count_daily_encounters(encounters: DataFrame) -> DataFrame:
    """Count encounters per facility and date, as ``actual``."""
    return encounters.groupBy("facility", "event_date").agg(
        F.count("*").alias("actual")
    )


def forecast_daily_encounters(
    daily_counts: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for each facility with history before that date.

    ``daily_counts`` is the output of ``count_daily_encounters``.
    """
    actual = F.col("actual")
    day_offset = F.datediff("event_date", F.lit(start_date))

    def sum_trailing_weeks(weeks: int) -> Column:
        return F.sum(F.when(day_offset >= -7 * weeks, actual).otherwise(0))

    history = daily_counts.filter((day_offset < 0) & F.col("facility").isNotNull())
    latest_week = sum_trailing_weeks(1)
    weekly_mean = sum_trailing_weeks(_LEVEL_WEEKS) / _LEVEL_WEEKS
    level = F.when(
        F.abs(latest_week - weekly_mean)
        > _LEVEL_SHIFT_DEVIATIONS * F.sqrt(weekly_mean),
        latest_week,
    ).otherwise(weekly_mean)
    weekday = F.pmod(day_offset, 7).alias("weekday")
    facility_counts = history.groupBy("facility", weekday).agg(
        sum_trailing_weeks(_SEASONALITY_WEEKS).alias("own")
    )
    pooled_counts = facility_counts.groupBy("weekday").agg(F.sum("own").alias("group"))

    facility_window = Window.partitionBy("facility")
    pseudo_count = _GROUP_SEASONALITY_WEIGHT * share(
        "group", F.sum("group").over(facility_window)
    )
    weekday_share = (F.col("own") + pseudo_count) / (
        F.sum("own").over(facility_window) + _GROUP_SEASONALITY_WEIGHT
    )
    return (
        history.groupBy("facility")
        .agg(level.alias("level"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(facility_counts, ["facility", "weekday"], "left")
        .join(pooled_counts, "weekday", "left")
        .fillna(0, subset=["own", "group"])
        .withColumn("forecast", F.col("level") * weekday_share)
        .filter(F.col("weekday") < days)
        .withColumn("day", F.explode(F.sequence("weekday", F.lit(days - 1), F.lit(7))))
        .select(
            "facility",
            F.date_add(F.lit(start_date), "day").alias("event_date"),
            "forecast",
        )
    )


@pins_its_steps
def backtest(encounters: DataFrame, days: int = 14, *, pin: Materializer) -> DataFrame:
    """Hold out the last ``days`` days, forecast them from earlier data, and return forecasts with actuals."""
    daily_counts = pin(count_daily_encounters(encounters))
    end_date = daily_counts.agg(F.max("event_date")).first()[0] or date.max
    forecast = forecast_daily_encounters(
        daily_counts, end_date - timedelta(days=days - 1), days
    )
    with_actuals = forecast.join(
        daily_counts, ["facility", "event_date"], "left"
    ).fillna(0, subset=["actual"])
    return with_actuals.select("facility", "event_date", "actual", "forecast")
