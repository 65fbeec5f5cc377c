"""Sessionisation: group each key's events into spells, in which consecutive events are at most ``gap`` apart.

A spell is a row of keys, ``first_time``, ``last_time`` and counts. Spells can be merged
incrementally, so late-arriving events need only the stored spells, not the original events.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.times import period_index, shift_timestamp


def preaggregate_spells(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one partial spell per key and time bucket of length ``gap``.

    Events in the same bucket always belong to the same spell. The number of partial spells per key
    is bounded by the time span of its events, regardless of event count.
    """
    return (
        events.groupBy(*keys, period_index(time_col, gap).alias("_period"))
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .drop("_period")
    )


def merge_spells(
    spells: DataFrame, keys: Sequence[str], gap: timedelta, count_cols: Iterable[str]
) -> DataFrame:
    """Merge each key's spells that overlap or are at most ``gap`` apart, summing their counts."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    merge_cutoff = shift_timestamp(
        F.max("last_time").over(window.rowsBetween(Window.unboundedPreceding, -1)), gap
    )
    return (
        spells.withColumn("_opens", F.col("first_time") > merge_cutoff)
        .withColumn("_spell", F.count_if("_opens").over(window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .drop("_spell")
    )
