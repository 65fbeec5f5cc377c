"""Encounter volume and distinct patients over time. All statuses are included, and nulls form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAILY_GRAIN = ("event_date", "facility", "encounter_type")

# 2^14 registers: at most about 8 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_daily_volume(encounters: DataFrame) -> DataFrame:
    """Count encounters and exact distinct patients per date, facility and encounter type."""
    return encounters.groupBy(*DAILY_GRAIN).agg(*_volume_aggregates())


def compute_monthly_rollup(encounters: DataFrame) -> DataFrame:
    """Roll up volume by month, facility and type; ``grain`` distinguishes subtotals from null groups.

    Each patient is counted only on their first row in a group. These counts are additive, so no task
    has to hold the distinct patients of every grain.
    """
    grains = ["type", "facility", "month", "all"]
    rollup_cols = ("month_start", "facility", "encounter_type")
    first_row_flags = [f"first_in_{grain}" for grain in grains]
    patient_window = Window.partitionBy("patient_id").orderBy(*rollup_cols)

    def is_first_in_group(depth: int) -> Column:
        group_key = F.struct("patient_id", *rollup_cols[:depth])
        return F.col("patient_id").isNotNull() & ~group_key.eqNullSafe(
            F.lag(group_key).over(patient_window)
        )

    rollup_level = F.bit_count(F.grouping_id())
    return (
        encounters.select(
            "patient_id",
            F.trunc("event_date", "month").alias("month_start"),
            *rollup_cols[1:],
        )
        # Rebalance on a hash to bound aggregation task size; on the id itself, Spark could not split a skewed key.
        .withColumn("_spread", F.hash("patient_id"))
        .hint("rebalance", "_spread")
        .groupBy("patient_id", *rollup_cols)
        .agg(F.count("*").alias("encounters"))
        .withColumns(
            {
                name: is_first_in_group(depth)
                for depth, name in enumerate(reversed(first_row_flags))
            }
        )
        .groupBy(*rollup_cols)
        .agg(
            F.sum("encounters").alias("encounters"),
            *[F.count_if(name).alias(name) for name in first_row_flags],
        )
        .rollup(*rollup_cols)
        .agg(
            F.lit(grains)[rollup_level].alias("grain"),
            F.sum("encounters").alias("encounters"),
            F.array(*map(F.sum, first_row_flags))[rollup_level].alias(
                "unique_patients"
            ),
        )
        .select("grain", *rollup_cols, "encounters", "unique_patients")
    )


def count_active_patients(encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """Count exact distinct patients per facility and date: daily, new, and active in the trailing ``window_days``.

    A patient becomes active on a visit and lapses after ``window_days`` without another. Running
    totals of activations and lapses avoid duplicating each visit into every window that contains it.
    """
    event_date = F.col("event_date")
    visit_window = Window.partitionBy("facility", "patient_id").orderBy(event_date)
    days_since_prev = F.col("since")
    days_until_next = F.col("until")
    daily_counts = (
        encounters.select("facility", "patient_id", event_date)
        .distinct()
        .withColumn(
            "since", F.datediff(event_date, F.lag(event_date).over(visit_window))
        )
        .withColumn(
            "until", F.datediff(F.lead(event_date).over(visit_window), event_date)
        )
        .groupBy("facility", event_date)
        .agg(
            F.count("*").alias("day_patients"),
            F.count_if(days_since_prev.isNull()).alias("new_patients"),
            F.count_if(
                days_since_prev.isNull() | (days_since_prev > window_days)
            ).alias("joining"),
            F.count_if(
                days_until_next.isNull() | (days_until_next > window_days)
            ).alias("lapsing"),
        )
    )
    facility_window = Window.partitionBy("facility").orderBy(F.unix_date(event_date))
    lapsed_count = F.sum("lapsing").over(
        facility_window.rangeBetween(Window.unboundedPreceding, -window_days)
    )
    active_count = F.sum("joining").over(facility_window) - F.coalesce(
        lapsed_count, F.lit(0)
    )
    return daily_counts.select(
        "facility",
        event_date,
        "day_patients",
        "new_patients",
        active_count.alias("active_patients"),
    )


def build_daily_sketches(encounters: DataFrame) -> DataFrame:
    """Compute the encounter count and a HyperLogLog sketch of patients per facility and date."""
    return encounters.groupBy("event_date", "facility").agg(
        F.count("*").alias("encounters"),
        F.hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("patient_sketch"),
    )


def estimate_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct patients per facility from ``build_daily_sketches`` output."""
    periods = F.create_map(
        *(F.lit("week"), F.trunc("event_date", "week")),
        *(F.lit("month"), F.trunc("event_date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "facility")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias(
                "approx_patients"
            ),
        )
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("encounters"),
        F.count_distinct("patient_id").alias("unique_patients"),
    ]
