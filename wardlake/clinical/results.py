"""Select authoritative reports and detect abnormal episodes in lab results and vital signs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.items import VALUE_COLUMNS
from wardlake.operators.ordered import scan_in_order
from wardlake.operators.relational import first_per_key, null_safe_join
from wardlake.sources.scratch import Materializer, pins_its_steps

SERIES_KEY = ("encounter_id", "code")
RESULT_KEY = (*SERIES_KEY, "event_time")

_SOURCE_COLUMNS = (
    "receipt_no",
    "item_no",
    "patient_id",
    "encounter_id",
    "facility",
    "order_id",
)
RESULT_COLUMNS = (*_SOURCE_COLUMNS, "code", "event_time", "event_type", *VALUE_COLUMNS)

# Ordered from lowest to highest precedence. Any other event type ranks below all of these.
_STATUS_PRECEDENCE = ("preliminary", "final", "corrected", "withdrawn")


def has_result_key() -> Column:
    """Return whether all of an observation's ``RESULT_KEY`` columns are non-null."""
    return (
        F.col("encounter_id").isNotNull()
        & F.col("code").isNotNull()
        & F.col("event_time").isNotNull()
    )


def is_withdrawn() -> Column:
    return F.col("event_type").eqNullSafe("withdrawn")


def select_authoritative_reports(observations: DataFrame) -> DataFrame:
    """Return the rows of the highest-precedence report for each result, breaking ties by latest receipt."""
    precedence = F.coalesce(
        F.array_position(F.lit(list(_STATUS_PRECEDENCE)), F.col("event_type")), F.lit(0)
    )
    order_by = [
        precedence.desc(),
        *map(F.desc, ("received_at", "receipt_no", "item_no")),
    ]
    report_key = [*RESULT_KEY, "receipt_no", "event_type"]
    selected_reports = first_per_key(observations, RESULT_KEY, order_by).select(
        *report_key
    )
    # Use a sort-merge join: most results have one report, so both sides have similar row counts regardless of file size.
    return null_safe_join(
        observations, selected_reports.hint("merge"), report_key, "left_semi"
    )


@pins_its_steps
def abnormal_episodes(
    results: DataFrame, min_readings: int, *, pin: Materializer
) -> DataFrame:
    """Return each maximal run of at least ``min_readings`` consecutive out-of-range readings in a series.

    Runs are identified by the running count of normal readings (gaps and islands). The count uses ``scan_in_order``
    to handle skew, because a bedside monitor can send a large share of all readings for one encounter.
    """
    value = F.col("value_number")
    event_time = F.col("event_time")
    results_with_range = results.filter(
        value.isNotNull() & F.coalesce("range_low", "range_high").isNotNull()
    )
    is_abnormal = (
        (value < F.col("range_low")) | (value > F.col("range_high"))
    ).eqNullSafe(True)
    readings = first_per_key(
        results_with_range, RESULT_KEY, [F.desc("item_no")]
    ).select(
        *RESULT_KEY, "patient_id", "facility", value, is_abnormal.alias("is_abnormal")
    )
    scan_kwargs = {
        "following": {"next_time": event_time},
        "running": {"run": (~F.col("is_abnormal")).cast("int")},
    }
    abnormal_readings = pin(
        scan_in_order(
            pin(readings), SERIES_KEY, ["event_time"], **scan_kwargs, pin=pin
        ).filter("is_abnormal")
    )

    run_key = [*SERIES_KEY, "run"]
    episodes = abnormal_readings.groupBy(*run_key).agg(
        F.min(event_time).alias("started_at"),
        F.count("*").alias("readings"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.max_by("next_time", event_time).alias("recovered_at"),
    )
    alert_reading = F.max(
        F.struct(event_time.alias("alert_time"), "patient_id", "facility")
    ).alias("alerting")
    alerts = (
        first_per_key(abnormal_readings, run_key, [event_time.asc()], min_readings)
        .groupBy(*run_key)
        .agg(alert_reading)
    )
    return (
        episodes.filter(F.col("readings") >= min_readings)
        .join(alerts, run_key)
        .select(
            *SERIES_KEY,
            "started_at",
            "alerting.*",
            "readings",
            "lowest",
            "highest",
            "recovered_at",
        )
    )
