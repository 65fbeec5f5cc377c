"""Message stream metrics: volume by event time, latency by arrival time and data quality by delivery."""

from __future__ import annotations

from datetime import timedelta
from posixpath import basename

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.clinical.messages import latency_seconds
from wardlake.functions.times import parse_time, period_start, shift_timestamp, utc_date
from wardlake.layers.lakehouse import Lakehouse
from wardlake.monitoring.transport import check_null_rates
from wardlake.sources.batch_log import Batch
from wardlake.sources.feeds import read_messages
from wardlake.streaming.batches import (
    Trigger,
    report_batch,
    for_each_delivery,
    maintain_summary,
)

# Limits the rank error of approximate percentiles to 1 / 1,000 of the group's row count.
_PERCENTILE_ACCURACY = 1_000

_HOUR = timedelta(hours=1)
_MAX_ALERTS_SHOWN = 20


def count_messages(
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    period: timedelta = timedelta(minutes=15),
    late_from: timedelta = timedelta(seconds=60),
    **trigger: Trigger,
) -> StreamingQuery:
    """Count total and late messages per facility, type and event-time ``period``, without dropping late data."""
    group_cols = ("period_date", "period_start", "facility", "message_type")
    events = (
        messages.withColumn("event_time", parse_time("event_time"))
        .filter(F.col("event_time").isNotNull())
        .withColumn("period_start", period_start("event_time", period))
        .withColumn("period_date", utc_date("period_start"))
        .select(
            *group_cols,
            (F.col("received_at") >= shift_timestamp("event_time", late_from)).alias(
                "is_late"
            ),
        )
    )

    def aggregate_counts(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_cols).agg(
            F.count("*").alias("messages"), F.count_if("is_late").alias("late_messages")
        )

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*group_cols)
            .sum("messages", "late_messages")
            .toDF(*updates_df.columns)
        )

    return maintain_summary(
        events,
        lake.message_volume,
        group_cols,
        aggregate_counts,
        merge_counts,
        checkpoint,
        **trigger,
    )


def track_latency(
    messages: DataFrame, lake: Lakehouse, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Estimate p50 and p95 latency per facility and arrival hour, accepting messages in any order.

    The state is one small mergeable sketch per facility and hour, regardless of message volume.
    """
    group_cols = ("facility", "hour_start")
    percentiles = F.percentile_approx("latency", [0.5, 0.95], _PERCENTILE_ACCURACY)
    hourly_df = (
        messages.withColumns(
            {
                "hour_start": period_start("received_at", _HOUR),
                "latency": latency_seconds(),
            }
        )
        .filter(F.col("latency").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("measured"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p95_seconds"),
        )
    )
    return maintain_summary(
        hourly_df,
        lake.message_latency,
        group_cols,
        summarise=lambda batch_df: batch_df.withColumn(
            "hour_date", utc_date("hour_start")
        ),
        merge=lambda existing_df, updates_df: updates_df,
        checkpoint=checkpoint,
        **trigger,
    )


def check_deliveries(
    spark: SparkSession, inbox: str, root: str, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Record and report null-rate checks for each JSON Lines delivery, overall and per facility.

    See ``for_each_delivery`` for the inbox layout. A malformed line counts as a message with null fields.
    """
    check_log = Lakehouse(spark, root).delivery_checks

    def check_delivery(path: str, batch: Batch) -> None:
        check_log.append(
            check_null_rates(read_messages(spark, path)).withColumn(
                "delivery", F.lit(basename(path))
            ),
            batch,
        )
        checks_df = check_log.read(batch)
        is_alert = F.col("status") == "ALERT"
        overall_check = checks_df.filter(F.col("scope") == "delivery").first()
        alerts = (
            checks_df.filter(is_alert)
            .orderBy("scope", F.desc("null_count"), "facility")
            .take(_MAX_ALERTS_SHOWN)
        )
        summary = (
            f"{overall_check.messages} messages, {overall_check.verdict}"
            if overall_check
            else "no messages"
        )
        report_batch(
            batch,
            "; ".join([f"{basename(path)} has {summary}", *map(_format_alert, alerts)]),
        )

    return for_each_delivery(spark, inbox, check_delivery, checkpoint, **trigger)


def _format_alert(check: Row) -> str:
    scope_label = (
        "the delivery"
        if check.scope == "delivery"
        else check.facility or "messages without a facility"
    )
    return f"{check.column_name} {check.null_rate:.1%} null in {scope_label}"
