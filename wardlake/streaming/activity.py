"""Sessionization of the message stream to track patient sessions and facility link outages."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.clinical.messages import ORDER, RESULT, extract_patient_events
from wardlake.functions.times import seconds_between, shift_timestamp, utc_date
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.relational import scalar_aggregate
from wardlake.operators.spells import merge_spells, preaggregate_spells
from wardlake.sources.tables import Partition, Table
from wardlake.streaming.batches import Trigger, get_spanned_dates, maintain_summary

SESSION_GAP = timedelta(hours=2)
MAX_LINK_GAP = timedelta(minutes=15)


def track_sessions(
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    gap: timedelta = SESSION_GAP,
    **trigger: Trigger,
) -> StreamingQuery:
    """Sessionize each patient's messages by event time. A late message can merge two sessions."""
    message_type = F.col("message_type")
    counts = {
        "messages": F.count("*"),
        "orders": F.count_if(message_type == ORDER),
        "results": F.count_if(message_type == RESULT),
    }
    events = extract_patient_events(messages)
    return _maintain_sessions(
        events,
        lake.patient_sessions,
        "patient_id",
        "event_time",
        gap,
        counts,
        checkpoint,
        **trigger,
    )


def sessions(lake: Lakehouse) -> DataFrame:
    """Return all patient sessions, including open ones."""
    column_mapping = {"first_time": "session_start", "last_time": "session_end"}
    return (
        lake.patient_sessions.read()
        .drop("last_date")
        .withColumnsRenamed(column_mapping)
    )


def track_links(
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    gap: timedelta = MAX_LINK_GAP,
    **trigger: Trigger,
) -> StreamingQuery:
    """Sessionize each facility's messages by arrival time to record when its link was active."""
    return _maintain_sessions(
        messages,
        lake.link_activity,
        "facility",
        "received_at",
        gap,
        {},
        checkpoint,
        **trigger,
    )


def silences(lake: Lakehouse, gap: timedelta = MAX_LINK_GAP) -> DataFrame:
    """Return each facility's periods of link inactivity longer than ``gap``.

    Ongoing periods have a null ``resumed_at`` and are measured up to the latest arrival from any facility.
    """
    activity_df = lake.link_activity.read()
    resumed_at = F.lead("first_time").over(
        Window.partitionBy("facility").orderBy("first_time")
    )
    gap_end = F.coalesce(
        "resumed_at", scalar_aggregate(activity_df, F.max("last_time"))
    )
    return (
        activity_df.filter(F.col("facility").isNotNull())
        .select(
            "facility",
            F.col("last_time").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", gap_end))
        .filter(F.col("silent_seconds") > gap.total_seconds())
    )


def _maintain_sessions(
    events: DataFrame,
    table: Table,
    key: str,
    time_col: str,
    gap: timedelta,
    counts: Mapping[str, Column],
    checkpoint: str,
    **trigger: Trigger,
) -> StreamingQuery:
    """Maintain a session table partitioned by session end date.

    Each micro-batch merges sessions only for its own keys, and only in the affected partitions.
    """
    partition_cols = {"last_date": utc_date("last_time")}
    return maintain_summary(
        events,
        table,
        [key],
        summarise=lambda batch_df: preaggregate_spells(
            batch_df, [key], time_col, gap, counts
        ).withColumns(partition_cols),
        merge=lambda existing_df, updates_df: merge_spells(
            existing_df.unionByName(updates_df), [key], gap, counts
        ).withColumns(partition_cols),
        affected=lambda updates_df: _find_affected_partitions(table, updates_df, gap),
        checkpoint=checkpoint,
        **trigger,
    )


def _find_affected_partitions(
    table: Table, updates_df: DataFrame, gap: timedelta
) -> set[Partition]:
    """Return the dates within ``gap`` of new sessions, plus later partitions with sessions overlapping those dates."""
    nearby_dates = get_spanned_dates(
        updates_df,
        shift_timestamp("first_time", -gap),
        shift_timestamp("last_time", gap),
    )
    later_dates = {
        date
        for date in table.partitions() - nearby_dates
        if nearby_dates and date > min(nearby_dates)
    }
    if not later_dates:
        return nearby_dates
    nearby_dates_col = F.lit(sorted(nearby_dates)).cast("array<date>")
    overlaps = F.exists(
        nearby_dates_col,
        lambda date: date.between(utc_date("first_time"), F.col("last_date")),
    )
    return nearby_dates | table.partitions_of(table.read(later_dates).filter(overlaps))
