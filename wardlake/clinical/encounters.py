"""Validation, deduplication and change data capture (CDC) for encounters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.privacy import LINEAGE_COLUMN, tag_lineage
from wardlake.functions.text import as_code, as_title, is_non_empty
from wardlake.functions.times import ensure_timestamp, utc_date
from wardlake.operators.changes import (
    ChangeFeedSpec,
    get_changed_keys,
    merge_in_phases,
    replay_in_order,
)
from wardlake.operators.relational import first_per_key, nulls_last_sort_key

SILVER_SCHEMA = (
    "encounter_id string, patient_id string, event_time timestamp, facility string, encounter_type string, "
    "provider_id string, status string, event_date date"
)

# Compaction sort order within a date partition. Clusters each patient's encounters into few files.
CLUSTER_ORDER = ("patient_id", "encounter_id")

ENCOUNTER_CHANGE_LAYOUT = ChangeFeedSpec(key="encounter_id", value="status")

# Statuses of encounters that were modified after being recorded.
CHANGED_STATUSES = ("AMENDED", "CANCELLED")

_TIE_BREAK_COLUMNS = (
    "patient_id",
    "facility",
    "encounter_type",
    "provider_id",
    "status",
)


def get_rejection_conditions(raw_df: DataFrame) -> dict[str, Column]:
    """Return the conditions that invalidate a raw encounter, keyed by reason. They never evaluate to null."""
    return {
        "bad_event_time": ensure_timestamp(raw_df, "event_time").isNull(),
        "missing_patient": ~is_non_empty("patient_id"),
    }


def deduplication_sort_key() -> Column:
    """Return an ascending sort key that ranks an encounter's latest row first, breaking ties deterministically."""
    return nulls_last_sort_key(
        -F.unix_micros("event_time"), *map(F.col, _TIE_BREAK_COLUMNS)
    )


def normalise_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid rows, normalise them and add the UTC ``event_date``."""
    return _add_event_date(_normalise_columns(raw_df))


def clean_encounters(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row per encounter ID, normalised and with its UTC ``event_date``.

    IDs keep their whitespace and case. The transformation is idempotent.
    """
    # Unparseable timestamps sort last and are dropped afterwards; filtering first would parse each one twice.
    order_by = [
        F.desc_nulls_last("event_time"),
        *map(F.asc_nulls_last, _TIE_BREAK_COLUMNS),
    ]
    return _add_event_date(
        first_per_key(_normalise_columns(raw_df), ["encounter_id"], order_by)
    )


def _normalise_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(is_non_empty("patient_id")).select(
        "encounter_id",
        "patient_id",
        ensure_timestamp(raw_df, "event_time").alias("event_time"),
        as_code("facility").alias("facility"),
        as_title("encounter_type").alias("encounter_type"),
        "provider_id",
        as_code("status").alias("status"),
    )


def _add_event_date(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_time").isNotNull()).withColumn(
        "event_date", utc_date("event_time")
    )


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse ``event_time`` and add ``event_date`` for inserts. No other fields are cleaned or validated."""
    if "event_time" not in changes.columns:
        return changes
    parsed_changes = changes.withColumn(
        "event_time", ensure_timestamp(changes, "event_time")
    )
    return parsed_changes.withColumn("event_date", utc_date("event_time"))


def merge_changes(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply status updates, then deletes, then inserts. The feed may omit the insert-only columns."""
    return merge_in_phases(encounters, parse_changes(changes), ENCOUNTER_CHANGE_LAYOUT)


def merge_with_lineage(
    encounters: DataFrame, changes: DataFrame, base_source: str, change_source: str
) -> DataFrame:
    """Merge as in ``merge_changes`` and tag each row with the source that last wrote it."""
    return merge_in_phases(
        tag_lineage(encounters, base_source),
        tag_lineage(parse_changes(changes), change_source),
        replace(ENCOUNTER_CHANGE_LAYOUT, stamps=(LINEAGE_COLUMN,)),
    )


def replay_changes(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes in ``change_seq`` order with last-write-wins semantics."""
    return replay_in_order(encounters, parse_changes(changes), ENCOUNTER_CHANGE_LAYOUT)


def get_affected_values(
    changes: DataFrame, encounters: DataFrame, column: str
) -> DataFrame:
    """Return the distinct ``column`` values of changed encounters from both before and after the replay."""
    before_df = encounters.join(
        get_changed_keys(changes, ENCOUNTER_CHANGE_LAYOUT), "encounter_id", "left_semi"
    )
    return (
        before_df.unionByName(replay_changes(before_df, changes))
        .select(column)
        .distinct()
    )


def count_changed() -> Column:
    """Return an aggregate expression that counts amended or cancelled encounters."""
    return F.count_if(F.col("status").isin(*CHANGED_STATUSES))
