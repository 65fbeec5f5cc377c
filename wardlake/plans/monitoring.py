"""Plans that report on the health of feeds, tables and services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical.encounters import merge_changes
from wardlake.monitoring import availability, facilities, health, raw_feeds, transport
from wardlake.monitoring.scorecard import scorecard
from wardlake.operators.relational import union_by_name, union_with_labels
from wardlake.plans import inputs
from wardlake.sources.deliveries import detect_header_drift
from wardlake.sources.feeds import (
    CSV_FEEDS,
    ENCOUNTER_COLUMNS,
    read_archived_feeds,
    read_archived_feed,
)

_RECORD_FEEDS = ("encounters", "claims", "billing", "labs")
_PATIENT_FEEDS = (*_RECORD_FEEDS, "hl7_messages")


def health_report(spark: SparkSession, archive: str) -> DataFrame:
    """Check the merged encounters for freshness, schema drift, null rates and row count, with an overall status."""
    return health.check_table_health(
        merge_changes(inputs.encounters(spark, archive), inputs.changes(spark, archive))
    )


def facility_freshness(
    spark: SparkSession, archive: str, max_lag_days: int = 2
) -> DataFrame:
    """Flag stale facility feeds that a table-level freshness check would miss."""
    return facilities.compute_feed_lag(inputs.encounters(spark, archive), max_lag_days)


def daily_volume_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Flag days when a facility's volume drops or spikes relative to its baseline from recent weeks."""
    return facilities.detect_volume_anomalies(inputs.encounters(spark, archive))


def feed_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the null rate and approximate distinct count for every column of every CSV feed."""
    feed_dfs = read_archived_feeds(spark, archive, CSV_FEEDS)
    return union_with_labels(
        "feed", {feed: raw_feeds.profile_columns(df) for feed, df in feed_dfs.items()}
    )


def duplicate_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate IDs in each feed, distinguishing exact duplicates from conflicting records."""
    feed_dfs = read_archived_feeds(spark, archive, _RECORD_FEEDS)
    return union_with_labels(
        "feed",
        {
            feed: raw_feeds.find_duplicate_ids(df, df.columns[0])
            for feed, df in feed_dfs.items()
        },
    )


def orphan_references(spark: SparkSession, archive: str) -> DataFrame:
    """List patient and provider IDs missing from the registries, whose facts therefore cannot join to profiles."""
    checks = (
        ("patient_id", "demographics", _PATIENT_FEEDS),
        ("provider_id", "providers", ["encounters"]),
    )
    return union_by_name(
        raw_feeds.find_orphan_ids(
            read_archived_feeds(spark, archive, feeds),
            read_archived_feed(spark, archive, registry),
            key,
        )
        for key, registry, feeds in checks
    )


def hot_patient_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Find hot keys: patient IDs that account for an unusually large share of a feed's rows."""
    feed_dfs = read_archived_feeds(spark, archive, _PATIENT_FEEDS)
    return union_with_labels(
        "feed",
        {
            feed: raw_feeds.find_frequent_patient_ids(df)
            for feed, df in feed_dfs.items()
        },
    )


def layer_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile encounter row counts between Bronze and Silver, by facility and drop reason."""
    raw_df = read_archived_feed(spark, archive, "encounters")
    return raw_feeds.reconcile_encounters(raw_df, inputs.encounters(spark, archive))


def file_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report the missing and unexpected columns of every delivered encounter file."""
    return detect_header_drift(
        read_archived_feed(spark, archive, "encounter_files"), ENCOUNTER_COLUMNS
    )


def message_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Detect JSON fields added, dropped or renamed by producers, by topic and day."""
    return transport.detect_field_drift(
        read_archived_feed(spark, archive, "broker_records")
    )


def broker_offset_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find missing broker offset ranges so that the records can be requested again."""
    return transport.offset_gaps(read_archived_feed(spark, archive, "broker_records"))


def ingest_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Report each facility's exact message latency percentiles against the 45-second SLO."""
    return transport.latency_report(read_archived_feed(spark, archive, "hl7_messages"))


def availability_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report each service's monthly availability against the 99.99% SLO."""
    return availability.compute_monthly_availability(
        read_archived_feed(spark, archive, "service_uptime")
    )


def availability_error_budget(spark: SparkSession, archive: str) -> DataFrame:
    """Report the share of its rolling 30-day error budget that each service has used, by day."""
    return availability.compute_error_budget(
        read_archived_feed(spark, archive, "service_uptime")
    )


def operations_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the dashboard KPIs: volume, latency, HIGH-risk patients, availability and table health."""
    messages_df, uptime_df = (
        read_archived_feed(spark, archive, feed)
        for feed in ("hl7_messages", "service_uptime")
    )
    return scorecard(
        messages_df,
        inputs.load_scored_profiles(spark, archive),
        uptime_df,
        health_report(spark, archive),
    )
