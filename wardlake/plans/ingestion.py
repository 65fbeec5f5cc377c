"""Plans that ingest raw feeds into Bronze and Silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.encounters import get_rejection_conditions, merge_changes
from wardlake.clinical.facts import FACT_FEEDS, typed_facts
from wardlake.layers import bronze, gates, silver
from wardlake.layers.refresh import refresh_all
from wardlake.operators.relational import union_with_labels
from wardlake.plans import inputs
from wardlake.sources.broker import decode_records
from wardlake.sources.feeds import (
    CHANGE_FEED,
    CSV_FEEDS,
    read_archived_feeds,
    read_archived_feed,
)
from wardlake.sources.scratch import new_scratch_path, temporary_pins


def bronze_encounters(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the encounters CSV feed as is, adding the ingestion time and source file."""
    with inputs.raw_files(spark, archive, ["encounters"]) as raw_dir:
        return bronze.ingest_feed(
            inputs.create_lakehouse(spark), raw_dir, "encounters"
        ).read()


def bronze_all_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest all six CSV feeds and return control totals (row, null and character counts) for each column."""
    with inputs.raw_files(spark, archive, CSV_FEEDS) as raw_dir:
        ingested = bronze.ingest_feeds(inputs.create_lakehouse(spark), raw_dir)
    totals = {
        feed: bronze.compute_control_totals(ingested[feed], columns)
        for feed, columns in CSV_FEEDS.items()
    }
    return union_with_labels("feed", totals)


def bronze_delivered_files(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest small delivered encounter files, mapping each file's columns by its own header."""
    return bronze.ingest_deliveries(
        inputs.create_lakehouse(spark),
        read_archived_feed(spark, archive, "encounter_files"),
    ).read()


def decode_broker_records(spark: SparkSession, archive: str) -> DataFrame:
    """Decode each broker record once, classifying its payload as valid, empty or malformed."""
    return decode_records(read_archived_feed(spark, archive, "broker_records"))


def clean_encounters(spark: SparkSession, archive: str) -> DataFrame:
    """Normalise, validate and deduplicate the raw encounters."""
    return inputs.encounters(spark, archive)


def encounter_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Write valid and invalid raw encounters to separate tables, and return the invalid ones with rejection reasons."""
    lake = inputs.create_lakehouse(spark)
    raw = read_archived_feed(spark, archive, "encounters")
    gates.quarantine(
        raw,
        get_rejection_conditions(raw),
        lake.accepted_encounters,
        lake.rejected_encounters,
    )
    return lake.rejected_encounters.read()


def silver_publish(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the six Silver tables and return their row counts, broken down by date for encounters."""
    lake = inputs.create_lakehouse(spark)
    silver.publish(lake, read_archived_feeds(spark, archive, CSV_FEEDS))

    def count_rows(feed: str) -> DataFrame:
        table = lake.silver(feed)
        return (
            table.read()
            .groupBy(table.partition_by or [])
            .agg(F.count("*").alias("row_count"))
        )

    counts = union_with_labels(
        "table_name", {feed: count_rows(feed) for feed in CSV_FEEDS}
    )
    return counts.select("table_name", "event_date", "row_count")


def silver_date_range(
    spark: SparkSession,
    archive: str,
    first: date = date(2025, 3, 1),
    last: date = date(2025, 3, 31),
) -> DataFrame:
    """Read one reporting period from the encounters table, using partition pruning to skip other dates."""
    return silver.read_encounters_between(
        inputs.create_lakehouse_with_encounters(spark, archive), first, last
    )


def silver_incremental_load(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the delivered encounter files, including corrections, into the encounters table."""
    lake = inputs.create_lakehouse_with_encounters(spark, archive)
    silver.load_deliveries(lake, read_archived_feed(spark, archive, "encounter_files"))
    return lake.encounters.read()


def silver_typed_facts(spark: SparkSession, archive: str) -> DataFrame:
    """Write claims, bills and labs with their values parsed as numbers, flagging unparseable values."""
    facts = typed_facts(**read_archived_feeds(spark, archive, FACT_FEEDS))
    return (
        inputs.create_lakehouse(spark).typed_facts.replace(facts, arranged=True).read()
    )


def gated_publish(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the date partitions of the merged encounters that pass data quality checks, and quarantine the rest."""
    lake = inputs.create_lakehouse(spark)
    with temporary_pins(spark) as materialize:
        merged = materialize(
            merge_changes(
                inputs.encounters(spark, archive), inputs.changes(spark, archive)
            )
        )
        return gates.publish_valid_partitions(
            merged, lake.published_encounters, lake.held_encounters
        )


def full_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild every layer from raw feed files and return the run metrics."""
    with inputs.raw_files(spark, archive, [*CSV_FEEDS, CHANGE_FEED]) as raw_dir:
        return refresh_all(spark, raw_dir, new_scratch_path(spark))
