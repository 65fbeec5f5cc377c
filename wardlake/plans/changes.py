"""Plans that apply the encounter CDC feed and propagate its changes downstream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.encounters import (
    ENCOUNTER_CHANGE_LAYOUT,
    merge_changes,
    merge_with_lineage,
    replay_changes,
    get_affected_values,
    parse_changes,
)
from wardlake.clinical.risk import compute_score_changes_from_feed
from wardlake.clinical.volume import compute_daily_volume
from wardlake.layers import gold, silver
from wardlake.operators.history import (
    get_versions_as_of,
    audit_changes,
    version_history,
)
from wardlake.plans import inputs
from wardlake.sources.feeds import (
    CHANGE_FEED,
    get_raw_path,
    read_archived_feed,
    read_change_feed,
)
from wardlake.sources.scratch import temporary_pins


def cdc_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the JSON-lines change feed in phases (updates, deletes, inserts) and write the result."""
    with _open_change_feed(spark, archive) as changes:
        merged = merge_changes(inputs.encounters(spark, archive), changes)
        return inputs.create_lakehouse(spark).encounters.replace(merged).read()


def cdc_merge_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the change feed into the encounters table, overwriting it safely, and return the merge counts."""
    with _open_change_feed(spark, archive) as changes:
        return silver.merge_feed(
            inputs.create_lakehouse_with_encounters(spark, archive), changes
        )


def encounter_lineage(spark: SparkSession, archive: str) -> DataFrame:
    """Tag every merged encounter with the feed that last wrote it."""
    encounters = inputs.encounters(spark, archive)
    changes = inputs.changes(spark, archive)
    return merge_with_lineage(encounters, changes, "encounters", CHANGE_FEED)


def cdc_ordered_replay(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the change log in order, so that the latest operation on each encounter wins."""
    return replay_changes(
        inputs.encounters(spark, archive), inputs.changes(spark, archive)
    )


def cdc_partition_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the change log onto the encounters table, rewriting only affected partitions, and return counts by date."""
    return silver.replay_and_count(
        inputs.create_lakehouse_with_encounters(spark, archive),
        inputs.changes(spark, archive),
    )


def cdc_change_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report the outcome of each change, including those that were ignored or matched no encounter."""
    changes = parse_changes(inputs.changes(spark, archive))
    return audit_changes(
        inputs.encounters(spark, archive), changes, ENCOUNTER_CHANGE_LAYOUT
    )


def encounter_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write the SCD Type 2 history of each encounter, with validity ranges given as change log positions."""
    changes = parse_changes(inputs.changes(spark, archive))
    with temporary_pins(spark) as materialize:
        versions = version_history(
            inputs.encounters(spark, archive),
            changes,
            ENCOUNTER_CHANGE_LAYOUT,
            pin=materialize,
        )
        return inputs.create_lakehouse(spark).encounter_history.replace(versions).read()


def encounters_as_of(
    spark: SparkSession, archive: str, position: int | None = None
) -> DataFrame:
    """Return an audit snapshot of encounters as of a change log position, defaulting to the log's midpoint."""
    if position is None:
        min_seq, max_seq = (
            inputs.changes(spark, archive)
            .agg(F.min("change_seq"), F.max("change_seq"))
            .first()
        )
        position = 0 if min_seq is None else min_seq + (max_seq - min_seq) // 2
    return get_versions_as_of(encounter_history(spark, archive), position).drop(
        "valid_from_seq", "valid_to_seq", "is_current"
    )


def gold_daily_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Write the daily volume, then incrementally refresh only the dates affected by the change feed."""
    lake = inputs.create_lakehouse(spark)
    changes = inputs.changes(spark, archive)
    with temporary_pins(spark) as materialize:
        encounters = materialize(inputs.encounters(spark, archive))
        daily_table = lake.encounter_daily.replace(compute_daily_volume(encounters))
        affected_dates = daily_table.partitions_of(
            get_affected_values(changes, encounters, "event_date")
        )
        gold.refresh_daily_volume(
            lake, replay_changes(encounters, changes), affected_dates
        )
    return daily_table.read()


def patient_360_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Write the patient profiles, then incrementally refresh only the patients affected by the change feed."""
    lake = inputs.create_lakehouse(spark)
    changes = inputs.changes(spark, archive)
    with temporary_pins(spark) as materialize:
        encounters = materialize(inputs.encounters(spark, archive))
        lake.patient_360.replace(inputs.load_profiles(spark, archive, encounters))
        affected_patients = materialize(
            get_affected_values(changes, encounters, "patient_id")
        )
        return gold.refresh_profiles(
            lake, replay_changes(encounters, changes), affected_patients
        ).read()


def risk_score_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the risk score changes caused by the change feed, and the alerts to raise or clear."""
    demographics = read_archived_feed(spark, archive, "demographics")
    return compute_score_changes_from_feed(
        inputs.changes(spark, archive), demographics, inputs.load_facts(spark, archive)
    )


@contextmanager
def _open_change_feed(spark: SparkSession, archive: str) -> Iterator[DataFrame]:
    with inputs.raw_files(spark, archive, [CHANGE_FEED]) as raw_dir:
        yield read_change_feed(spark, get_raw_path(raw_dir, CHANGE_FEED))
