"""Plans for facility and provider activity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical import volume
from wardlake.clinical.journeys import provider_centrality
from wardlake.clinical.profiles import PROFILED_COLUMNS, build_provider_profiles
from wardlake.clinical.risk import is_high_risk, count_tiers_by_facility
from wardlake.plans import inputs
from wardlake.sources.feeds import read_archived_feed
from wardlake.sources.scratch import temporary_pins


def gold_encounter_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Write daily encounter and distinct patient counts by facility and type; return them sorted by date and facility."""
    daily_volume = volume.compute_daily_volume(inputs.encounters(spark, archive))
    return (
        inputs.create_lakehouse(spark)
        .encounter_daily.replace(daily_volume)
        .read()
        .orderBy(*volume.DAILY_GRAIN)
    )


def encounter_volume_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up monthly volume with subtotals from encounters, since daily distinct patient counts are not additive."""
    return volume.compute_monthly_rollup(inputs.encounters(spark, archive))


def rolling_active_patients(spark: SparkSession, archive: str) -> DataFrame:
    """Count daily, new and trailing 30-day active patients for each facility."""
    return volume.count_active_patients(inputs.encounters(spark, archive))


def unique_patients_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Write a compact sketch per facility and day, and use the sketches to estimate distinct patients over longer periods."""
    sketches = volume.build_daily_sketches(inputs.encounters(spark, archive))
    return volume.estimate_patients_by_period(
        inputs.create_lakehouse(spark).patient_sketches.replace(sketches).read()
    )


def facility_risk_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distribution of patients across risk tiers for each facility."""
    return count_tiers_by_facility(
        inputs.load_scored_profiles(spark, archive), inputs.encounters(spark, archive)
    )


def provider_360(spark: SparkSession, archive: str) -> DataFrame:
    """Write provider profiles with counts of encounters, patients, facilities and HIGH-risk patients."""
    with temporary_pins(spark) as materialize:
        encounters = materialize(
            inputs.encounters(spark, archive).select(*PROFILED_COLUMNS)
        )
        high_risk = inputs.load_scored_profiles(spark, archive, encounters).filter(
            is_high_risk()
        )
        profiles = build_provider_profiles(
            read_archived_feed(spark, archive, "providers"), encounters, high_risk
        )
        return inputs.create_lakehouse(spark).provider_360.replace(profiles).read()


def provider_handoff_rank(spark: SparkSession, archive: str) -> DataFrame:
    """Rank providers by centrality in the patient handoff graph."""
    return provider_centrality(
        inputs.encounters(spark, archive),
        read_archived_feed(spark, archive, "providers"),
    )
