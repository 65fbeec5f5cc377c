"""Gold: summaries and profiles, built from Silver and refreshed incrementally as Silver changes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.privacy import tag_lineage, mask_for_role
from wardlake.clinical.profiles import (
    PROFILED_COLUMNS,
    ProfileFacts,
    build_patient_profiles,
    recompute_profiles,
)
from wardlake.clinical.volume import compute_daily_volume
from wardlake.layers.lakehouse import Lakehouse
from wardlake.monitoring.health import check_table_health
from wardlake.operators.relational import union_by_name
from wardlake.operators.upsert import RewritePlan
from wardlake.sources.scratch import temporary_pins
from wardlake.sources.tables import Partition, Table


def publish_daily_volume(lake: Lakehouse) -> Table:
    """Rebuild the daily table from the stored encounters."""
    return lake.encounter_daily.replace(compute_daily_volume(lake.encounters.read()))


def refresh_daily_volume(
    lake: Lakehouse, encounters: DataFrame, dates: Collection[Partition]
) -> None:
    """Recompute ``dates`` of the daily table from the current ``encounters``, dropping partitions left empty."""
    daily_table = lake.encounter_daily.resume()
    daily_table.rewrite(
        dates, compute_daily_volume(encounters.filter(daily_table.within(dates)))
    )


def follow_with_daily_volume(lake: Lakehouse, revision: RewritePlan) -> None:
    """Recompute the daily volume partitions affected by a revision of the encounters."""
    if not lake.encounter_daily.resume().exists():
        publish_daily_volume(lake)
    if dates := revision.partitions():
        refresh_daily_volume(lake, revision.outcome(dates), dates)


def publish_profiles(lake: Lakehouse) -> Table:
    """Rebuild all patient profiles from the stored Silver tables."""
    facts = ProfileFacts(*[lake.silver(feed).read() for feed in ProfileFacts._fields])
    return lake.patient_360.replace(
        build_patient_profiles(lake.silver("demographics").read(), facts)
    )


def refresh_profiles(
    lake: Lakehouse, encounters: DataFrame, patients: DataFrame
) -> Table:
    """Recompute profiles for ``patients`` from the current ``encounters``, rewriting only the affected files."""
    profiles = lake.patient_360.resume()
    if files := profiles.files_holding(patients):
        profiles.rewrite_files(
            files, recompute_profiles(profiles.read_files(files), encounters, patients)
        )
    return profiles


def follow_with_profiles(lake: Lakehouse, revision: RewritePlan) -> None:
    """Refresh the profiles of patients whose encounters change in ``revision``, if the profiles table exists."""
    if lake.patient_360.resume().exists():
        with temporary_pins(lake.spark) as temp_pin:
            changed_patients = temp_pin(
                _find_changed_patients(revision.replaced_rows(), revision.rows)
            )
            refresh_profiles(lake, revision.outcome(), changed_patients)


# Pass these to the jobs in ``silver`` to keep all of Gold in sync with the encounters.
DOWNSTREAM_REFRESHERS = (follow_with_daily_volume, follow_with_profiles)


def publish_health(lake: Lakehouse, not_before: date | None = None) -> Table:
    """Write a health report for the stored encounters. They are stale if all precede ``not_before``."""
    return lake.health_report.replace(
        check_table_health(lake.encounters.read(), not_before=not_before)
    )


def publish_for_analysts(lake: Lakehouse, scored_df: DataFrame) -> Table:
    """Store scored profiles in the analysts' folder. They are masked before anything is written."""
    return lake.analyst_patient_360.replace(
        tag_lineage(mask_for_role(scored_df, "analyst"), "patient_360")
    )


def _find_changed_patients(
    old_encounters: DataFrame, new_encounters: DataFrame
) -> DataFrame:
    """Return patients whose profiled encounter columns changed; unchanged encounters appear twice in the union."""
    version_counts = (
        union_by_name([old_encounters, new_encounters])
        .groupBy("encounter_id", *PROFILED_COLUMNS)
        .count()
    )
    return version_counts.filter(F.col("count") == 1).select("patient_id").distinct()
