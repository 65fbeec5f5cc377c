"""Input loaders and lakehouse setup shared by the plans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical.encounters import clean_encounters
from wardlake.clinical.profiles import ProfileFacts, build_patient_profiles
from wardlake.clinical.risk import with_risk
from wardlake.layers.lakehouse import Lakehouse
from wardlake.session import run_concurrently
from wardlake.sources.feeds import (
    CHANGE_FEED,
    CSV_FEEDS,
    get_raw_path,
    read_archived_feed,
    write_change_feed,
    write_csv_feed,
)
from wardlake.sources.scratch import new_scratch_path, temporary_folder


def create_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse in the shared checkpoint directory."""
    return Lakehouse(spark, new_scratch_path(spark))


def create_lakehouse_with_encounters(spark: SparkSession, archive: str) -> Lakehouse:
    """Create a lakehouse containing the archive's cleaned encounters, partitioned by date."""
    lake = create_lakehouse(spark)
    lake.encounters.replace(encounters(spark, archive))
    return lake


@contextmanager
def raw_files(spark: SparkSession, archive: str, feeds: Iterable[str]) -> Iterator[str]:
    """Yield a temporary directory containing the archived feeds in their source file formats."""
    with temporary_folder(spark) as raw_dir:

        def write_raw_feed(feed: str) -> None:
            write = write_csv_feed if feed in CSV_FEEDS else write_change_feed
            write(read_archived_feed(spark, archive, feed), get_raw_path(raw_dir, feed))

        run_concurrently(spark, write_raw_feed, feeds)
        yield raw_dir


def encounters(spark: SparkSession, archive: str) -> DataFrame:
    """Read and clean the archived encounters."""
    return clean_encounters(read_archived_feed(spark, archive, "encounters"))


def changes(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw encounter change feed."""
    return read_archived_feed(spark, archive, CHANGE_FEED)


def load_facts(
    spark: SparkSession, archive: str, cleaned_encounters: DataFrame | None = None
) -> ProfileFacts:
    """Load the cleaned encounters and the raw claims and labs, reusing ``cleaned_encounters`` if provided."""
    claims, labs = (
        read_archived_feed(spark, archive, feed) for feed in ("claims", "labs")
    )
    return ProfileFacts(
        (
            encounters(spark, archive)
            if cleaned_encounters is None
            else cleaned_encounters
        ),
        claims,
        labs,
    )


def load_profiles(
    spark: SparkSession, archive: str, cleaned_encounters: DataFrame | None = None
) -> DataFrame:
    """Build patient profiles from the archive."""
    return build_patient_profiles(
        read_archived_feed(spark, archive, "demographics"),
        load_facts(spark, archive, cleaned_encounters),
    )


def load_scored_profiles(
    spark: SparkSession, archive: str, cleaned_encounters: DataFrame | None = None
) -> DataFrame:
    """Build patient profiles with rule-based risk scores."""
    return with_risk(load_profiles(spark, archive, cleaned_encounters))
