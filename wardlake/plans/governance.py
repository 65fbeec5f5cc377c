"""Plans for sharing data without exposing protected health information (PHI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical.privacy import (
    PHI_MASKS,
    find_leaked_ssns,
    compute_k_anonymity_profile,
    mask_for_role,
)
from wardlake.layers import gold, semantic
from wardlake.operators.relational import union_with_labels
from wardlake.plans import inputs
from wardlake.sources.feeds import CSV_FEEDS, read_archived_feeds, read_archived_feed


def phi_role_views(
    spark: SparkSession,
    archive: str,
    roles: Sequence[str] = ("admin", "clinician", "analyst", "Admin"),
) -> DataFrame:
    """Return demographics with role-based masking; only roles that exactly match a privileged role are unmasked."""
    demographics = read_archived_feed(spark, archive, "demographics")
    return union_with_labels(
        "viewer_role", {role: mask_for_role(demographics, role) for role in roles}
    )


def analyst_patient_360(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the scored profiles for analysts, masked and tagged with their lineage."""
    return gold.publish_for_analysts(
        inputs.create_lakehouse(spark), inputs.load_scored_profiles(spark, archive)
    ).read()


def masked_group_sizes(spark: SparkSession, archive: str) -> DataFrame:
    """Measure re-identification risk after masking, using k-anonymity group sizes."""
    masked = mask_for_role(
        read_archived_feed(spark, archive, "demographics"), "analyst"
    )
    return compute_k_anonymity_profile(masked, ["date_of_birth", "ssn", "sex"])


def phi_leak_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Find and redact social security numbers in columns that masking does not cover."""
    feeds = read_archived_feeds(spark, archive, CSV_FEEDS)
    leaks = {
        feed: find_leaked_ssns(df, df.columns[0], skip=PHI_MASKS)
        for feed, df in feeds.items()
    }
    return union_with_labels("feed", leaks)


def semantic_layer_export(spark: SparkSession, archive: str) -> DataFrame:
    """Export masked object and link tables for a semantic layer, and return their catalogue."""
    return semantic.export(
        inputs.create_lakehouse(spark), read_archived_feeds(spark, archive, CSV_FEEDS)
    )
