"""Plans for patient profiles, risk, financials, lab results, journeys and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical import facts, identity, journeys, risk
from wardlake.clinical.profiles import PROFILED_COLUMNS, get_top_patients_by_encounters
from wardlake.plans import inputs
from wardlake.sources.feeds import read_archived_feeds, read_archived_feed
from wardlake.sources.scratch import pin, temporary_pins


def patient_360(spark: SparkSession, archive: str) -> DataFrame:
    """Write one profile per patient, combining demographics, encounters, claims and labs."""
    return (
        inputs.create_lakehouse(spark)
        .patient_360.replace(inputs.load_profiles(spark, archive))
        .read()
    )


def top_patients(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top five patients by encounter count, with their key metrics."""
    return get_top_patients_by_encounters(
        inputs.load_profiles(spark, archive).drop(
            "date_of_birth", "last_encounter", "total_labs"
        )
    )


def patient_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each patient's rule-based deterioration risk score, tier and alert text."""
    return inputs.load_scored_profiles(spark, archive)


def risk_score_breakdown(spark: SparkSession, archive: str) -> DataFrame:
    """Break down each risk score into points per feature, with the feature's next scoring threshold."""
    return risk.compute_score_breakdown(inputs.load_profiles(spark, archive))


def patient_risk_recent(spark: SparkSession, archive: str, days: int = 30) -> DataFrame:
    """Score risk using only encounters in the lookback window, alongside the lifetime score."""
    with temporary_pins(spark) as pin_temporarily:
        encounters_df = pin_temporarily(
            inputs.encounters(spark, archive).select(*PROFILED_COLUMNS, "event_date")
        )
        return pin(
            risk.compute_recent_risk(
                inputs.load_profiles(spark, archive, encounters_df), encounters_df, days
            )
        )


def risk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Write one alert per HIGH-risk patient, addressed to the care team from their latest encounter."""
    alerts_df = risk.build_care_team_alerts(
        inputs.load_scored_profiles(spark, archive), inputs.encounters(spark, archive)
    )
    return inputs.create_lakehouse(spark).risk_alerts.replace(alerts_df).read()


def risk_rule_evaluation(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate the risk score against reviewed outcomes at every cutoff, to tune the alert threshold."""
    outcomes_df = read_archived_feed(spark, archive, "patient_outcomes")
    return risk.evaluate_cutoffs(
        inputs.load_scored_profiles(spark, archive), outcomes_df
    )


def patient_financials(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile each patient's bills with their paid, pending and denied claims."""
    return facts.compute_patient_balances(
        **read_archived_feeds(spark, archive, ["demographics", "claims", "billing"])
    )


def lab_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Flag lab results outside the central 95% for their test, which may indicate clinical issues or unit errors."""
    return facts.outlying_results(read_archived_feed(spark, archive, "labs"))


def lab_ranges_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and reference range by lab test and sex."""
    return facts.estimate_reference_ranges(
        **read_archived_feeds(spark, archive, ["labs", "demographics"])
    )


def readmissions(spark: SparkSession, archive: str) -> DataFrame:
    """Flag inpatient stays followed by a readmission within 30 days."""
    return journeys.inpatient_returns(inputs.encounters(spark, archive))


def patient_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Combine each patient's encounters and messages into one timeline with sequence numbers."""
    return journeys.timeline(
        inputs.encounters(spark, archive),
        read_archived_feed(spark, archive, "hl7_messages"),
    )


def message_encounter_match(spark: SparkSession, archive: str) -> DataFrame:
    """Match each message to the encounter during which it was most likely sent."""
    messages_df = read_archived_feed(spark, archive, "hl7_messages")
    return journeys.messages_in_context(messages_df, inputs.encounters(spark, archive))


def patient_match_candidates(spark: SparkSession, archive: str) -> DataFrame:
    """Find candidate pairs of duplicate patient records by fuzzy name matching, for data steward review."""
    return identity.possible_duplicates(
        read_archived_feed(spark, archive, "demographics")
    )


def patient_identity_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Assign one person ID to all records linked transitively by shared identifiers, and write the mapping."""
    with temporary_pins(spark) as pin_temporarily:
        people_df = identity.resolve_people(
            read_archived_feed(spark, archive, "demographics"), pin=pin_temporarily
        )
        return inputs.create_lakehouse(spark).people.replace(people_df).read()


def person_360(spark: SparkSession, archive: str) -> DataFrame:
    """Build and score profiles per person to identify HIGH-risk people whose history is split across records."""
    people_df = patient_identity_clusters(spark, archive)
    with temporary_pins(spark) as pin_temporarily:
        encounters_df = pin_temporarily(
            inputs.encounters(spark, archive).select(*PROFILED_COLUMNS)
        )
        return pin(
            identity.build_person_profiles(
                people_df, inputs.load_facts(spark, archive, encounters_df)
            )
        )
