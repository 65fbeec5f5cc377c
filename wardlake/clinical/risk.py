"""Rule-based deterioration risk: scores, tiers, alerts and rule evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.clinical.encounters import replay_changes, get_affected_values
from wardlake.clinical.profiles import (
    ProfileFacts,
    build_patient_profiles,
    recompute_profiles,
)
from wardlake.operators.relational import first_per_key, scalar_aggregate
from wardlake.sources.scratch import pin, temporary_pins

HIGH = "HIGH"


@dataclass(frozen=True)
class RiskRules:
    """Scoring bands per feature (``points``) and score tiers (``tiers``), both keyed by inclusive lower bound."""

    points: Mapping[str, Mapping[float, int]]
    tiers: Mapping[int, str]
    lowest_tier: str
    alert_text: str

    def score(self, **column_overrides: str) -> Column:
        """Sum the points of each feature's highest matching band; ``column_overrides`` remaps feature columns."""
        feature_points = [
            _lookup_band(F.col(column_overrides.get(name, name)), bands, 0)
            for name, bands in self.points.items()
        ]
        return sum(feature_points, F.lit(0))

    def tier(self, score_col: str) -> Column:
        """Map the score in ``score_col`` to its risk tier."""
        return _lookup_band(F.col(score_col), self.tiers, self.lowest_tier)


# The standard scoring bands, tier bounds and alert text.
STANDARD_RULES = RiskRules(
    points={
        "total_encounters": {10: 30, 5: 15},
        "facilities_visited": {8: 20, 4: 10},
        "total_claim_amount": {80000: 25, 30000: 12},
        "total_labs": {12: 15},
    },
    tiers={60: HIGH, 35: "MEDIUM"},
    lowest_tier="LOW",
    alert_text="🚨 ALERT care team",
)


def with_risk(profiles: DataFrame, rules: RiskRules = STANDARD_RULES) -> DataFrame:
    """Add ``risk_score``, ``risk_tier`` and ``alert``, which is empty below HIGH. Null features add 0."""
    scored_df = profiles.withColumn("risk_score", rules.score()).withColumn(
        "risk_tier", rules.tier("risk_score")
    )
    return scored_df.withColumn(
        "alert", F.when(is_high_risk(), rules.alert_text).otherwise("")
    )


def is_high_risk(tier_col: str = "risk_tier") -> Column:
    """Check whether ``tier_col`` is HIGH, the tier that triggers an alert."""
    return F.col(tier_col) == HIGH


def compute_score_breakdown(
    profiles: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Return the value, ``points`` and next band threshold (``next_bound``) for each patient and feature."""

    def build_feature_breakdown(feature: str, bands: Mapping[float, int]) -> Column:
        value = F.col(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            value.cast("double").alias("feature_value"),
            _lookup_band(value, bands, 0).alias("points"),
            F.coalesce(
                *[F.when(value < bound, float(bound)) for bound in sorted(bands)]
            ).alias("next_bound"),
        )

    return profiles.select(
        "patient_id",
        F.inline(
            F.array(*[build_feature_breakdown(*rule) for rule in rules.points.items()])
        ),
    )


def build_care_team_alerts(scored_df: DataFrame, encounters: DataFrame) -> DataFrame:
    """Build one alert per HIGH patient, addressed to the facility and provider of their latest encounter."""
    latest_encounters = first_per_key(
        encounters, ["patient_id"], [F.desc("event_time"), F.desc("encounter_id")]
    )
    alerts = scored_df.filter(is_high_risk()).select(
        "patient_id", "risk_score", "alert", "last_encounter"
    )
    return alerts.join(
        latest_encounters.select("patient_id", "facility", "provider_id"),
        "patient_id",
        "left",
    )


def compute_score_changes(
    old_profiles: DataFrame, new_profiles: DataFrame, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Return patients whose score differs between two profile snapshots, and whether to raise or clear an alert."""
    old_scores = old_profiles.select("patient_id", rules.score().alias("old_score"))
    new_scores = new_profiles.select("patient_id", rules.score().alias("new_score"))
    was_high = is_high_risk("old_tier")
    is_high = is_high_risk("new_tier")
    return (
        old_scores.join(new_scores, "patient_id")
        .filter(F.col("old_score") != F.col("new_score"))
        .withColumns(
            {"old_tier": rules.tier("old_score"), "new_tier": rules.tier("new_score")}
        )
        .withColumn(
            "alert_action",
            F.when(was_high == is_high, "none")
            .when(is_high, "raise")
            .otherwise("clear"),
        )
    )


def compute_score_changes_from_feed(
    changes: DataFrame,
    demographics: DataFrame,
    facts: ProfileFacts,
    rules: RiskRules = STANDARD_RULES,
) -> DataFrame:
    """Run ``compute_score_changes`` for a change feed, building profiles only for the affected patients."""
    with temporary_pins(changes.sparkSession) as temp_pin:
        facts = facts._replace(encounters=temp_pin(facts.encounters))
        affected_patients = temp_pin(
            get_affected_values(changes, facts.encounters, "patient_id")
        )
        old_profiles = temp_pin(
            build_patient_profiles(
                demographics.join(affected_patients, "patient_id"), facts
            )
        )
        new_profiles = recompute_profiles(
            old_profiles, replay_changes(facts.encounters, changes), affected_patients
        )
        return pin(compute_score_changes(old_profiles, new_profiles, rules))


def compute_recent_risk(
    profiles: DataFrame,
    encounters: DataFrame,
    window_days: int = 30,
    rules: RiskRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the score over the last ``window_days`` of data alongside the lifetime score.

    Claims and labs have no dates, so they count in full towards both scores.
    """
    recent_counts = (
        encounters.filter(
            F.datediff(scalar_aggregate(encounters, F.max("event_date")), "event_date")
            < window_days
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("recent_encounters"),
            F.count_distinct("facility").alias("recent_facilities"),
        )
    )
    column_overrides = {
        "total_encounters": "recent_encounters",
        "facilities_visited": "recent_facilities",
    }
    return (
        profiles.join(recent_counts, "patient_id", "left")
        .fillna(0, subset=list(column_overrides.values()))
        .withColumn("recent_score", rules.score(**column_overrides))
        .select(
            *recent_counts.columns,
            "recent_score",
            rules.tier("recent_score").alias("recent_tier"),
            rules.score().alias("lifetime_score"),
        )
    )


def count_tiers_by_facility(scored_df: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute the tier distribution of registered patients by facility; a patient counts once per facility."""
    facility_patients = F.sum("patients").over(Window.partitionBy("facility"))
    return (
        encounters.select("facility", "patient_id")
        .distinct()
        .join(scored_df.select("patient_id", "risk_score", "risk_tier"), "patient_id")
        .groupBy("facility", "risk_tier")
        .agg(F.count("*").alias("patients"), F.avg("risk_score").alias("mean_score"))
        .withColumn("patient_share", F.col("patients") / facility_patients)
        .select("facility", "risk_tier", "patients", "patient_share", "mean_score")
    )


def get_labelled_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return chart reviews where ``deteriorated`` is 0 or 1, renaming that column to ``label``."""
    return outcomes.filter(F.col("deteriorated").isin(0, 1)).withColumnRenamed(
        "deteriorated", "label"
    )


def evaluate_cutoffs(scored_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall with each observed score as the alert threshold."""
    counts_by_score = (
        scored_df.join(get_labelled_outcomes(outcomes), "patient_id")
        .groupBy(F.col("risk_score").alias("cutoff"))
        .agg(
            F.count_if(F.col("label") == 1).alias("ill"),
            F.count_if(F.col("label") == 0).alias("well"),
        )
    )
    # The rules produce only a few dozen distinct scores, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("ill").over(cumulative_window)
    false_positives = F.sum("well").over(cumulative_window)
    total_positives = F.sum("ill").over(total_window)
    total_negatives = F.sum("well").over(total_window)
    return counts_by_score.select(
        "cutoff",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (total_positives - true_positives).alias("false_negatives"),
        (total_negatives - false_positives).alias("true_negatives"),
        (true_positives / (true_positives + false_positives)).alias("alert_precision"),
        F.try_divide(true_positives, total_positives).alias("alert_recall"),
    )


def _lookup_band(
    value: Column, bands: Mapping[float, int | str], default: int | str
) -> Column:
    band_matches = [
        F.when(value >= bound, bands[bound]) for bound in sorted(bands, reverse=True)
    ]
    return F.coalesce(*band_matches, F.lit(default))
