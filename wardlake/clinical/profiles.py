"""Aggregate facts into patient and provider profiles.

Facts are aggregated before they are joined, so each join is one-to-one. Map-side partial aggregation
also prevents the hot key shared by all unidentified patients from overloading a single task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_money, parse_number
from wardlake.operators.skew import join_lookup

PROFILED_COLUMNS = ("patient_id", "event_time", "facility", "provider_id")
ENCOUNTER_MEASURES = (
    "total_encounters",
    "last_encounter",
    "facilities_visited",
    "providers_seen",
)
CLAIM_MEASURES = ("total_claims", "total_claim_amount")
MEASURES = (*ENCOUNTER_MEASURES, *CLAIM_MEASURES, "total_labs")


class ProfileFacts(NamedTuple):
    """Input fact tables for a profile: cleaned encounters, raw claims and raw labs."""

    encounters: DataFrame
    claims: DataFrame
    labs: DataFrame


def compute_encounter_measures(
    encounters: DataFrame, key: str = "patient_id"
) -> DataFrame:
    """Compute ``ENCOUNTER_MEASURES`` for each ``key`` that has encounters, regardless of their status.

    Combining two distinct counts with regular aggregates would triple the rows; two grouping sets only double them.
    """
    grouped_df = encounters.groupingSets(
        [(key, "facility"), (key, "provider_id")], key, "facility", "provider_id"
    ).agg(
        F.when(F.grouping("facility") == 0, F.count("*")).alias("visits"),
        F.max("event_time").alias("latest"),
    )
    aggregates = (
        F.sum("visits"),
        F.max("latest"),
        F.count("facility"),
        F.count("provider_id"),
    )
    return grouped_df.groupBy(key).agg(*aggregates).toDF(key, *ENCOUNTER_MEASURES)


def with_measures(
    df: DataFrame, facts: ProfileFacts, key: str = "patient_id"
) -> DataFrame:
    """Add all ``MEASURES`` to ``df``. Missing measures default to 0, except ``last_encounter``, which stays null.

    Claims with an unparseable amount are counted but excluded from the sum.
    """
    claim_amounts = facts.claims.select(
        key, parse_number("claim_amount").alias("amount")
    )
    summaries = (
        compute_encounter_measures(facts.encounters, key),
        claim_amounts.groupBy(key)
        .agg(F.count("*"), sum_money(F.col("amount")))
        .toDF(key, *CLAIM_MEASURES),
        facts.labs.groupBy(key).count().toDF(key, "total_labs"),
    )
    for summary in summaries:
        df = df.join(summary, key, "left")
    return df.fillna(0, subset=list(MEASURES))


def build_patient_profiles(demographics: DataFrame, facts: ProfileFacts) -> DataFrame:
    """Build one profile per registered patient, excluding name and social security number."""
    return with_measures(
        demographics.select("patient_id", "sex", "date_of_birth"), facts
    )


def recompute_profiles(
    profiles: DataFrame, encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return all ``profiles``, recomputing only the encounter measures of ``patients``, which must be distinct."""
    measures = compute_encounter_measures(
        join_lookup(encounters.select(*PROFILED_COLUMNS), patients, ["patient_id"])
    )
    updates_df = patients.join(measures, "patient_id", "left").fillna(
        0, subset=list(ENCOUNTER_MEASURES)
    )
    update = F.col("update")
    return (
        profiles.join(
            updates_df.select(
                "patient_id", F.struct(*ENCOUNTER_MEASURES).alias("update")
            ),
            "patient_id",
            "left",
        )
        .withColumns(
            {
                m: F.when(update.isNull(), F.col(m)).otherwise(update[m])
                for m in ENCOUNTER_MEASURES
            }
        )
        .select(*profiles.columns)
    )


def get_top_patients_by_encounters(profiles: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` profiles by encounter count, ranked in ``place``. Ties are broken by ascending patient ID."""
    order_by = [F.desc("total_encounters"), F.asc("patient_id")]
    return (
        profiles.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def build_provider_profiles(
    providers: DataFrame, encounters: DataFrame, high_risk_patients: DataFrame
) -> DataFrame:
    """Build one profile per provider with workload measures and distinct counts of all and high-risk patients."""
    workload = (
        encounters.groupBy("provider_id", "facility")
        .agg(F.count("*").alias("encounters"), F.max("event_time").alias("latest"))
        .groupBy("provider_id")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            F.max("latest").alias("last_encounter"),
            F.count("facility").alias("facilities_served"),
        )
    )
    # Deduplicating first limits join skew: each patient has at most one row per provider.
    patient_counts = (
        encounters.select("provider_id", "patient_id")
        .distinct()
        .join(
            high_risk_patients.select("patient_id", F.lit(True).alias("is_high")),
            "patient_id",
            "left",
        )
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("patients_seen"),
            F.count("is_high").alias("high_risk_patients"),
        )
    )
    measure_columns = [
        "total_encounters",
        "last_encounter",
        "patients_seen",
        "facilities_served",
        "high_risk_patients",
    ]
    return (
        providers.join(workload, "provider_id", "left")
        .join(patient_counts, "provider_id", "left")
        .select(*providers.columns, *measure_columns)
        .fillna(0, subset=measure_columns)
    )
