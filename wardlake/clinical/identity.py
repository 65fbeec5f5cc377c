"""Entity resolution: link patient records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.profiles import MEASURES, ProfileFacts, with_measures
from wardlake.clinical.risk import STANDARD_RULES, RiskRules, is_high_risk, with_risk
from wardlake.functions.text import normalise_name, is_non_empty
from wardlake.operators.components import connected_components
from wardlake.operators.similar_text import similar_pairs
from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer, pins_its_steps

_PLACEHOLDER_SSN = "000000000"


@pins_its_steps
def possible_duplicates(
    demographics: DataFrame, max_edits: int = 2, *, pin: Materializer
) -> DataFrame:
    """Return all record pairs with the same birth date and names within ``max_edits`` edits. The output has no PHI."""
    records = _select_matchable_records(demographics).toDF("id", "block", "text")
    return similar_pairs(records, max_edits, pin=pin).toDF(
        "patient_id_a", "patient_id_b", "edits"
    )


@pins_its_steps
def resolve_people(demographics: DataFrame, *, pin: Materializer) -> DataFrame:
    """Assign each record a ``person_id`` (the person's smallest patient ID) and that person's ``records`` count.

    Records match if they share a nine-digit social security number (SSN) other than the placeholder,
    or the same name and birth date. Matches are transitive: each connected component is one person.
    """
    ssn_digits = F.col("digits")
    ssn_records = demographics.select(
        "patient_id", F.regexp_replace("ssn", "[^0-9]", "").alias("digits")
    ).filter(
        (F.length(ssn_digits) == len(_PLACEHOLDER_SSN))
        & (ssn_digits != _PLACEHOLDER_SSN)
    )
    components = connected_components(
        _build_match_edges(ssn_records).unionByName(
            _build_match_edges(_select_matchable_records(demographics))
        ),
        pin,
    )
    return demographics.join(
        components, F.col("patient_id") == F.col("node"), "left"
    ).select(
        "patient_id",
        F.coalesce("component", "patient_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("records"),
    )


def build_person_profiles(
    people: DataFrame, facts: ProfileFacts, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Compute measures and risk for each person identified by ``resolve_people``.

    ``newly_high`` flags people who are HIGH risk although none of their individual records is. Facts are
    re-aggregated only for the few people with multiple records; the rest reuse their record's measures.
    """
    scored_records = with_risk(with_measures(people, facts), rules)
    person_summary = scored_records.groupBy("person_id", "records").agg(
        F.bool_or(is_high_risk()).alias("already_high"),
        *[F.max(name).alias(name) for name in MEASURES],
    )

    linked_records = people.filter(F.col("records") > 1).select(
        "patient_id", "person_id"
    )
    pooled_facts = ProfileFacts(
        *[join_lookup(df, linked_records, ["patient_id"]) for df in facts]
    )
    pooled_measures = with_measures(
        linked_records.select("person_id").distinct(), pooled_facts, "person_id"
    )
    measures = person_summary.join(
        pooled_measures.select("person_id", F.struct(*MEASURES).alias("pooled")),
        "person_id",
        "left",
    )
    scored_people = with_risk(
        measures.withColumns(
            {name: F.coalesce(f"pooled.{name}", name) for name in MEASURES}
        ),
        rules,
    )
    is_newly_high = is_high_risk() & ~F.col("already_high")
    return scored_people.select(
        "person_id",
        "records",
        *MEASURES,
        "risk_score",
        "risk_tier",
        is_newly_high.alias("newly_high"),
    )


def _select_matchable_records(demographics: DataFrame) -> DataFrame:
    normalised_df = demographics.select(
        "patient_id", "date_of_birth", normalise_name("name").alias("name")
    )
    return normalised_df.filter(is_non_empty("date_of_birth") & is_non_empty("name"))


def _build_match_edges(records: DataFrame) -> DataFrame:
    """Link each record to the smallest patient ID matching on all other columns, giving n edges for n matching records."""
    match_keys = [name for name in records.columns if name != "patient_id"]
    match_groups = records.groupBy(*match_keys).agg(
        F.min("patient_id").alias("b"), F.count("*").alias("sharing")
    )
    return join_lookup(
        records, match_groups.filter(F.col("sharing") > 1), match_keys
    ).select(F.col("patient_id").alias("a"), "b")
