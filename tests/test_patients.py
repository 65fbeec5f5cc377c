"""Test patient profiles, risk scoring, identity resolution and privacy. All names and numbers are synthetic."""

from itertools import product

import pytest

from tests.support import assert_rows_equal, at, create_df
from wardlake.clinical.identity import resolve_people
from wardlake.clinical.privacy import find_leaked_ssns, tag_lineage, mask_for_role
from wardlake.clinical.profiles import ProfileFacts, build_patient_profiles
from wardlake.clinical.risk import RiskRules, compute_score_breakdown, with_risk
from wardlake.sources.feeds import ARCHIVE_SCHEMAS, build_string_schema

DEMOGRAPHICS_SCHEMA = ARCHIVE_SCHEMAS["demographics"]
FEATURE_SCHEMA = "total_encounters int, facilities_visited int, total_claim_amount double, total_labs int"
PATIENT_ROW = ("P1", "Ada Example", "1971-11-30", "000-45-6712", "F")


def test_profiles_aggregate_patient_facts_and_default_to_zero(spark):
    march, april = at("2025-03-01"), at("2025-04-01")
    encounters = [
        ("P1", march, "N", "D1"),
        ("P1", april, "N", None),
        ("P1", march, None, "D2"),
        ("P9", april, "S", "D3"),
    ]
    facts = ProfileFacts(
        create_df(
            spark,
            "patient_id string, event_time timestamp, facility string, provider_id string",
            encounters,
        ),
        create_df(
            spark,
            "patient_id string, claim_amount string",
            [("P1", "10.005"), ("P1", "-4"), ("P1", "$9")],
        ),
        create_df(spark, "patient_id string", [("P1",), ("P1",), (None,)]),
    )
    assert_rows_equal(
        build_patient_profiles(
            create_df(
                spark,
                DEMOGRAPHICS_SCHEMA,
                [PATIENT_ROW, ("P2", None, None, None, None)],
            ),
            facts,
        ),
        [
            ("P1", "F", "1971-11-30", 3, april, 1, 2, 3, 6.01, 2),
            ("P2", None, None, 0, None, 0, 0, 0, 0.0, 0),
        ],
    )


def test_score_breakdown_reports_each_feature(spark):
    profile_df = create_df(
        spark, f"patient_id string, {FEATURE_SCHEMA}", [("P1", 5, 8, 29999.99, None)]
    )
    assert_rows_equal(
        compute_score_breakdown(profile_df).drop("patient_id"),
        [
            ("total_encounters", 5.0, 15, 10.0),
            ("facilities_visited", 8.0, 20, None),
            ("total_claim_amount", 29999.99, 0, 30000.0),
            ("total_labs", None, 0, None),
        ],
    )


def test_band_and_tier_lower_bounds_are_inclusive(spark):
    feature_points = [
        {None: 0, 4: 0, 5: 15, 9: 15, 10: 30},
        {None: 0, 3: 0, 4: 10, 7: 10, 8: 20},
        {None: 0, 29999.99: 0, 30000.0: 12, 79999.99: 12, 80000.0: 25},
        {None: 0, 11: 0, 12: 15},
    ]
    expected = []
    for values in product(*feature_points):
        score = sum(
            points_by_value[value]
            for points_by_value, value in zip(feature_points, values)
        )
        tier = ["LOW", "MEDIUM", "HIGH"][(score >= 35) + (score >= 60)]
        expected.append(
            (*values, score, tier, "🚨 ALERT care team" if tier == "HIGH" else "")
        )
    assert {35, 60} <= {row[4] for row in expected}
    assert_rows_equal(
        with_risk(create_df(spark, FEATURE_SCHEMA, product(*feature_points))), expected
    )


def test_custom_risk_rules_override_defaults(spark):
    rules = RiskRules(
        {"age": {65: 1, 85: 2}}, {2: "HIGH"}, lowest_tier="ROUTINE", alert_text="call"
    )
    scored_df = with_risk(create_df(spark, "age int", [(70,), (85,)]), rules)
    assert_rows_equal(scored_df, [(70, 1, "ROUTINE", ""), (85, 2, "HIGH", "call")])


@pytest.mark.parametrize("role", ["admin", "clinician"])
def test_privileged_roles_get_unmasked_data(spark, role):
    assert_rows_equal(
        mask_for_role(create_df(spark, DEMOGRAPHICS_SCHEMA, [PATIENT_ROW]), role),
        [PATIENT_ROW],
    )


@pytest.mark.parametrize("role", ["analyst", "Admin", "clinician ", ""])
def test_unprivileged_roles_get_masked_data(spark, role):
    patients_df = create_df(
        spark,
        DEMOGRAPHICS_SCHEMA,
        [PATIENT_ROW, ("P2", None, None, None, None), ("P3", "", "19", "", "M")],
    )
    assert_rows_equal(
        mask_for_role(patients_df, role),
        [
            ("P1", "*** MASKED ***", "1971-**-**", "***-**-6712", "F"),
            ("P2", "*** MASKED ***", None, None, None),
            ("P3", "*** MASKED ***", "19-**-**", "***-**-", "M"),
        ],
    )


def test_masking_accepts_any_schema_and_ignores_column_name_case(spark):
    df = create_df(spark, build_string_schema(["SSN", "ward"]), [("000-45-6712", "N")])
    assert_rows_equal(mask_for_role(df, "analyst"), [("***-**-6712", "N")])


def test_tag_lineage_overwrites_existing_tag(spark):
    assert_rows_equal(
        tag_lineage(tag_lineage(spark.range(1), "first"), "second"), [(0, "second")]
    )


def test_detects_leaked_ssns_in_long_notes_but_not_inside_longer_numbers(spark):
    padding = "note " * 50_000
    notes = [
        ("N1", f"{padding}000-11-2222,000-33-4444"),
        ("N2", "9000-11-2222 000-11-22229"),
        ("N3", None),
    ]
    assert_rows_equal(
        find_leaked_ssns(create_df(spark, "id string, note string", notes), "id"),
        [("N1", "note", 2, f"{padding}***-**-2222,***-**-4444")],
    )


def test_identity_resolution_is_transitive_and_ignores_placeholders(spark):
    records = [
        PATIENT_ROW,
        ("P2", "Ada Sample", "1971-11-30", "000456712", "F"),
        ("P3", " ADA SAMPLE", "1971-11-30", "000-00-0000", "F"),
        ("P4", "", "", "000-00-0000", "M"),
        ("P5", "", "", None, "M"),
    ]
    expected = [
        ("P1", "P1", 3),
        ("P2", "P1", 3),
        ("P3", "P1", 3),
        ("P4", "P4", 1),
        ("P5", "P5", 1),
    ]
    assert_rows_equal(
        resolve_people(create_df(spark, DEMOGRAPHICS_SCHEMA, records)), expected
    )
