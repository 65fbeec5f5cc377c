"""Tests for HL7 and FHIR parsing against manually decoded values. All messages, including corrupt ones, are synthetic."""

import json

from tests.support import assert_rows_equal, at, create_df
from wardlake.clinical.items import VALUE_COLUMNS, clinical_items
from wardlake.clinical.results import abnormal_episodes
from wardlake.layers.message_bodies import publish_items

RESULT_HEADER = "MSH|^~\\&|LAB|NORTH|||202505010830||ORU^R01|M1|P|2.5"


def messages(spark, *bodies):
    serialized_bodies = [
        json.dumps(body) if isinstance(body, dict) else body for body in bodies
    ]
    rows = [
        (receipt_no, at("2025-05-01"), body)
        for receipt_no, body in enumerate(serialized_bodies)
    ]
    return create_df(
        spark, "receipt_no bigint, received_at timestamp, body string", rows
    )


def test_hl7_values_are_parsed_by_type_and_repetitions_are_preserved(spark):
    segments = [
        RESULT_HEADER,
        "PID|1||X9^^^PLAN^MB~P1^^^GROUP&1.2&ISO^MR",
        "OBR|1|O1||CHEM|||202505010830+0200",
        "OBX|1|NM|GLU^Glucose||5.4|mmol/L|3.9-5.5||||F|||20250501060000.25",
        "OBX|2|SN|NA||^182||>135||||C",
        "OBX|3|SN|TROP||<^0.10||<0.4||||P",
        "OBX|4|SN|TITRE||^1^:^64||negative||||W",
        "OBX|5|TX|REM||first~~\\E\\F\\E\\ \\F\\ \\T\\||||||X",
        "OBR|2|O2||GAS|||20250502",
        "OBX|1|NM|BE||lost||-2-2||||F",
        "OBX|2|CWE|GERM||G20^Organism 20||||||F",
    ]
    items = clinical_items(messages(spark, "\r".join(segments))).toArrow()
    assert set(items["patient_id"].to_pylist()) == {"P1"}
    first_order = ("O1", at("2025-05-01 06:30"))
    second_order = ("O2", at("2025-05-02"))
    assert_rows_equal(
        items.select(
            ["item_no", "order_id", "event_time", "code", "event_type", *VALUE_COLUMNS]
        ),
        [
            (
                1,
                "O1",
                at("2025-05-01 06:00:00.25"),
                "GLU",
                "final",
                5.4,
                None,
                None,
                "mmol/L",
                3.9,
                5.5,
            ),
            (2, *first_order, "NA", "corrected", 182.0, None, None, None, 135.0, None),
            (3, *first_order, "TROP", "preliminary", 0.1, "<", None, None, None, 0.4),
            (
                4,
                *first_order,
                "TITRE",
                "withdrawn",
                None,
                None,
                "1:64",
                None,
                None,
                None,
            ),
            (5, *first_order, "REM", "X", None, None, "first", None, None, None),
            (6, *first_order, "REM", "X", None, None, None, None, None, None),
            (7, *first_order, "REM", "X", None, None, "\\F\\ | &", None, None, None),
            (8, *second_order, "BE", "final", None, None, "lost", None, -2.0, 2.0),
            (9, *second_order, "GERM", "final", None, None, "G20", None, None, None),
        ],
    )


def test_fhir_references_integers_periods_and_components_are_parsed(spark):
    def build_coded_element(code, **fields):
        return {"code": {"coding": [{"code": code}]}, **fields}

    common_fields = {
        "resourceType": "Observation",
        "effectivePeriod": {"start": "2025-05-01T08:00:00+02:00"},
    }
    heart_rate = build_coded_element(
        "HR",
        valueInteger=61,
        subject={"reference": "Patient/PT1/_history/2"},
        **common_fields,
    )
    systolic = build_coded_element(
        "SYS",
        valueQuantity={"value": 120.5, "unit": "mmHg"},
        referenceRange=[{"high": {"value": 140}}],
    )
    diastolic = build_coded_element(
        "DIA", valueQuantity={"comparator": "<", "value": 40}
    )
    patient_reference = {"reference": "https://records.example/fhir/Patient/PT2"}
    blood_pressure = build_coded_element(
        "BP",
        component=[systolic, diastolic],
        subject=patient_reference,
        **common_fields,
    )
    entries = [
        {"resource": resource}
        for resource in (heart_rate, {"resourceType": "Patient"}, blood_pressure)
    ]
    items_df = clinical_items(
        messages(spark, {"resourceType": "Bundle", "entry": entries})
    )
    event_time = at("2025-05-01 06:00")
    assert_rows_equal(
        items_df.select("item_no", "patient_id", "event_time", "code", *VALUE_COLUMNS),
        [
            (1, "PT1", event_time, "HR", 61.0, None, None, None, None, None),
            (2, "PT2", event_time, "SYS", 120.5, None, None, "mmHg", None, 140.0),
            (3, "PT2", event_time, "DIA", 40.0, "<", None, None, None, None),
        ],
    )


def test_hl7_timestamps_support_variable_precision(spark):
    cases = {
        "20250309": at("2025-03-09 00:00"),
        "2025030902": at("2025-03-09 02:00"),
        "20250309023015.5-0330": at("2025-03-09 06:00:15.5"),
        **dict.fromkeys(
            ["20250230", "2025030925", "202503090", "20250309+9900", "soon", ""]
        ),
    }
    bodies = [
        f"MSH|^~\\&|||||||ADT^A01\rEVN||{timestamp}\rPV1|1" for timestamp in cases
    ]
    assert_rows_equal(
        clinical_items(messages(spark, *bodies)).select("receipt_no", "event_time"),
        enumerate(cases.values()),
    )


def test_items_are_routed_by_type_and_unparsed_bodies_are_retained(spark, lake):
    order = {
        "resourceType": "ServiceRequest",
        "status": "revoked",
        "authoredOn": "2025-05-02",
    }
    adt_messages = [
        f"MSH#*~\\&#EHR#SOUTH#####ADT*{event}\nPID#1##P1*x\nPV1#1#I"
        for event in ("A01", "A03", "A11", "A99")
    ]
    unparsed_bodies = [
        json.dumps(order)[:-5],
        json.dumps(order) + "x",
        "MSH|^~\\&|||||||ACK",
        "[]",
        "",
        None,
    ]
    tables = publish_items(
        lake, messages(spark, order, *adt_messages, *unparsed_bodies)
    )
    assert_rows_equal(
        tables["admission"].select(
            "patient_id", "facility", "patient_class", "event_type"
        ),
        [
            ("P1", "SOUTH", "inpatient", event)
            for event in ("admit", "discharge", "cancel", "A99")
        ],
    )
    assert_rows_equal(
        tables["order"].select("event_type", "event_time"),
        [("cancel", at("2025-05-02"))],
    )
    assert tables["observation"].isEmpty()
    assert_rows_equal(
        lake.unread_bodies.read().select("body"), [(body,) for body in unparsed_bodies]
    )


def test_episode_requires_three_consecutive_abnormal_readings(spark):
    values = [9, 9, 5, 0, 9, 11, 8, 1, 9, 9, 9]
    schema = (
        "encounter_id string, code string, event_time timestamp, item_no int, patient_id string, facility string, "
        "value_number double, range_low double, range_high double"
    )

    def at_hour(hour):
        return at(f"2025-05-01 {hour:02d}:00")

    rows = [
        ("E1", "K", at_hour(hour), 1, "P1", f"ward {hour}", value, 1, 5)
        for hour, value in enumerate(values)
    ]
    assert_rows_equal(
        abnormal_episodes(create_df(spark, schema, rows), 3).drop(
            "encounter_id", "code", "patient_id"
        ),
        [
            (at_hour(3), at_hour(5), "ward 5", 4, 0.0, 11.0, at_hour(7)),
            (at_hour(8), at_hour(10), "ward 10", 3, 9.0, 9.0, None),
        ],
    )
