"""Generate a small archive of edge cases: nulls, duplicates, ties, malformed text and hot keys.

All names, numbers and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from wardlake.sources.feeds import ARCHIVE_SCHEMAS, ENCOUNTER_COLUMNS, MESSAGE_FIELDS

REGISTERED_PATIENT_IDS = [f"P{index:02d}" for index in range(30)]
PATIENT_IDS = [
    *REGISTERED_PATIENT_IDS[:24],
    *["P00"] * 14,
    "p01",
    " P02 ",
    "P99",
    " ",
    "",
    None,
]
PROVIDER_IDS = ["D1", "D2", "D3", "D4", "D4", " d1", "D9", "", None]
FACILITIES = [
    *[f"SITE{index}" for index in range(8)],
    *["SITE0"] * 6,
    " site1 ",
    "SITE2\t",
    "",
    None,
]
ENCOUNTER_TYPES = [
    "Inpatient",
    " inpatient ",
    "INPATIENT",
    "walk-in  CLINIC",
    "télé santé",
    "Emergency\t",
    "",
    None,
]
STATUSES = [
    "FINAL",
    " final",
    "AMENDED",
    "cancelled",
    'see 000-12-3456, "not" 1000-12-3456',
    "a\nb",
    "",
    None,
]
DATES = [
    "1970-01-01",
    "2025-02-09",
    "2025-02-16",
    "2025-02-23",
    "2025-03-02",
    "2025-03-09",
    "2025-03-31",
]
TIME_SUFFIXES = [
    " 02:30:00",
    " 02:30:00",
    "T10:00:00.123456",
    "T23:30:00-02:00",
    "T00:00:00Z",
    " 12:00:00 ",
    "",
]
INVALID_TIMESTAMPS = ["2025-02-30 10:00:00", "03/01/2025", "10:30", "soon", "", None]
NUMERIC_STRINGS = [
    "1.005",
    "0.1",
    "-20.5",
    " 3e4 ",
    "+7",
    "41000.25",
    "0",
    "$1,200.00",
    "12,50",
    "<0.10",
    "NaN",
    " ",
    "",
    None,
]
NAMES = [
    "Ann Lee",
    " ann lee",
    "Anne Lee",
    "Ann Le",
    "Zoë Ürs",
    "Zoe Urs",
    "Иван",
    'Bo "B", Jr',
    "Al",
    "",
    None,
]
BIRTH_DATES = ["1900-01-01", "1900-01-01", "1980-05-10", "10/05/1980", "198", "", None]
SSNS = [
    "000-00-0000",
    "000-11-2222",
    "000112222",
    " 000-33-4444",
    "12",
    "",
    *[None] * 5,
]

FIRST_MESSAGE_TIME = datetime(2025, 3, 8, 20)


def write(archive_dir: Path, rows_by_feed: Mapping[str, list[tuple]]) -> str:
    """Write one Parquet file per feed and return the archive path. Omitted feeds are written as empty tables."""
    for feed, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_feed.get(feed, [])),
            archive_dir / f"{feed}.parquet",
        )
    return str(archive_dir)


def generate_edge_case_feeds(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def generate_fact_rows(id_prefix: str, *value_pools: list) -> list[tuple]:
        return add_duplicates(
            [
                (
                    f"{id_prefix}{rng.randrange(900)}",
                    *map(choice, (PATIENT_IDS, *value_pools)),
                )
                for _ in range(450)
            ]
        )

    minutes = [
        1440.0,
        1440.0,
        1439.875,
        1439.75,
        1500.0,
        0.0,
        float("nan"),
        float("inf"),
        None,
    ]
    report_dates = [date(2025, 1, 20) + timedelta(days=day) for day in range(50)]
    return {
        "demographics": [
            (id_, *map(choice, (NAMES, BIRTH_DATES, SSNS, ["F", "M", " m", None])))
            for id_ in REGISTERED_PATIENT_IDS
        ],
        "providers": [
            (f"D{index}", choice(NAMES), choice([" CARDIOLOGY", "Ear, nose", None]))
            for index in range(1, 6)
        ],
        "encounters": add_duplicates([_random_encounter(rng) for _ in range(900)]),
        "claims": generate_fact_rows(
            "C",
            NUMERIC_STRINGS,
            ["PAID", " paid", "PENDING", "DENIED", "APPEALED", "", None],
        ),
        "billing": generate_fact_rows("B", NUMERIC_STRINGS),
        "labs": generate_fact_rows(
            "L",
            ["Glucose", " glucose", "β-hCG", "", None],
            NUMERIC_STRINGS + [f"{n}.5" for n in range(-40, 40)],
        ),
        "encounters_cdc": add_duplicates(
            [_random_change(rng, position * 3) for position in range(300)]
        ),
        "encounter_files": [
            (f"f{index}.csv", FIRST_MESSAGE_TIME, _random_file_content(rng))
            for index in range(25)
        ],
        "hl7_messages": add_duplicates(
            [_random_received_message(rng) for _ in range(600)]
        ),
        "broker_records": add_duplicates(
            [
                _random_topic_record(rng, offset)
                for offset in rng.sample(range(200), 150)
            ]
        ),
        "service_uptime": add_duplicates(
            [(*map(choice, ("ab", report_dates, minutes, minutes)),) for _ in range(70)]
        ),
        "patient_outcomes": [
            (id_, date(2025, 6, choice([1, 21, 22])), choice([0, 0, 1, 2, None]))
            for id_ in REGISTERED_PATIENT_IDS
        ],
        "message_bodies": [_random_message_body(rng, index) for index in range(400)],
    }


def _random_encounter(rng: Random, ids: int = 800) -> tuple:
    choice = rng.choice
    raw_timestamp = (
        choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.1
        else choice(DATES) + choice(TIME_SUFFIXES)
    )
    encounter_id = f"E{rng.randrange(ids) if rng.random() < 0.9 else 0}"
    return (
        encounter_id,
        choice(PATIENT_IDS),
        raw_timestamp,
        *map(choice, (FACILITIES, ENCOUNTER_TYPES, PROVIDER_IDS, STATUSES)),
    )


def _random_change(rng: Random, position: int) -> tuple:
    operation = rng.choice(["I", "I", "U", "U", "U", "D", "u", None])
    encounter_id, *attributes, status = _random_encounter(rng, ids=100)
    return (
        position,
        operation,
        encounter_id,
        *[value if operation == "I" else None for value in attributes],
        status,
    )


def _random_file_content(rng: Random) -> str:
    def format_csv_line(fields: list[str | None]) -> str:
        sanitized = [
            (field or "").replace('"', "").replace("\n", " ") for field in fields
        ]
        return ",".join(
            f'"{field}"' if "," in field or rng.random() < 0.1 else field
            for field in sanitized
        )

    columns = list(ENCOUNTER_COLUMNS)
    header = rng.choice(
        [
            columns,
            columns[::-1],
            columns[:-1],
            [*columns, "ward", "status"],
            [*columns[1:], "ID", ""],
            [],
        ]
    )
    lines = [format_csv_line(header)]
    for _ in range(rng.randrange(8) if header else 0):
        record = dict(zip(ENCOUNTER_COLUMNS, _random_encounter(rng, ids=1000)))
        fields = [record.get(name, "x") for name in header]
        lines.append(
            format_csv_line(
                rng.choice([fields, fields, fields, fields[:4], [*fields, "more"], []])
            )
        )
    return rng.choice(["\n", "\r\n"]).join(lines)


def _random_message(rng: Random, event_time: datetime) -> tuple:
    choice = rng.choice
    message_id = f"M{rng.randrange(900)}" if rng.random() < 0.9 else choice(["", None])
    raw_timestamp = (
        event_time.isoformat() if rng.random() < 0.9 else choice(INVALID_TIMESTAMPS)
    )
    return (
        message_id,
        raw_timestamp,
        choice(PATIENT_IDS),
        choice(["ADT", "ORM", "ORM", "ORU", "ORU", "oru", None]),
        choice(FACILITIES),
    )


def _random_received_message(rng: Random) -> tuple:
    """Generate a message with an event time aligned to 30 minutes, so that many gaps fall exactly on a threshold."""
    event_time = FIRST_MESSAGE_TIME + timedelta(minutes=30 * rng.randrange(90))
    arrival_time = event_time + timedelta(
        seconds=rng.choice([0, 0, 0, 1.5, 44, 60, 900, -3, 100_000])
    )
    return (
        *_random_message(rng, event_time),
        arrival_time,
        (arrival_time - FIRST_MESSAGE_TIME).days,
    )


def _random_topic_record(rng: Random, offset: int) -> tuple:
    event_time = FIRST_MESSAGE_TIME + timedelta(minutes=5 * offset)
    valid_json = json.dumps(
        dict(zip(MESSAGE_FIELDS, _random_message(rng, event_time)))
    ).encode()
    edge_cases = [
        None,
        b"",
        b"{}",
        b"[1]",
        b"null",
        b"text",
        b'{"a":"\xff"}',
        valid_json[:-4],
        valid_json + b"x",
    ]
    payload = (
        valid_json
        if rng.random() < 0.6
        else rng.choice([*edge_cases, b'{"facility":7,"x":{}}'])
    )
    return (
        offset,
        rng.choice(["adt", "labs"]),
        rng.choice([0, 0, 0, 1]),
        event_time,
        None,
        payload,
    )


def _random_message_body(rng: Random, index: int) -> tuple:
    """Generate a message body. Encounters and times have low cardinality, so most results recur in both HL7 v2 and FHIR."""
    choice = rng.choice
    encounter_id = choice(["E1", "E1", "E2", ""])
    patient_id = choice(REGISTERED_PATIENT_IDS[:3])
    facility = choice(["SITE0", "SITE1", ""])
    event_time, start, end = (
        FIRST_MESSAGE_TIME + timedelta(hours=rng.randrange(30)) for _ in range(3)
    )
    value = choice([0, 5, 9, 9, 11, 12])
    stay_id = f"S{rng.randrange(40)}"
    header = f"MSH|^~\\&||{facility}|||||{{}}|B{index}\rPID|1||{patient_id}\r"
    observation = {
        "resourceType": "Observation",
        "status": choice(
            ["preliminary", "final", "final", "amended", "entered-in-error", "unknown"]
        ),
        "encounter": {"reference": f"Encounter/{encounter_id}"},
        "effectiveDateTime": choice([event_time.isoformat()] * 9 + ["soon"]),
        "code": {"coding": [{"code": choice("KN")}]},
        "valueInteger": value,
        "referenceRange": [{"high": {"value": 5}}],
    }
    oru_message = (
        f"{header.format('ORU')}PV1{'|' * 19}{encounter_id}\r"
        f"OBX|1|NM|{choice('KN')}||{value}{choice(['', '', '~7', '~'])}||1-5||||{choice('PFFCX')}|||{event_time:%Y%m%d%H%M}"
    )
    adt_message = (
        f"{header.format('ADT^' + choice(['A01', 'A03', 'A08', 'A11']))}EVN||{event_time:%Y%m%d%H%M}\r"
        f"PV1{'|' * 19}{stay_id}{'|' * 25}{start:%Y%m%d%H%M}|{choice([f'{end:%Y%m%d%H%M}', ''])}"
    )
    malformed_body = choice(
        [None, "", "text", oru_message[4:], json.dumps(observation)[:-3], "MSH|^~\\&|"]
    )
    body = choice(
        [json.dumps(observation)] * 3
        + [oru_message] * 4
        + [adt_message] * 2
        + [malformed_body]
    )
    return (
        index * 2,
        FIRST_MESSAGE_TIME + timedelta(hours=rng.randrange(5, 20), minutes=30),
        1,
        body,
    )
