"""Pure-Python reference implementations of message parsing and aggregation, used to validate the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import cache
from itertools import groupby

import pyarrow.parquet as pq

from tests.support import collect_rows

NUMBER_PATTERN = r" *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *"
CODE_MAPPINGS = {
    "admission": "A01=admit in-progress=admit A02=transfer A03=discharge finished=discharge A08=update A11=cancel "
    "cancelled=cancel",
    "order": "NW=new active=new CA=cancel revoked=cancel",
    "observation": "P=preliminary F=final C=corrected amended=corrected W=withdrawn entered-in-error=withdrawn",
    "class": "I=inpatient IMP=inpatient O=outpatient AMB=outpatient E=emergency EMER=emergency",
}
HOUR = timedelta(hours=1)


@cache
def items_in(archive: str) -> list[dict]:
    """Return the parsed items from all message bodies in the archive. Missing fields default to None."""
    items = []
    for receipt_no, received_at, _, body in collect_rows(
        pq.read_table(f"{archive}/message_bodies.parquet")
    ):
        parsed_items = (
            _parse_hl7(body)
            if re.match(r"MSH[^\w\s]{5}", body or "")
            else _parse_fhir(body or "")
        )
        for item_no, item in enumerate(parsed_items, start=1):
            item |= {
                "receipt_no": receipt_no,
                "received_at": received_at,
                "item_no": item_no,
            }
            item["event_type"] = _map_code(item["item_kind"], item["event_type"])
            item["patient_class"] = _map_code("class", item.get("patient_class"))
            items.append(
                defaultdict(
                    type(None),
                    {name: value for name, value in item.items() if value != ""},
                )
            )
    return items


def current_results(archive: str) -> list[dict]:
    status_priority = {"preliminary": 1, "final": 2, "corrected": 3, "withdrawn": 4}
    observations_by_key = defaultdict(list)
    for item in items_in(archive):
        if item["item_kind"] == "observation" and None not in _result_key(item):
            observations_by_key[_result_key(item)].append(item)
    current_rows = []
    for rows in observations_by_key.values():
        top_ranked = max(
            rows,
            key=lambda r: (
                status_priority.get(r["event_type"], 0),
                r["received_at"],
                r["receipt_no"],
                r["item_no"],
            ),
        )
        current_rows += [
            r
            for r in rows
            if (r["receipt_no"], r["event_type"])
            == (top_ranked["receipt_no"], top_ranked["event_type"])
        ]
    return [row for row in current_rows if row["event_type"] != "withdrawn"]


def reference_episodes(archive: str) -> Iterator[tuple]:
    def is_abnormal(row: dict) -> bool:
        low, high = row["range_low"], row["range_high"]
        return (low is not None and row["value_number"] < low) or (
            high is not None and row["value_number"] > high
        )

    readings = {
        _result_key(row): row
        for row in sorted(current_results(archive), key=lambda row: row["item_no"])
        if row["value_number"] is not None
        and (row["range_low"], row["range_high"]) != (None, None)
    }
    for series_key, keys in groupby(sorted(readings), lambda key: key[:2]):
        runs = [
            (abnormal, list(run))
            for abnormal, run in groupby((readings[key] for key in keys), is_abnormal)
        ]
        for run_index, (abnormal, run) in enumerate(runs):
            if abnormal and len(run) >= 3:
                recovered_at = (
                    runs[run_index + 1][1][0]["event_time"]
                    if run_index + 1 < len(runs)
                    else None
                )
                alert_fields = [
                    run[2][name] for name in ("event_time", "patient_id", "facility")
                ]
                values = [row["value_number"] for row in run]
                yield *series_key, run[0]["event_time"], *alert_fields, len(run), min(
                    values
                ), max(values), recovered_at


def reference_census(archive: str) -> Iterator[tuple]:
    admissions = [
        item
        for item in items_in(archive)
        if item["item_kind"] == "admission"
        and item["encounter_id"]
        and item["event_time"]
        and item["admitted_at"]
    ]
    admissions.sort(
        key=lambda item: (item["event_time"], item["receipt_no"], item["item_no"])
    )
    stays_by_facility = defaultdict(list)
    for stay in {item["encounter_id"]: item for item in admissions}.values():
        start, end = stay["admitted_at"], stay["discharged_at"] or datetime.max
        if stay["event_type"] != "cancel" and start <= end:
            stays_by_facility[stay["facility"]].append((start, end))
    received_times = [
        row[1]
        for row in collect_rows(pq.read_table(f"{archive}/message_bodies.parquet"))
    ]
    for facility, stays in stays_by_facility.items():
        hour = min(received_times).replace(minute=0, second=0, microsecond=0)
        while hour <= max(received_times):
            stay_hours = [
                (end - start) / HOUR
                for start, end in stays
                if hour <= end < hour + HOUR
            ]
            census_count = sum(start < hour <= end for start, end in stays)
            admission_count = sum(hour <= start < hour + HOUR for start, _ in stays)
            yield facility, hour, census_count, admission_count, len(stay_hours), (
                sum(stay_hours) / len(stay_hours) if stay_hours else None
            )
            hour += HOUR


def _result_key(item: dict) -> tuple:
    return item["encounter_id"], item["code"], item["event_time"]


def _map_code(kind: str, code: str | None) -> str | None:
    return dict(pair.split("=") for pair in CODE_MAPPINGS[kind].split()).get(code, code)


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text.strip(" "))
    except (AttributeError, ValueError):
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_hl7(body: str) -> Iterator[dict]:
    field_sep, component_sep, repetition_sep, escape_char, subcomponent_sep = body[3:8]
    latest_segments = {}

    def get_raw_field(segment_id: str, field_no: int) -> str:
        return (latest_segments.get(segment_id, []) + [""] * 50)[
            field_no - (segment_id == "MSH")
        ]

    def decode_first_value(text: str) -> str:
        first_value = re.split(
            f"[{re.escape(component_sep + repetition_sep + subcomponent_sep)}]", text
        )[0]
        return re.sub(
            f"{re.escape(escape_char)}([FSRET]){re.escape(escape_char)}",
            lambda m: body[3 + "FSRET".find(m[1])],
            first_value,
        )

    def get_field(segment_id: str, field_no: int) -> str:
        return decode_first_value(get_raw_field(segment_id, field_no))

    def parse_hl7_timestamp(text: str) -> datetime | None:
        parts = re.fullmatch(r"(\d{8})(\d{4}(?:\d\d(?:\.\d+)?)?)?([+-]\d{4})?", text)
        return parts and _parse_timestamp(
            f"{parts[1]}T{parts[2] or '0000'}{parts[3] or ''}"
        )

    def parse_observation_value(value: str) -> dict:
        value_type = get_field("OBX", 2)
        components = value.split(component_sep)
        if value_type == "NM" or (value_type == "SN" and len(components) == 2):
            comparator, number = (
                ("", decode_first_value(value))
                if value_type == "NM"
                else map(decode_first_value, components)
            )
            value_fields = (
                {"value_number": float(number)}
                if re.fullmatch(NUMBER_PATTERN, number)
                else {"value_text": number}
            )
            return value_fields | {"comparator": comparator}
        return {
            "value_text": decode_first_value(
                "".join(components) if value_type == "SN" else value
            )
        }

    for segment in re.split(r"[\r\n]+", body):
        segment_id = segment.split(field_sep)[0]
        latest_segments[segment_id] = segment.split(field_sep)
        patient_ids = get_raw_field("PID", 3).split(repetition_sep)
        item = {
            "message_id": get_field("MSH", 10),
            "facility": get_field("MSH", 4),
            "patient_id": decode_first_value(
                next(
                    (
                        id_
                        for id_ in patient_ids
                        if id_.split(component_sep)[4:5] == ["MR"]
                    ),
                    patient_ids[0],
                )
            ),
            "encounter_id": get_field("PV1", 19),
        }
        if (segment_id, get_field("MSH", 9)) == ("PV1", "ADT"):
            yield item | {
                "item_kind": "admission",
                "event_time": parse_hl7_timestamp(get_field("EVN", 2)),
                "event_type": decode_first_value(
                    get_raw_field("MSH", 9).partition(component_sep)[2]
                ),
                "provider_id": get_field("PV1", 7),
                "patient_class": get_field("PV1", 2),
                "admitted_at": parse_hl7_timestamp(get_field("PV1", 44)),
                "discharged_at": parse_hl7_timestamp(get_field("PV1", 45)),
            }
        elif (segment_id, get_field("MSH", 9)) == ("OBR", "ORM"):
            item |= {
                "item_kind": "order",
                "event_time": parse_hl7_timestamp(get_field("ORC", 9)),
                "event_type": get_field("ORC", 1),
            }
            yield item | {
                "provider_id": get_field("OBR", 16),
                "order_id": get_field("OBR", 2),
                "code": get_field("OBR", 4),
            }
        elif segment_id == "OBX":
            item |= {
                "item_kind": "observation",
                "event_time": parse_hl7_timestamp(
                    get_field("OBX", 14) or get_field("OBR", 7)
                ),
            }
            item |= {
                "event_type": get_field("OBX", 11),
                "order_id": get_field("OBR", 2),
            }
            item |= {"code": get_field("OBX", 3), "unit": get_field("OBX", 6)}
            if bounds := re.fullmatch(
                f"({NUMBER_PATTERN})-({NUMBER_PATTERN})|>({NUMBER_PATTERN})|<({NUMBER_PATTERN})",
                get_field("OBX", 7),
            ):
                low = bounds[1] or bounds[3]
                high = bounds[2] or bounds[4]
                item |= {
                    "range_low": low and float(low),
                    "range_high": high and float(high),
                }
            yield from (
                item | parse_observation_value(value)
                for value in get_raw_field("OBX", 5).split(repetition_sep)
            )


def _get_by_path(element: object, path: str) -> object:
    for key in path.split("."):
        element = element.get(key) if isinstance(element, dict) else None
        element = next(iter(element), None) if isinstance(element, list) else element
    return element


def _parse_fhir(body: str) -> Iterator[dict]:
    try:
        document = json.loads(body)
    except ValueError:
        return
    is_bundle = _get_by_path(document, "resourceType") == "Bundle"
    for resource in (
        [_get_by_path(entry, "resource") for entry in document.get("entry", [])]
        if is_bundle
        else [document]
    ):
        for item in _extract_resource_items(resource):
            yield item | {
                "message_id": _get_by_path(document, "id"),
                "facility": _get_by_path(document, "meta.source"),
            }


def _extract_resource_items(resource: object) -> Iterator[dict]:
    def get_reference_id(path: str) -> str:
        return re.sub(
            r"/_history/.*", "", _get_by_path(resource, f"{path}.reference") or ""
        ).split("/")[-1]

    def get_timestamp(*paths: str) -> datetime | None:
        return _parse_timestamp(
            next(
                (
                    _get_by_path(resource, path)
                    for path in paths
                    if _get_by_path(resource, path) is not None
                ),
                None,
            )
        )

    resource_type = _get_by_path(resource, "resourceType")
    item = {
        "patient_id": get_reference_id("subject"),
        "encounter_id": get_reference_id("encounter"),
        "event_type": _get_by_path(resource, "status"),
    }
    if resource_type == "Encounter":
        item |= {
            "item_kind": "admission",
            "encounter_id": _get_by_path(resource, "id"),
            "event_time": get_timestamp("meta.lastUpdated"),
        }
        item |= {
            "provider_id": get_reference_id("participant.individual"),
            "patient_class": _get_by_path(resource, "class.code"),
        }
        yield item | {
            "admitted_at": get_timestamp("period.start"),
            "discharged_at": get_timestamp("period.end"),
        }
    elif resource_type == "ServiceRequest":
        item |= {
            "item_kind": "order",
            "event_time": get_timestamp("authoredOn"),
            "provider_id": get_reference_id("requester"),
        }
        yield item | {
            "order_id": _get_by_path(resource, "id"),
            "code": _get_by_path(resource, "code.coding.code"),
        }
    elif resource_type == "Observation":
        item |= {
            "item_kind": "observation",
            "event_time": get_timestamp("effectiveDateTime", "effectivePeriod.start"),
        }
        top_level_observations = (
            [resource] if any(key.startswith("value") for key in resource) else []
        )
        for observation in top_level_observations + resource.get("component", []) or [
            resource
        ]:
            number = observation.get(
                "valueInteger", _get_by_path(observation, "valueQuantity.value")
            )
            yield item | {
                "order_id": get_reference_id("basedOn"),
                "code": _get_by_path(observation, "code.coding.code"),
                "value_number": None if number is None else float(number),
                "comparator": _get_by_path(observation, "valueQuantity.comparator"),
                "value_text": observation.get(
                    "valueString",
                    _get_by_path(observation, "valueCodeableConcept.coding.code"),
                ),
                "unit": _get_by_path(observation, "valueQuantity.unit"),
                "range_low": _get_by_path(observation, "referenceRange.low.value"),
                "range_high": _get_by_path(observation, "referenceRange.high.value"),
            }
