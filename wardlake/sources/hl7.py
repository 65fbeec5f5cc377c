"""Parse clinical items from HL7 v2 messages: visits (PV1), orders (OBR) and observations (OBX).

Each message declares its own five delimiters after ``MSH``. These are first replaced with fixed
placeholders, so that all later steps can use constant patterns. Each field of an item is read from the
nearest segment of the required type at or before the item's own segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import UNSIGNED_NUMBER_PATTERN
from wardlake.functions.times import parse_time

# Escape codes and placeholders (Unicode noncharacters) for the delimiters, in the order that MSH
# declares them: field, component, repetition, escape and subcomponent.
_ESCAPE_LETTERS = "FSRET"
_DELIMITER_PLACEHOLDERS = _FIELD, _COMPONENT, _REPETITION, _ESCAPE, _SUBCOMPONENT = (
    tuple(map(chr, range(0xFDD0, 0xFDD5)))
)

_SEGMENTS = ("MSH", "EVN", "PID", "PV1", "ORC", "OBR", "OBX")
_TIMESTAMP_PATTERN = r"^(\d{8}(?:\d\d){0,3})((?:\.\d+)?(?:[+-]\d{4})?)\z"
_NUMBER_PATTERN = rf" *([+-]?{UNSIGNED_NUMBER_PATTERN}) *"


def is_hl7() -> Column:
    """Return a non-null boolean column that is true if ``body`` starts with an HL7 v2 header."""
    return F.col("body").rlike(r"^MSH[^\p{Alnum}\s]{5}").eqNullSafe(True)


def select_by_item_kind(**values_by_kind: Column) -> Column:
    """Select the value whose keyword matches the row's ``item_kind``, or null if none matches."""
    return F.coalesce(
        *[
            F.when(F.col("item_kind") == kind, value)
            for kind, value in values_by_kind.items()
        ]
    )


def parse_hl7_items(messages_df: DataFrame) -> DataFrame:
    """Parse ``body`` into one row per admission, order and observation value, like ``parse_fhir_items``.

    A message with no items yields one row with a null ``item_kind``. The ``body`` column is dropped.
    """
    value = F.col("value")
    patient_ids = F.split(_get_field("PID", 3), _REPETITION)
    medical_record_numbers = F.filter(
        patient_ids,
        lambda patient_id: F.get(F.split(patient_id, _COMPONENT), 4) == "MR",
    )
    value_type = _get_first_component(_get_field("OBX", 2))
    components = F.split(value, _COMPONENT)
    is_comparison = (value_type == "SN") & (F.size(components) == 2)
    reference_range = select_by_item_kind(
        observation=_get_first_component(_get_field("OBX", 7))
    )
    text_fields = {
        "message_id": _get_field("MSH", 10),
        "facility": _get_field("MSH", 4),
        "patient_id": F.coalesce(
            F.get(medical_record_numbers, 0), F.get(patient_ids, 0)
        ),
        "encounter_id": _get_field("PV1", 19),
        "event_code": select_by_item_kind(
            admission=F.get(F.split(_get_field("MSH", 9), _COMPONENT), 1),
            order=_get_field("ORC", 1),
            observation=_get_field("OBX", 11),
        ),
        "provider_id": select_by_item_kind(
            admission=_get_field("PV1", 7), order=_get_field("OBR", 16)
        ),
        "class_code": select_by_item_kind(admission=_get_field("PV1", 2)),
        "order_id": select_by_item_kind(
            order=_get_field("OBR", 2), observation=_get_field("OBR", 2)
        ),
        "code": select_by_item_kind(
            order=_get_field("OBR", 4), observation=_get_field("OBX", 3)
        ),
        "number": F.when(value_type == "NM", value).when(is_comparison, components[1]),
        "comparator": F.when(is_comparison, components[0]),
        "text": F.when((value_type == "NM") | is_comparison, None)
        .when(value_type == "SN", F.array_join(components, ""))
        .otherwise(value),
        "unit": select_by_item_kind(observation=_get_field("OBX", 6)),
        "low": F.when(
            reference_range.rlike(rf"^(?:>|{_NUMBER_PATTERN}-){_NUMBER_PATTERN}\z"),
            F.regexp_extract(reference_range, _NUMBER_PATTERN, 1),
        ),
        "high": F.regexp_extract(
            reference_range, rf"^(?:<|{_NUMBER_PATTERN}-){_NUMBER_PATTERN}\z", 2
        ),
    }
    time_fields = {
        "event_time": select_by_item_kind(
            admission=_get_field("EVN", 2),
            order=_get_field("ORC", 9),
            observation=F.coalesce(
                _get_first_component(_get_field("OBX", 14)), _get_field("OBR", 7)
            ),
        ),
        "admitted_at": select_by_item_kind(admission=_get_field("PV1", 44)),
        "discharged_at": select_by_item_kind(admission=_get_field("PV1", 45)),
    }
    passthrough_cols = [*messages_df.drop("body").columns, "item_no", "item_kind"]
    raw_cols = [
        _get_first_component(field).alias(name)
        for name, field in (text_fields | time_fields).items()
    ]
    decoded_cols = [
        *[_unescape(name).alias(name) for name in text_fields],
        *[_parse_timestamp(name).alias(name) for name in time_fields],
    ]
    return (
        _explode_segment_items(messages_df)
        .select(*passthrough_cols, "delimiters", *raw_cols)
        .select(*passthrough_cols, *decoded_cols)
    )


def _explode_segment_items(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one numbered row per item and ``value``, with the fields of its associated segments."""
    normalized_body = F.col("body")
    for position, placeholder in enumerate(_DELIMITER_PLACEHOLDERS, start=4):
        normalized_body = F.replace(
            normalized_body, F.substring("body", position, 1), F.lit(placeholder)
        )
    segments = F.transform(
        F.split(normalized_body, r"[\r\n]+"), lambda segment: F.split(segment, _FIELD)
    )

    def find_segment_indices(name: str) -> Column:
        return F.array_compact(
            F.transform(
                "segments", lambda fields, index: F.when(fields[0] == name, index)
            )
        )

    def find_nearest_segment(name: str, index: Column) -> Column:
        return F.get(
            "segments",
            F.array_max(
                F.filter(f"{name}_places", lambda candidate: candidate <= index)
            ),
        )

    def build_items(fields: Column, index: Column) -> Column:
        name = fields[0]
        message_type = _get_first_component(
            F.get(find_nearest_segment("MSH", index), 8)
        )
        kind = (
            F.when(name == "OBX", "observation")
            .when((name == "PV1") & (message_type == "ADT"), "admission")
            .when((name == "OBR") & (message_type == "ORM"), "order")
        )
        values = F.split(
            F.coalesce(F.when(name == "OBX", F.get(fields, 5)), F.lit("")), _REPETITION
        )
        context = [
            kind.alias("item_kind"),
            *[
                find_nearest_segment(segment, index).alias(segment)
                for segment in _SEGMENTS
            ],
        ]
        return F.when(
            kind.isNotNull(),
            F.transform(values, lambda value: F.struct(value.alias("value"), *context)),
        )

    passthrough_cols = [*messages_df.drop("body").columns, "delimiters"]
    items = F.flatten(F.array_compact(F.transform("segments", build_items)))
    return (
        messages_df.withColumns(
            {"delimiters": F.substring("body", 4, 5), "segments": segments}
        )
        .withColumns(
            {f"{name}_places": find_segment_indices(name) for name in _SEGMENTS}
        )
        .select(*passthrough_cols, F.posexplode_outer(items).alias("index", "item"))
        .select(*passthrough_cols, (F.col("index") + 1).alias("item_no"), "item.*")
    )


def _get_field(segment: str, field_number: int) -> Column:
    """Return a field by its HL7 number. MSH-1 is the field separator itself, so MSH indices are one lower."""
    return F.get(segment, field_number - (segment == "MSH"))


def _get_first_component(field: Column) -> Column:
    """Return the text before the first separator, or null if it is empty."""
    for separator in (_COMPONENT, _REPETITION, _SUBCOMPONENT):
        field = F.substring_index(field, separator, 1)
    return F.nullif(field, F.lit(""))


def _unescape(col_name: str) -> Column:
    """Decode HL7 delimiter escape sequences, leaving unknown sequences unchanged.

    Splitting on the escape character puts the escape codes at the odd indices.
    """
    escape_char = F.substring("delimiters", _ESCAPE_LETTERS.index("E") + 1, 1)

    def decode_token(token: Column, index: Column) -> Column:
        delimiter = F.substring(
            "delimiters", F.position(token, F.lit(_ESCAPE_LETTERS)), 1
        )
        decoded = F.when(token.rlike(f"^[{_ESCAPE_LETTERS}]$"), delimiter).otherwise(
            F.concat(escape_char, token, escape_char)
        )
        return F.when(index % 2 == 0, token).otherwise(decoded)

    text = F.col(col_name)
    return F.when(
        text.contains(_ESCAPE),
        F.array_join(F.transform(F.split(text, _ESCAPE), decode_token), ""),
    ).otherwise(text)


def _parse_timestamp(col_name: str) -> Column:
    """Parse a ``YYYYMMDD[HH[MM[SS[.S]]]][+ZZZZ]`` timestamp, assuming UTC if it has no offset."""
    digits, fraction_and_zone = (
        F.regexp_extract(col_name, _TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    iso_datetime = F.regexp_replace(
        F.rpad(digits, 14, "0"), r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    return parse_time(F.concat(iso_datetime, fraction_and_zone))
