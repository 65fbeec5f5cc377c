"""Normalise HL7 and FHIR admissions, orders and observations to a common typed schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import parse_number
from wardlake.operators.relational import union_with_labels
from wardlake.sources.fhir import parse_fhir_items
from wardlake.sources.hl7 import select_by_item_kind, parse_hl7_items, is_hl7

# The HL7 and FHIR codes for each event type, grouped by item kind.
_EVENT_TYPES = {
    "admission": {
        "admit": ("A01", "in-progress"),
        "transfer": ("A02",),
        "discharge": ("A03", "finished"),
        "update": ("A08",),
        "cancel": ("A11", "cancelled"),
    },
    "order": {"new": ("NW", "active"), "cancel": ("CA", "revoked")},
    "observation": {
        "preliminary": ("P", "preliminary"),
        "final": ("F", "final"),
        "corrected": ("C", "corrected", "amended"),
        "withdrawn": ("W", "entered-in-error"),
    },
}
_PATIENT_CLASSES = {
    "inpatient": ("I", "IMP"),
    "outpatient": ("O", "AMB"),
    "emergency": ("E", "EMER"),
}

SHARED_COLUMNS = (
    "standard",
    "message_id",
    "patient_id",
    "encounter_id",
    "facility",
    "event_time",
    "event_type",
)
VALUE_COLUMNS = (
    "value_number",
    "comparator",
    "value_text",
    "unit",
    "range_low",
    "range_high",
)
COLUMNS_BY_KIND = {
    "admission": ("provider_id", "patient_class", "admitted_at", "discharged_at"),
    "order": ("provider_id", "order_id", "code"),
    "observation": ("order_id", "code", *VALUE_COLUMNS),
}


def clinical_items(messages: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per admission, order and observed value, with a 1-based ``item_no``.

    A body with no items yields one row with a null ``item_kind``. Empty strings become null. To avoid
    data loss, unknown codes pass through unchanged and unparseable numeric values are kept as text.
    """
    items_by_standard = {
        "HL7v2": parse_hl7_items(messages.filter(is_hl7())),
        "FHIR": parse_fhir_items(messages.filter(~is_hl7())),
    }
    typed_columns = {
        "event_type": select_by_item_kind(
            **{
                kind: _map_code("event_code", codes)
                for kind, codes in _EVENT_TYPES.items()
            }
        ),
        "patient_class": _map_code("class_code", _PATIENT_CLASSES),
        "value_number": parse_number("number"),
        "value_text": F.coalesce(
            "text", F.when(parse_number("number").isNull(), F.col("number"))
        ),
        "range_low": parse_number("low"),
        "range_high": parse_number("high"),
    }
    kind_columns = dict.fromkeys(
        name for names in COLUMNS_BY_KIND.values() for name in names
    )
    output_columns = (
        *messages.drop("body").columns,
        "item_no",
        "item_kind",
        *SHARED_COLUMNS,
        *kind_columns,
    )
    return (
        union_with_labels("standard", items_by_standard)
        .withColumns(typed_columns)
        .select(*output_columns)
    )


def _map_code(column: str, codes_by_label: Mapping[str, Sequence[str]]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(column).isin(*codes), label)
            for label, codes in codes_by_label.items()
        ],
        F.col(column),
    )
