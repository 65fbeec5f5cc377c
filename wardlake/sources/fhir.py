"""Parse clinical items from FHIR R4 JSON: Encounter, ServiceRequest and Observation, standalone or in a Bundle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import parse_time
from wardlake.sources.hl7 import select_by_item_kind

# Maps each supported resource type to its item kind.
_ITEM_KINDS = {
    "Encounter": "admission",
    "ServiceRequest": "order",
    "Observation": "observation",
}

# JSON paths to the value of an observation or component. Less common value types are kept as JSON text.
_NUMBER_PATHS = ("valueQuantity.value", "valueInteger")
_TEXT_PATHS = (
    "valueString",
    "valueCodeableConcept.coding[0].code",
    "valueCodeableConcept.text",
    "valueBoolean",
    "valueDateTime",
    "valueTime",
    "valuePeriod",
    "valueRange",
    "valueRatio",
    "valueSampledData",
)


def parse_fhir_items(messages_df: DataFrame) -> DataFrame:
    """Parse ``body`` into one row per admission, order and observation value, like ``parse_hl7_items``.

    An observation yields a row for its own value, then one per component; with neither, it yields one row
    with a null value. A body that has no items or is not a single JSON object yields one row with a null
    ``item_kind``. The ``body`` column is dropped.
    """

    def extract_observation_field(*paths: str) -> Column:
        return select_by_item_kind(observation=_extract_text("part", *paths))

    def extract_resource_field(*paths: str) -> Column:
        return _extract_text("resource", *paths)

    def extract_ref_id(path: str) -> Column:
        return F.substring_index(
            F.substring_index(
                extract_resource_field(f"{path}.reference"), "/_history/", 1
            ),
            "/",
            -1,
        )

    is_admission = F.col("item_kind") == "admission"
    time_fields = {
        "event_time": select_by_item_kind(
            admission=extract_resource_field("meta.lastUpdated"),
            order=extract_resource_field("authoredOn"),
            observation=extract_resource_field(
                "effectiveDateTime", "effectivePeriod.start"
            ),
        ),
        "admitted_at": select_by_item_kind(
            admission=extract_resource_field("period.start")
        ),
        "discharged_at": select_by_item_kind(
            admission=extract_resource_field("period.end")
        ),
    }
    text_fields = {
        "patient_id": extract_ref_id("subject"),
        "encounter_id": F.when(is_admission, extract_resource_field("id")).otherwise(
            extract_ref_id("encounter")
        ),
        "event_code": extract_resource_field("status"),
        "provider_id": select_by_item_kind(
            admission=extract_ref_id("participant[0].individual"),
            order=extract_ref_id("requester"),
        ),
        "class_code": select_by_item_kind(
            admission=extract_resource_field("class.code")
        ),
        "order_id": select_by_item_kind(
            order=extract_resource_field("id"), observation=extract_ref_id("basedOn[0]")
        ),
        "code": F.when(~is_admission, _extract_text("part", "code.coding[0].code")),
        "number": extract_observation_field(*_NUMBER_PATHS),
        "comparator": extract_observation_field("valueQuantity.comparator"),
        "text": extract_observation_field(*_TEXT_PATHS),
        "unit": extract_observation_field("valueQuantity.unit"),
        "low": extract_observation_field("referenceRange[0].low.value"),
        "high": extract_observation_field("referenceRange[0].high.value"),
    }
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name in ("message_id", "facility", *text_fields)
    }
    items_df = (
        _explode_resource_parts(messages_df)
        .withColumns(text_fields | time_fields)
        .drop("resource", "part")
    )
    return items_df.withColumns(
        empty_to_null | {name: parse_time(name) for name in time_fields}
    )


def _explode_resource_parts(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one numbered row per ``resource`` and ``part`` (the resource itself or a component)."""

    def build_items(resource: Column) -> Column:
        resource_type = _extract_text(resource, "resourceType")
        kind = F.coalesce(
            *[F.when(resource_type == name, kind) for name, kind in _ITEM_KINDS.items()]
        )
        components = F.try_variant_get(resource, "$.component", "array<variant>")
        has_value = _extract_text(
            resource, *_NUMBER_PATHS, "valueQuantity", *_TEXT_PATHS
        ).isNotNull()
        parts_with_components = F.when(
            has_value, F.concat(F.array(resource), components)
        ).otherwise(components)
        parts = F.when(F.size(components) > 0, parts_with_components).otherwise(
            F.array(resource)
        )
        context = kind.alias("item_kind"), resource.alias("resource")
        return F.when(
            kind.isNotNull(),
            F.transform(parts, lambda part: F.struct(*context, part.alias("part"))),
        )

    # Spark's parser ignores content after the first JSON value, so append the body's hash as a sentinel to detect it.
    sentinel = F.xxhash64("body").cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "string") == sentinel
    entries = F.try_variant_get(
        "document", "$.entry", "array<struct<resource variant>>"
    )["resource"]
    resources = F.when(
        _extract_text("document", "resourceType") == "Bundle", entries
    ).otherwise(F.array("document"))
    message_fields = {
        "message_id": _extract_text("document", "id"),
        "facility": _extract_text("document", "meta.source"),
    }
    passthrough_cols = [*messages_df.drop("body").columns, *message_fields]
    items = F.flatten(F.array_compact(F.transform(resources, build_items)))
    return (
        messages_df.withColumn("sealed", wrapped_json)
        .withColumn(
            "document",
            F.when(is_single_value, F.try_variant_get("sealed", "$[0]", "variant")),
        )
        .withColumns(message_fields)
        .select(*passthrough_cols, F.posexplode_outer(items).alias("index", "item"))
        .select(*passthrough_cols, (F.col("index") + 1).alias("item_no"), "item.*")
    )


def _extract_text(element: Column | str, *paths: str) -> Column:
    """Return the first non-null value among ``paths`` as a string."""
    return F.coalesce(
        *[F.try_variant_get(element, f"$.{path}", "string") for path in paths]
    )
