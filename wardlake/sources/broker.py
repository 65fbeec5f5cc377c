"""Decode broker records, each with an offset, an arrival timestamp and a payload expected to be JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources.feeds import MESSAGE_FIELDS, build_string_schema

OFFSET_KEY = ("topic", "partition_no", "record_offset")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Rename Spark's Kafka source columns to match the broker record schema."""
    return kafka_df.select(
        F.col("offset").alias("record_offset"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def payload_text() -> Column:
    """Return the record payload cast to a string."""
    return F.col("record_value").cast("string")


def with_decoded_fields(
    records_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add ``outcome`` (ok, empty or malformed) and the payload's ``fields`` as string columns.

    A payload is ok if it is exactly one JSON object in UTF-8; otherwise all fields are null.
    Spark's parser ignores trailing content after the first value, so the payload is wrapped in
    an array that ends with a sentinel derived from its hash. The sentinel is the second element
    only if the object has no trailing content.
    """
    payload, parsed = payload_text(), F.col("_parsed")
    sentinel = F.xxhash64("record_value").cast("string")
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    schema = f"array<struct<{build_string_schema([*fields, '_seal'])}>>"
    message = F.get(parsed, 0)
    outcome = (
        F.when(F.coalesce(F.octet_length("record_value"), F.lit(0)) == 0, "empty")
        .when(
            F.is_valid_utf8(payload)
            & message.isNotNull()
            & (F.get(parsed, 1)["_seal"] == sentinel),
            "ok",
        )
        .otherwise("malformed")
    )
    return (
        records_df.withColumn(
            "_parsed", F.from_json(wrapped_json, schema, _STRICT_JSON)
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(
                    F.col("outcome") == "ok", _extract_raw_value(message[name], name)
                )
                for name in fields
            }
        )
        .drop("_parsed")
    )


def decode_records(
    records_df: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode records and deduplicate to one row per offset key. Decoding first avoids shuffling raw payloads."""
    decoded_df = with_decoded_fields(records_df, fields)
    return decoded_df.select(*OFFSET_KEY, "broker_time", "outcome", *fields).distinct()


def _extract_raw_value(value: Column, field_name: str) -> Column:
    """Recover a float's original literal from the payload, since Spark reformats JSON floats (e.g. as 1.7487E9)."""
    literals = F.regexp_extract_all(
        payload_text(), F.lit(rf'"\Q{field_name}\E"\s*:\s*(-?\d+[.eE][-+\deE]*)')
    )
    raw_value = F.get(
        F.filter(
            literals, lambda literal: literal.try_cast("double").cast("string") == value
        ),
        0,
    )
    return F.coalesce(F.when(value.rlike(r"^-?\d+\.\d"), raw_value), value)
