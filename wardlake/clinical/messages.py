"""Event time parsing and deduplication for clinical messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import is_non_empty
from wardlake.functions.times import parse_time, seconds_between
from wardlake.operators.relational import first_per_key, nulls_last_sort_key
from wardlake.sources.feeds import MESSAGE_FIELDS

# HL7 message types for orders and results.
ORDER, RESULT = "ORM", "ORU"


def delivery_sort_key() -> Column:
    """Return an ascending sort key that ranks a message's earliest delivery first, breaking ties deterministically."""
    return nulls_last_sort_key(*map(F.col, ("received_at", *MESSAGE_FIELDS[1:])))


def filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Return the message fields and ``received_at`` for messages with a non-empty ID."""
    return messages.filter(is_non_empty("message_id")).select(
        *MESSAGE_FIELDS, "received_at"
    )


def get_first_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate by message ID, keeping the earliest delivery. Rows without an ID are dropped."""
    return first_per_key(
        filter_messages_with_id(messages), ["message_id"], [delivery_sort_key()]
    )


def extract_patient_events(messages: DataFrame) -> DataFrame:
    """Parse ``event_time`` as a timestamp and drop messages without a patient ID or a valid event time."""
    parsed_messages = messages.filter(is_non_empty("patient_id")).withColumn(
        "event_time", parse_time("event_time")
    )
    return parsed_messages.filter(F.col("event_time").isNotNull())


def latency_seconds() -> Column:
    """Return the seconds from a raw message's event time to its receipt, or null if the event time is unparseable."""
    return seconds_between(parse_time("event_time"), "received_at")
