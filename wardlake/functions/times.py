"""Timestamp and date helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# The accepted components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date or date-time, assuming UTC unless it has an offset. Other values become null.

    The format is validated first because Spark's cast also accepts strings such as ``10:30``,
    filling in the current date.
    """
    trimmed = F.trim(text)
    with_timezone = (
        F.when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(trimmed, F.lit("Z")),
        )
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
            trimmed,
        )
        .when(
            trimmed.rlike(rf"^{_DATE_PATTERN}\z"),
            F.concat(trimmed, F.lit("T00:00:00Z")),
        )
    )
    return with_timezone.try_cast("timestamp")


def ensure_timestamp(df: DataFrame, col_name: str) -> Column:
    """Return a column of ``df`` as a timestamp, parsing it unless it already has that type."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return F.col(col_name)
    return parse_time(F.col(col_name).cast("string"))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of a timestamp's tumbling window of ``duration`` (whole seconds) since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` that contains a timestamp."""
    return F.timestamp_micros(
        period_index(timestamp, duration) * to_microseconds(duration)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by elapsed time, unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
