"""Per-key throttling: accept an event, then suppress all others for a cooldown period.

Each accepted event depends on the previous one, so throttling is inherently sequential. To avoid
processing a hot key in a single task, events are bucketed into cooldown-length periods, starting at
the key's first event. At most one event per period is accepted, usually an early one, so only the
first ``lookahead`` events of each period are collected and scanned. If the next event to accept is
not among them, the key's remaining events are processed in another pass. The result is always exact.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import to_microseconds, shift_timestamp
from wardlake.operators.relational import first_per_key, union_by_name
from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer

_LOOKAHEAD = 1000


def throttle(
    events: DataFrame,
    key: str,
    time_col: str,
    cooldown: timedelta,
    materialize: Materializer,
    lookahead: int = _LOOKAHEAD,
) -> DataFrame:
    """Add ``passed_at``, the timestamp of the accepted event that started each row's cooldown period."""
    event_time = F.col(time_col)
    passed_at = F.array_max(F.filter("_passed", lambda ts: ts <= event_time))
    resolved, pending = [], events
    while True:
        scan_states = materialize(
            _scan_throttle_windows(pending, key, time_col, cooldown, lookahead)
        )
        joined = join_lookup(pending, scan_states, [key])
        resolved.append(
            joined.filter(event_time < F.col("_due")).select(
                *events.columns, passed_at.alias("passed_at")
            )
        )
        if scan_states.filter("_stuck").isEmpty():
            return union_by_name(resolved)
        pending = materialize(
            joined.filter(event_time >= F.col("_due")).select(*events.columns)
        )


def _scan_throttle_windows(
    events: DataFrame, key: str, time_col: str, cooldown: timedelta, lookahead: int
) -> DataFrame:
    """Scan each key's periods in time order and return its final throttle state.

    ``_passed`` holds the accepted timestamps, ``_due`` is the end of the last cooldown, and ``_stuck``
    is true if the scan stopped at the lookahead limit.
    """

    def build_state(
        passed_times: Column, cooldown_end: Column, lookahead_exhausted: Column
    ) -> Column:
        return F.struct(
            passed_times.alias("_passed"),
            cooldown_end.alias("_due"),
            lookahead_exhausted.alias("_stuck"),
        )

    def update_state(acc: Column, timestamps: Column) -> Column:
        next_passed = F.array_min(F.filter(timestamps, lambda ts: ts >= acc["_due"]))
        accepted_state = build_state(
            F.array_append(acc["_passed"], next_passed),
            shift_timestamp(next_passed, cooldown),
            F.lit(False),
        )
        suppressed_state = build_state(
            acc["_passed"], acc["_due"], F.size(timestamps) == lookahead
        )
        return (
            F.when(acc["_stuck"], acc)
            .when(next_passed.isNotNull(), accepted_state)
            .otherwise(suppressed_state)
        )

    start_times = events.groupBy(key).agg(F.min(time_col).alias("_origin"))
    elapsed = F.unix_micros(time_col) - F.unix_micros("_origin")
    period = (elapsed - elapsed % to_microseconds(cooldown)).alias("_period")
    bucketed = join_lookup(events.select(key, time_col), start_times, [key]).select(
        key, time_col, period
    )
    initial_state = build_state(
        F.array().cast("array<timestamp>"), F.col("_periods")[0][0], F.lit(False)
    )
    return (
        first_per_key(bucketed, [key, "_period"], [F.asc(time_col)], lookahead)
        .groupBy(key, "_period")
        .agg(F.sort_array(F.collect_list(time_col)).alias("_times"))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("_times")).alias("_periods"))
        .select(
            key, F.aggregate("_periods", initial_state, update_state).alias("_walk")
        )
        .select(key, "_walk.*")
    )
