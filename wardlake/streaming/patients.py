"""Streaming jobs that track each patient's latest status and match orders to results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.clinical.messages import ORDER, RESULT, extract_patient_events
from wardlake.functions.times import seconds_between, shift_timestamp, utc_date
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.asof import asof_join
from wardlake.operators.relational import (
    first_per_key,
    null_safe_join,
    nulls_last_sort_key,
    union_by_name,
)
from wardlake.operators.upsert import plan_key_replacement
from wardlake.sources.batch_log import Batch
from wardlake.sources.scratch import temporary_pins
from wardlake.streaming.batches import Trigger, get_spanned_dates, for_each_batch

_STATUS_STRING_COLUMNS = ("message_id", "message_type", "facility")
_ORDER_KEYS = ("patient_id", "facility")


def track_status(
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    compact_every: int = 100,
    **trigger: Trigger,
) -> StreamingQuery:
    """Upsert each patient's message count and latest message by event time. Read them with ``current_status``.

    The aggregates live in the state store. Each micro-batch appends rows only for the patients it
    updates, and superseded rows are removed by compaction every ``compact_every`` micro-batches.
    """
    message_struct = F.struct(
        *[
            F.col(name).alias(f"last_{name}")
            for name in ("event_time", *_STATUS_STRING_COLUMNS)
        ]
    )
    sort_key = nulls_last_sort_key(
        -F.unix_micros("event_time"), *map(F.col, _STATUS_STRING_COLUMNS)
    )
    status_df = (
        extract_patient_events(messages)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("messages"),
            F.min_by(message_struct, sort_key).alias("latest"),
        )
        .select("patient_id", "messages", "latest.*")
    )
    table = lake.patient_status.create(status_df.schema)

    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        # A replay appends duplicate rows, which does not affect any patient's current status.
        table.append(updates_df)
        if (batch.number + 1) % compact_every == 0:
            table.replace(current_status(lake))

    return for_each_batch(status_df, upsert_batch, checkpoint, **trigger)


def current_status(lake: Lakehouse) -> DataFrame:
    """Return each patient's current status, which is the row with the highest message count."""
    return first_per_key(
        lake.patient_status.read(), ["patient_id"], [F.desc("messages")]
    )


def match_orders(
    messages: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    within: timedelta = timedelta(hours=4),
    **trigger: Trigger,
) -> StreamingQuery:
    """Match each order to the next result for the same patient and facility, with ``within`` as the tolerance.

    Orders and results may arrive out of order and arbitrarily late. Each micro-batch rematches only its
    own patients, on dates where it adds an order or may supply a result for one. Only new or changed
    orders are written.
    """
    orders_table = lake.order_results
    results_table = lake.results
    message_type = F.col("message_type")
    event_time = F.col("event_time")
    event_date = F.col("event_date")

    def filter_by_type(df: DataFrame, target_type: str) -> DataFrame:
        return df.filter(message_type == target_type).select(
            *_ORDER_KEYS, event_time, event_date
        )

    def match_batch(batch_df: DataFrame, batch: Batch) -> None:
        if orders_table.has_batch(batch):
            return
        with temporary_pins(lake.spark) as materialize:
            incoming_df = materialize(batch_df)
            if not results_table.has_batch(batch):
                results_table.append(
                    filter_by_type(incoming_df, RESULT).distinct(), batch
                )

            def filter_to_batch_keys(df: DataFrame) -> DataFrame:
                return null_safe_join(
                    df,
                    incoming_df.select(*_ORDER_KEYS).distinct(),
                    _ORDER_KEYS,
                    "left_semi",
                )

            affected_dates = get_spanned_dates(
                incoming_df,
                F.when(
                    message_type == RESULT, shift_timestamp(event_time, -within)
                ).otherwise(event_time),
                event_time,
            )
            existing_df = materialize(
                filter_to_batch_keys(orders_table.read(affected_dates))
            )
            orders_df = union_by_name([existing_df, filter_by_type(incoming_df, ORDER)])
            results_df = filter_to_batch_keys(
                results_table.read(
                    get_spanned_dates(
                        orders_df, event_time, shift_timestamp(event_time, within)
                    )
                )
            )
            matched_df = asof_join(
                orders_df,
                results_df.drop(event_date),
                _ORDER_KEYS,
                "event_time",
                "following",
                within,
                materialize,
            )
            derived_cols = {
                "event_date": utc_date(event_time),
                "result_time": F.col("match.event_time"),
            }
            changed_df = materialize(
                matched_df.withColumns(derived_cols)
                .select(*existing_df.columns)
                .subtract(existing_df)
            )
            plan_key_replacement(
                orders_table,
                changed_df.select(*_ORDER_KEYS, event_time),
                changed_df,
                affected_dates,
            ).store(batch)

    events = (
        extract_patient_events(messages)
        .filter(message_type.isin(ORDER, RESULT))
        .withColumn("event_date", utc_date(event_time))
    )
    results_table.create(filter_by_type(events, RESULT).schema)
    orders_table.create(
        filter_by_type(events, ORDER).withColumn("result_time", event_time).schema
    )
    return for_each_batch(
        events.select(*_ORDER_KEYS, message_type, event_time, event_date),
        match_batch,
        checkpoint,
        **trigger,
    )


def order_turnaround(lake: Lakehouse) -> DataFrame:
    """Return all distinct orders with their turnaround time in seconds, which is null until a result is matched."""
    orders_df = lake.order_results.read().select(
        *_ORDER_KEYS, F.col("event_time").alias("order_time"), "result_time"
    )
    return orders_df.withColumn(
        "turnaround_seconds", seconds_between("order_time", "result_time")
    )
