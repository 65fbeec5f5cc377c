"""Ingest message streams into Bronze and deduplicate them into Silver."""

from __future__ import annotations

from posixpath import basename

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.clinical.messages import (
    delivery_sort_key,
    get_first_deliveries,
    filter_messages_with_id,
)
from wardlake.functions.text import is_non_empty
from wardlake.functions.times import utc_date
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.relational import union_by_name
from wardlake.session import run_concurrently
from wardlake.sources.batch_log import BATCH_COLUMNS, Batch
from wardlake.sources.broker import OFFSET_KEY, with_decoded_fields
from wardlake.sources.feeds import MESSAGE_FIELDS, read_messages
from wardlake.sources.scratch import temporary_pins
from wardlake.sources.tables import Table
from wardlake.streaming.batches import (
    Trigger,
    report_batch,
    cached,
    for_each_batch,
    for_each_delivery,
)
from wardlake.streaming.keyed import build_upsert_revision, open_partition_index

_MAX_TYPES_SHOWN = 20


def land_messages(
    spark: SparkSession, inbox: str, root: str, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Append each JSON Lines delivery in ``inbox`` to Bronze as received, and record and report its counts.

    See ``for_each_delivery`` for the inbox layout. Lines that are not JSON objects are quarantined.
    """
    lake = Lakehouse(spark, root)
    is_malformed = F.col("broken_line").isNotNull()

    def ingest_delivery(path: str, batch: Batch) -> None:
        delivery_name = F.lit(basename(path))
        with cached(read_messages(spark, path)) as lines_df:
            outputs = {
                lake.landed_messages: lines_df.filter(~is_malformed).withColumn(
                    "_ingested_at", F.current_timestamp()
                ),
                lake.batch_counts: _count_messages_with_total(lines_df).withColumn(
                    "delivery", delivery_name
                ),
            }
            run_concurrently(
                spark, lambda log: log.append(outputs[log], batch), outputs
            )
            counts_df = lake.batch_counts.read(batch).orderBy(
                F.desc("is_total"), F.desc("messages"), "message_type"
            )
            total, *type_counts = counts_df.take(1 + _MAX_TYPES_SHOWN) or [
                Row(messages=0, broken_lines=0)
            ]
            if total.broken_lines:
                lake.broken_lines.append(
                    lines_df.filter(is_malformed).withColumn("delivery", delivery_name),
                    batch,
                )
        type_summary = ", ".join(
            f"{row.message_type} {row.messages}" for row in type_counts
        )
        report_batch(
            batch,
            f"{basename(path)} has {total.messages} messages ({type_summary}), {total.broken_lines} broken lines",
        )

    return for_each_delivery(spark, inbox, ingest_delivery, checkpoint, **trigger)


def get_batch_counts(lake: Lakehouse) -> DataFrame:
    """Return message counts per micro-batch and message type, with the ``delivery`` and ``batch_total``."""
    counts_df = lake.batch_counts.read()
    is_total = F.col("is_total")
    totals_df = counts_df.filter(is_total).select(
        *BATCH_COLUMNS, F.col("messages").alias("batch_total")
    )
    return (
        counts_df.filter(~is_total)
        .drop("is_total")
        .join(totals_df, list(BATCH_COLUMNS))
    )


def land_broker_records(
    records: DataFrame, lake: Lakehouse, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Ingest each broker offset exactly once, either decoded into Bronze or as a dead letter with its raw bytes.

    A redelivered record keeps its broker timestamp, however late it arrives. Deduplication therefore
    only needs the existing offsets for the broker dates in the micro-batch. The same check makes
    replayed micro-batches idempotent.
    """
    is_valid = F.col("outcome") == "ok"
    raw_cols = {
        name: F.when(~is_valid, F.col(name)) for name in ("record_key", "record_value")
    }
    metadata_cols = {
        "broker_date": utc_date("broker_time"),
        "_ingested_at": F.current_timestamp(),
    }

    def route_records(decoded_df: DataFrame) -> dict[Table, DataFrame]:
        return {
            lake.broker_messages: decoded_df.filter(is_valid).drop(
                "outcome", *raw_cols
            ),
            lake.dead_letters: decoded_df.filter(~is_valid).drop(*MESSAGE_FIELDS),
        }

    def ingest_batch(decoded_df: DataFrame, batch: Batch) -> None:
        with cached(decoded_df):
            dates = lake.broker_messages.partitions_of(decoded_df)
            for table, df in route_records(decoded_df).items():
                table.append(
                    df.distinct().join(table.read(dates), list(OFFSET_KEY), "left_anti")
                )

    stream_df = with_decoded_fields(records).withColumns(raw_cols | metadata_cols)
    for table, df in route_records(stream_df).items():
        table.create(df.schema)
    return for_each_batch(stream_df, ingest_batch, checkpoint, **trigger)


def broker_totals(lake: Lakehouse) -> DataFrame:
    """Return the ingested message count, dead-letter counts by outcome and maximum offset per topic and partition."""
    outcome = F.col("outcome")
    return (
        union_by_name([lake.broker_messages.read(), lake.dead_letters.read()])
        .groupBy("topic", "partition_no")
        .agg(
            F.count_if(outcome.isNull()).alias("landed"),
            F.count_if(outcome == "empty").alias("dead_empty"),
            F.count_if(outcome == "malformed").alias("dead_malformed"),
            F.max("record_offset").alias("last_offset"),
        )
    )


def deduplicate_messages(
    messages: DataFrame, lake: Lakehouse, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Keep the earliest delivery of each message ID in Silver, regardless of processing order.

    A partition index tracks previously seen IDs and their dates, so new IDs are appended without
    reading Silver. Rows without an ID cannot be deduplicated and are written to a separate table.
    """
    partition_cols = {"received_date": utc_date("received_at")}
    table = lake.messages.create(
        filter_messages_with_id(messages).withColumns(partition_cols).schema
    )
    partition_index = open_partition_index(table, ["message_id"], checkpoint)

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.messages_without_id.append(
            batch_df.filter(~is_non_empty("message_id")), batch
        )
        if not table.has_batch(batch):
            with temporary_pins(lake.spark) as materialize:
                deduplicated_df = get_first_deliveries(batch_df).withColumns(
                    partition_cols
                )
                build_upsert_revision(
                    table,
                    deduplicated_df,
                    partition_index,
                    delivery_sort_key(),
                    batch,
                    materialize,
                ).store(batch)

    return for_each_batch(messages, deduplicate_batch, checkpoint, **trigger)


def _count_messages_with_total(lines_df: DataFrame) -> DataFrame:
    counts_df = lines_df.rollup("message_type").agg(
        (F.grouping("message_type") == 1).alias("is_total"),
        F.count_if(F.col("broken_line").isNull()).alias("messages"),
        F.count("broken_line").alias("broken_lines"),
    )
    return counts_df.filter(F.col("is_total") | (F.col("messages") > 0))
