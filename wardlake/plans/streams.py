"""Plans that replay an archived feed through a streaming job and return its output table.

Each replay runs several micro-batches and restarts the job from its checkpoint partway through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.layers.lakehouse import Lakehouse
from wardlake.models import deterioration
from wardlake.plans import inputs
from wardlake.plans.learning import TEST_START_DATE
from wardlake.sources.batch_log import BATCH_COLUMNS
from wardlake.sources.feeds import MESSAGE_FIELDS, read_archived_feed
from wardlake.sources.scratch import temporary_pins
from wardlake.streaming import (
    activity,
    landing,
    monitors,
    patients,
    replication,
    scoring,
)
from wardlake.streaming.replay import (
    parse_delivery_number,
    assign_deliveries_unordered,
    assign_deliveries_by_time,
    replay,
    replay_deliveries,
)


def stream_message_landing(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the JSON Lines message stream into Bronze, one delivery per micro-batch."""
    return (
        _run_delivery_job(spark, archive, landing.land_messages)
        .landed_messages.read()
        .drop(*BATCH_COLUMNS)
    )


def stream_batch_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Report message counts per micro-batch, in total and by message type."""
    counts_df = landing.get_batch_counts(
        _run_delivery_job(spark, archive, landing.land_messages)
    )
    return counts_df.select(
        parse_delivery_number("delivery").alias("batch_no"),
        "message_type",
        "messages",
        "batch_total",
    )


def stream_message_health(spark: SparkSession, archive: str) -> DataFrame:
    """Check each delivery's null rates against the SLO, overall and by facility."""
    checks_df = _run_delivery_job(
        spark, archive, monitors.check_deliveries
    ).delivery_checks.read()
    return checks_df.select(
        parse_delivery_number("delivery").alias("batch_no"), "*"
    ).drop("delivery", *BATCH_COLUMNS)


def stream_broker_landing(spark: SparkSession, archive: str) -> DataFrame:
    """Write each broker record exactly once, to Bronze or as a dead letter, and count both per partition."""
    lake = inputs.create_lakehouse(spark)
    records_df = read_archived_feed(spark, archive, "broker_records")
    replay(
        records_df,
        assign_deliveries_by_time(records_df, "broker_time"),
        landing.land_broker_records,
        lake,
    )
    return landing.broker_totals(lake)


def stream_message_dedup(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the at-least-once message stream into a Silver table."""
    return (
        _run_message_job(spark, archive, landing.deduplicate_messages)
        .messages.read()
        .drop("received_date")
    )


def stream_message_volume(spark: SparkSession, archive: str) -> DataFrame:
    """Count messages per facility, type and 15-minute window, updating the counts for late arrivals."""
    return (
        _run_message_job(spark, archive, monitors.count_messages)
        .message_volume.read()
        .drop("period_date")
    )


def stream_latency_approx(spark: SparkSession, archive: str) -> DataFrame:
    """Monitor median and 95th-percentile latency per facility and hour with bounded memory."""
    return (
        _run_message_job(spark, archive, monitors.track_latency)
        .message_latency.read()
        .drop("hour_date")
    )


def stream_feed_silence(spark: SparkSession, archive: str) -> DataFrame:
    """Detect gaps of more than 15 minutes in each facility's message feed."""
    return activity.silences(_run_message_job(spark, archive, activity.track_links))


def stream_patient_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Group each patient's messages into sessions of continuous clinical activity."""
    return activity.sessions(_run_message_job(spark, archive, activity.track_sessions))


def stream_patient_status(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain a table of each patient's last known facility and latest message."""
    return patients.current_status(
        _run_message_job(spark, archive, patients.track_status)
    )


def stream_order_results(spark: SparkSession, archive: str) -> DataFrame:
    """Match each order with the patient's next result to report turnaround times and unmatched orders."""
    return patients.order_turnaround(
        _run_message_job(spark, archive, patients.match_orders)
    )


def stream_message_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each incoming message with the patient's rule-based risk score."""
    with temporary_pins(spark) as pin_temporarily:
        lake = _run_message_job(
            spark,
            archive,
            scoring.score_with_rules,
            pin_temporarily(inputs.load_scored_profiles(spark, archive)),
        )
    return lake.rule_scored_messages.read().drop(*BATCH_COLUMNS)


def stream_risk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Alert care teams to messages for HIGH-risk patients, throttled to one alert per patient every six hours."""
    with temporary_pins(spark) as pin_temporarily:
        lake = _run_message_job(
            spark,
            archive,
            scoring.raise_alerts,
            pin_temporarily(inputs.load_scored_profiles(spark, archive)),
        )
    return lake.message_alerts.read().drop("alert_date")


def stream_model_scoring(spark: SparkSession, archive: str) -> DataFrame:
    """Train and save the deterioration model, then use it to score the message stream."""
    lake = inputs.create_lakehouse(spark)
    messages_df = read_archived_feed(spark, archive, "hl7_messages")
    profiles_df = lake.patient_360.replace(inputs.load_profiles(spark, archive)).read()
    cohorts_df = deterioration.assign_cohorts(
        profiles_df,
        read_archived_feed(spark, archive, "patient_outcomes"),
        TEST_START_DATE,
    )
    deterioration.save(deterioration.train(cohorts_df, TEST_START_DATE), lake)
    replay(
        messages_df,
        assign_deliveries_by_time(messages_df, "received_at"),
        scoring.score_with_model,
        profiles_df,
        lake,
    )
    return lake.model_scored_messages.read().drop(*BATCH_COLUMNS)


def stream_cdc_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Merge out-of-order CDC events into the encounters table."""
    lake = inputs.create_lakehouse_with_encounters(spark, archive)
    changes_df = inputs.changes(spark, archive)
    replay(
        changes_df,
        assign_deliveries_unordered(changes_df),
        replication.replicate_changes,
        lake,
    )
    return lake.encounters.read()


def stream_encounter_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Clean streaming encounters into Silver and keep the Gold daily volume table up to date."""
    lake = inputs.create_lakehouse(spark)
    raw_df = read_archived_feed(spark, archive, "encounters")
    replay(
        raw_df,
        assign_deliveries_by_time(raw_df, F.try_to_timestamp("event_time")),
        replication.maintain_daily_volume,
        lake,
    )
    return lake.encounter_daily.read()


def _run_delivery_job(
    spark: SparkSession, archive: str, job: Callable[..., StreamingQuery]
) -> Lakehouse:
    """Replay all message deliveries through the input directory of ``job`` and return the new lakehouse."""
    lake = inputs.create_lakehouse(spark)
    messages_df = read_archived_feed(spark, archive, "hl7_messages")
    replay_deliveries(messages_df, MESSAGE_FIELDS, F.col("batch_no"), job, lake.root)
    return lake


def _run_message_job(
    spark: SparkSession,
    archive: str,
    job: Callable[..., StreamingQuery],
    *lookups: DataFrame,
) -> Lakehouse:
    """Replay all messages through ``job`` in arrival order and return the new lakehouse."""
    lake = inputs.create_lakehouse(spark)
    messages_df = read_archived_feed(spark, archive, "hl7_messages")
    replay(
        messages_df,
        assign_deliveries_by_time(messages_df, "received_at"),
        job,
        *lookups,
        lake,
    )
    return lake
