"""Streaming risk scoring for every message, and throttled alerts for care teams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.clinical.risk import is_high_risk
from wardlake.functions.times import shift_timestamp, utc_date
from wardlake.layers.lakehouse import Lakehouse
from wardlake.models.deterioration import load_latest_model, with_probability
from wardlake.operators.skew import join_lookup
from wardlake.operators.throttle import throttle
from wardlake.operators.upsert import plan_key_replacement
from wardlake.sources.batch_log import Batch
from wardlake.sources.scratch import temporary_pins
from wardlake.streaming.batches import Trigger, get_spanned_dates, for_each_batch

_ALERT_SCHEMA = "patient_id string, alert_time timestamp, risk_score int, messages bigint, alert_date date"


def score_with_rules(
    messages: DataFrame,
    scored: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    **trigger: Trigger,
) -> StreamingQuery:
    """Store each message with its patient's risk from ``scored``. Risk is null, not LOW, for unknown patients."""
    patient_risks = scored.select("patient_id", "risk_score", "risk_tier", "alert")

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.rule_scored_messages.append(
            join_lookup(batch_df, patient_risks, ["patient_id"], "left"), batch
        )

    return for_each_batch(messages, score_batch, checkpoint, **trigger)


def score_with_model(
    messages: DataFrame,
    profiles: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    **trigger: Trigger,
) -> StreamingQuery:
    """Store each message with the probability that the saved model predicts from its patient's profile.

    The model is loaded once at stream startup and applied once per patient in each micro-batch.
    """
    model = load_latest_model(lake)

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_profiles = profiles.join(
            batch_df.select("patient_id").distinct(), "patient_id", "left_semi"
        )
        probabilities = with_probability(batch_profiles, model).select(
            "patient_id", "probability"
        )
        scored_messages = join_lookup(batch_df, probabilities, ["patient_id"], "left")
        lake.model_scored_messages.append(
            scored_messages.withColumn(
                "known_patient", F.col("probability").isNotNull()
            ),
            batch,
        )

    return for_each_batch(messages, score_batch, checkpoint, **trigger)


def raise_alerts(
    messages: DataFrame,
    scored: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    quiet: timedelta = timedelta(hours=6),
    **trigger: Trigger,
) -> StreamingQuery:
    """Alert on messages for HIGH-risk patients, with a per-patient cooldown of ``quiet`` after each alert.

    Messages must be read in ``received_at`` order. Recent alerts for the patients in a micro-batch are
    replayed through the throttle as events carrying their accumulated message counts, so each existing
    alert is retained and only its count increases.
    """
    alerts = lake.message_alerts.create(StructType.fromDDL(_ALERT_SCHEMA))
    high_risk_patients = scored.filter(is_high_risk()).select(
        "patient_id", "risk_score"
    )

    def build_candidate_alerts(batch_df: DataFrame) -> DataFrame:
        return join_lookup(batch_df, high_risk_patients, ["patient_id"]).select(
            "patient_id",
            F.col("received_at").alias("alert_time"),
            "risk_score",
            F.lit(1).cast("bigint").alias("messages"),
            utc_date("received_at").alias("alert_date"),
        )

    def upsert_alerts(batch_df: DataFrame, batch: Batch) -> None:
        if alerts.has_batch(batch):
            return
        with temporary_pins(lake.spark) as pin:
            candidate_alerts = pin(build_candidate_alerts(batch_df))
            patient_ids = candidate_alerts.select("patient_id").distinct()
            partition_dates = get_spanned_dates(
                candidate_alerts,
                shift_timestamp("alert_time", -quiet),
                F.col("alert_time"),
            )
            events = candidate_alerts.unionByName(
                pin(
                    alerts.read(partition_dates).join(
                        patient_ids, "patient_id", "left_semi"
                    )
                )
            )
            raised_alerts = (
                throttle(events, "patient_id", "alert_time", quiet, pin)
                .groupBy("patient_id", "passed_at")
                .agg(
                    F.min_by("risk_score", "alert_time").alias("risk_score"),
                    F.sum("messages").alias("messages"),
                )
                .withColumns(
                    {
                        "alert_time": F.col("passed_at"),
                        "alert_date": utc_date("passed_at"),
                    }
                )
            )
            plan_key_replacement(
                alerts, patient_ids, raised_alerts.drop("passed_at"), partition_dates
            ).store(batch)

    return for_each_batch(
        messages.select("patient_id", "received_at"),
        upsert_alerts,
        checkpoint,
        **trigger,
    )
