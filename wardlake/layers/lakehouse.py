"""Storage paths and partitioning of the lakehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical.privacy import mask_for_role
from wardlake.sources.batch_log import BatchLog
from wardlake.sources.feeds import BODY_SCHEMA, MESSAGE_SCHEMA
from wardlake.sources.tables import Table

_BATCH_COUNTS_SCHEMA = "delivery string, message_type string, is_total boolean, messages bigint, broken_lines bigint"
_DELIVERY_CHECKS_SCHEMA = (
    "delivery string, scope string, facility string, column_name string, messages bigint, null_count bigint, "
    "null_rate double, status string, verdict string"
)
_OBSERVATION_SCHEMA = (
    "receipt_no bigint, item_no int, patient_id string, encounter_id string, facility string, order_id string, "
    "code string, event_time timestamp, event_type string, value_number double, comparator string, "
    "value_text string, unit string, range_low double, range_high double, received_at timestamp"
)
_RECEIVED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, received_at timestamp"
_RULE_SCORED_SCHEMA = (
    f"{MESSAGE_SCHEMA}, risk_score int, risk_tier string, alert string"
)
_MODEL_SCORED_SCHEMA = "message_id string, patient_id string, received_at timestamp, known_patient boolean, probability double"


class Lakehouse:
    """The tables under one ``root`` folder. Access is controlled per top-level folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        self.delivered_encounters = self.table("bronze/delivered_encounters")
        self.accepted_encounters = self.table("bronze/accepted_encounters")
        self.landed_messages = self.log(
            "bronze/hl7_events", f"{MESSAGE_SCHEMA}, _ingested_at timestamp"
        )
        self.batch_counts = self.log("bronze/hl7_batch_counts", _BATCH_COUNTS_SCHEMA)
        self.broker_messages = self.table("bronze/broker_messages", "broker_date")
        self.landed_bodies = self.log(
            "bronze/message_bodies", f"{BODY_SCHEMA}, _ingested_at timestamp"
        )

        self.encounters = self.table("silver/encounters", "event_date")
        self.encounter_history = self.table("silver/encounter_history")
        self.typed_facts = self.table("silver/typed_facts", "feed")
        self.people = self.table("silver/people")
        self.messages = self.table("silver/messages", "received_date")
        self.results = self.table("silver/results", "event_date")
        self.current_results = self.table("silver/current_results", "event_date")
        self.withdrawn_results = self.table("silver/withdrawn_results", "event_date")
        self.stays = self.table("silver/stays")

        self.encounter_daily = self.table(
            "gold/encounter_daily", "event_date", small_partitions=True
        )
        self.patient_sketches = self.table("gold/patient_sketches")
        self.patient_360 = self.table("gold/patient_360")
        self.provider_360 = self.table("gold/provider_360")
        self.risk_alerts = self.table("gold/risk_alerts")
        self.segment_centres = self.table("gold/segment_centres")
        self.model_quality = self.table("gold/model_quality")
        self.health_report = self.table("gold/health_report")

        self.rule_scored_messages = self.log(
            "live/rule_scored_messages", _RULE_SCORED_SCHEMA
        )
        self.model_scored_messages = self.log(
            "live/model_scored_messages", _MODEL_SCORED_SCHEMA
        )
        self.patient_status = self.table("live/patient_status")
        self.patient_sessions = self.table("live/patient_sessions", "last_date")
        self.order_results = self.table("live/order_results", "event_date")
        self.message_alerts = self.table("live/message_alerts", "alert_date")
        self.observation_alerts = self.table("live/observation_alerts", "event_date")
        self.delivery_checks = self.log("live/delivery_checks", _DELIVERY_CHECKS_SCHEMA)
        self.message_volume = self.table(
            "live/message_volume", "period_date", small_partitions=True
        )
        self.message_latency = self.table(
            "live/message_latency", "hour_date", small_partitions=True
        )
        self.link_activity = self.table(
            "live/link_activity", "last_date", small_partitions=True
        )

        self.published_encounters = self.table("published/encounters", "event_date")
        self.analyst_patient_360 = self.table("analyst/patient_360")

        self.rejected_encounters = self.table("quarantine/rejected_encounters")
        self.held_encounters = self.table("quarantine/held_encounters", "event_date")
        self.refused_files = self.table("quarantine/refused_files")
        self.dead_letters = self.table("quarantine/dead_letters", "broker_date")
        self.messages_without_id = self.log(
            "quarantine/messages_without_id", _RECEIVED_MESSAGE_SCHEMA
        )
        self.broken_lines = self.log(
            "quarantine/broken_lines", "delivery string, broken_line string"
        )
        self.unread_bodies = self.table("quarantine/unread_bodies")
        self.rejected_bodies = self.log("quarantine/rejected_bodies", BODY_SCHEMA)
        self.unplaced_observations = self.log(
            "quarantine/unplaced_observations", _OBSERVATION_SCHEMA
        )

    def table(
        self, name: str, partition_by: str | None = None, small_partitions: bool = False
    ) -> Table:
        """Return the table at a path relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, small_partitions)

    def log(self, name: str, schema: str) -> BatchLog:
        """Return the append-only streaming sink at a path relative to the root."""
        return BatchLog(self.spark, f"{self.root}/{name}", schema)

    def bronze(self, feed: str) -> Table:
        """Return the raw Bronze table for a CSV feed."""
        return self.table(f"bronze/{feed}")

    def silver(self, feed: str) -> Table:
        """Return the consumer-facing Silver table for a CSV feed."""
        return self.encounters if feed == "encounters" else self.table(f"silver/{feed}")

    def demographics_for(self, role: str) -> DataFrame:
        """Return Silver demographics masked for ``role``."""
        return mask_for_role(self.silver("demographics").read(), role)
