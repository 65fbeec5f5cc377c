"""Plans that process the feed of full HL7 and FHIR message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.clinical.items import clinical_items
from wardlake.clinical.stays import get_current_stays, compute_hourly_census
from wardlake.layers.message_bodies import publish_items
from wardlake.operators.relational import union_with_labels
from wardlake.plans import inputs
from wardlake.sources.feeds import read_archived_feed
from wardlake.sources.scratch import temporary_pins
from wardlake.streaming import results
from wardlake.streaming.replay import assign_deliveries_unordered, replay


def hl7_fhir_flatten(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten message bodies into Silver admission, order and observation tables, and return their union."""
    tables = publish_items(
        inputs.create_lakehouse(spark),
        read_archived_feed(spark, archive, "message_bodies"),
    )
    return union_with_labels("item_kind", tables)


def facility_census(spark: SparkSession, archive: str) -> DataFrame:
    """Write stays derived from admission messages, and return each facility's hourly occupancy and patient flow."""
    messages = read_archived_feed(spark, archive, "message_bodies")
    with temporary_pins(spark) as materialize:
        admissions = materialize(
            clinical_items(messages).filter("item_kind = 'admission'")
        )
        stays = inputs.create_lakehouse(spark).stays.replace(
            get_current_stays(admissions)
        )
    return compute_hourly_census(stays.read(), messages)


def stream_current_results(spark: SparkSession, archive: str) -> DataFrame:
    """Stream out-of-order messages into a table of current results, applying corrections and withdrawals."""
    lake = inputs.create_lakehouse(spark)
    messages = read_archived_feed(spark, archive, "message_bodies")
    replay(
        messages, assign_deliveries_unordered(messages), results.maintain_results, lake
    )
    return results.current_results(lake)


def stream_observation_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Stream out-of-order messages and alert on three consecutive out-of-range readings."""
    lake = inputs.create_lakehouse(spark)
    messages = read_archived_feed(spark, archive, "message_bodies")
    replay(
        messages,
        assign_deliveries_unordered(messages),
        results.watch_observations,
        lake,
    )
    return lake.observation_alerts.read().drop("event_date")
