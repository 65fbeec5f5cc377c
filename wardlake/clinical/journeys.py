"""Patient journey analytics: timelines, readmissions, provider hand-offs and message-to-encounter matching.

All of these sort rows per patient. They use ``scan_in_order`` rather than a window partitioned by patient,
because the ID shared by unidentified patients can account for a large share of rows and cause data skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.messages import get_first_deliveries, extract_patient_events
from wardlake.functions.text import as_code
from wardlake.functions.times import parse_time, seconds_between
from wardlake.operators.asof import asof_join
from wardlake.operators.ordered import scan_in_order
from wardlake.operators.pagerank import pagerank
from wardlake.operators.relational import union_with_labels
from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer, pins_its_steps

_VISIT_ORDER = ("event_time", "encounter_id")


@pins_its_steps
def timeline(
    encounters: DataFrame, messages: DataFrame, *, pin: Materializer
) -> DataFrame:
    """Return each patient's encounters and deduplicated messages, numbered chronologically."""

    def to_timeline_entries(
        df: DataFrame, id_column: str, kind_column: str
    ) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {id_column: "record_id", kind_column: "kind"}
        )
        return renamed_df.select(
            "patient_id", "event_time", "record_id", "kind", "facility"
        )

    sources = {
        "encounter": to_timeline_entries(encounters, "encounter_id", "encounter_type"),
        "message": to_timeline_entries(
            extract_patient_events(get_first_deliveries(messages)),
            "message_id",
            "message_type",
        ),
    }
    numbered_entries = scan_in_order(
        pin(union_with_labels("source", sources)),
        ["patient_id"],
        ["event_time", "source", "record_id"],
        previous={"previous_time": F.col("event_time")},
        running={"entry_no": F.lit(1)},
        pin=pin,
    )
    gap_seconds = seconds_between("previous_time", "event_time").alias(
        "seconds_since_previous"
    )
    return numbered_entries.select(
        "patient_id",
        "entry_no",
        "event_time",
        "source",
        "record_id",
        "kind",
        "facility",
        gap_seconds,
    )


@pins_its_steps
def inpatient_returns(
    encounters: DataFrame, within_days: int = 30, *, pin: Materializer
) -> DataFrame:
    """Pair each non-cancelled inpatient stay with the patient's next one at any facility and flag readmissions."""
    is_stay = (F.col("encounter_type") == "Inpatient") & ~F.col("status").eqNullSafe(
        "CANCELLED"
    )
    stays = pin(
        encounters.filter(is_stay).select(
            "patient_id", "facility", "event_date", *_VISIT_ORDER
        )
    )
    lead_columns = {"next": F.struct("encounter_id", "facility", "event_date")}
    days_to_next = F.datediff("next.event_date", "event_date")
    return scan_in_order(
        stays, ["patient_id"], _VISIT_ORDER, following=lead_columns, pin=pin
    ).select(
        "encounter_id",
        "patient_id",
        "facility",
        "event_date",
        F.col("next.encounter_id").alias("next_encounter_id"),
        F.col("next.facility").alias("next_facility"),
        days_to_next.alias("days_to_next"),
        (days_to_next <= within_days).eqNullSafe(True).alias("readmitted"),
    )


@pins_its_steps
def messages_in_context(
    messages: DataFrame,
    encounters: DataFrame,
    within: timedelta = timedelta(hours=72),
    *,
    pin: Materializer,
) -> DataFrame:
    """Left as-of join messages to the latest encounter by patient and facility, looking back at most ``within``."""
    join_keys = ["patient_id", "site"]
    parsed_messages = messages.withColumns(
        {"site": as_code("facility"), "message_time": parse_time("event_time")}
    )
    visits = encounters.select("patient_id", "facility", "event_time", "encounter_id")
    matches = asof_join(
        parsed_messages,
        visits.toDF(*join_keys, "message_time", "encounter_id"),
        join_keys,
        "message_time",
        "previous",
        within,
        pin,
    )
    return parsed_messages.join(
        matches.filter(F.col("match").isNotNull()), [*join_keys, "message_time"], "left"
    ).select(
        "message_id",
        "patient_id",
        "facility",
        "message_time",
        F.col("match.encounter_id").alias("encounter_id"),
        F.col("match.message_time").alias("encounter_time"),
    )


@pins_its_steps
def handoffs(
    encounters: DataFrame, providers: DataFrame, *, pin: Materializer
) -> DataFrame:
    """Count patient hand-offs between registered providers as (``source``, ``target``, ``weight``) edges."""
    provider_ids = providers.select("provider_id")
    visits = join_lookup(
        encounters.select("patient_id", "provider_id", *_VISIT_ORDER),
        provider_ids,
        ["provider_id"],
    )
    lag_columns = {"source": F.col("provider_id")}
    return (
        scan_in_order(
            pin(visits), ["patient_id"], _VISIT_ORDER, previous=lag_columns, pin=pin
        )
        .filter(F.col("source") != F.col("provider_id"))
        .groupBy("source", F.col("provider_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


@pins_its_steps
def provider_centrality(
    encounters: DataFrame,
    providers: DataFrame,
    damping: float = 0.85,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return each provider's inbound and outbound hand-off counts and PageRank ``score`` in the hand-off graph."""
    edges = pin(handoffs(encounters, providers, pin=pin))
    scores = pagerank(
        providers.select(F.col("provider_id").alias("node")), edges, damping, keep=pin
    )
    endpoints = {"handoffs_in": "target", "handoffs_out": "source"}
    for name, endpoint in endpoints.items():
        scores = scores.join(
            edges.groupBy(endpoint).sum("weight").toDF("node", name), "node", "left"
        )
    return scores.select(
        F.col("node").alias("provider_id"), *endpoints, "score"
    ).fillna(0, subset=list(endpoints))
