"""Maintain current lab results, vital signs and their alerts from a stream of HL7 and FHIR message bodies.

A result's timestamp is part of its key, so its date partition never changes. A micro-batch therefore reads
only the affected partitions, resolves only its own result keys, and rewrites only the files containing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.clinical.items import clinical_items
from wardlake.clinical.results import (
    RESULT_COLUMNS,
    RESULT_KEY,
    SERIES_KEY,
    abnormal_episodes,
    select_authoritative_reports,
    is_withdrawn,
    has_result_key,
)
from wardlake.functions.times import utc_date
from wardlake.layers.lakehouse import Lakehouse
from wardlake.layers.message_bodies import find_messages_without_items
from wardlake.operators.sizing import prevent_oversized_broadcast
from wardlake.operators.upsert import plan_key_replacement
from wardlake.sources.batch_log import Batch
from wardlake.sources.feeds import BODY_SCHEMA
from wardlake.sources.scratch import Materializer, temporary_pins
from wardlake.streaming.batches import Trigger, report_batch, for_each_batch
from wardlake.streaming.keyed import open_partition_index

_EPISODE_SCHEMA = (
    "encounter_id string, code string, started_at timestamp, alert_time timestamp, patient_id string, "
    "facility string, readings bigint, lowest double, highest double, recovered_at timestamp, event_date date"
)


def land_results(
    spark: SparkSession, inbox: str, root: str, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Run ``maintain_results`` on the Parquet files of message bodies that arrive in ``inbox``."""
    bodies = spark.readStream.schema(BODY_SCHEMA).parquet(
        inbox, recursiveFileLookup=True
    )
    return maintain_results(bodies, Lakehouse(spark, root), checkpoint, **trigger)


def maintain_results(
    bodies: DataFrame, lake: Lakehouse, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Append every message body to Bronze and upsert each result's authoritative report into Silver.

    Regardless of arrival order, corrections replace values, a preliminary value never overwrites a final
    one, and a withdrawn result is never restored. Bodies without items and observations without a result
    key go to quarantine tables.
    """
    _create_tables(lake)

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not lake.current_results.has_batch(batch):
            with temporary_pins(lake.spark) as pin:
                _load_results(lake, batch_df, batch, pin)

    return for_each_batch(bodies, load_batch, checkpoint, **trigger)


def current_results(lake: Lakehouse) -> DataFrame:
    """Return the current values of all results that have not been withdrawn."""
    return lake.current_results.read().select(*RESULT_COLUMNS)


def watch_observations(
    bodies: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    min_readings: int = 3,
    **trigger: Trigger,
) -> StreamingQuery:
    """Load results as ``maintain_results`` does, and store one alert per abnormal episode.

    An episode is a run of ``min_readings`` or more abnormal readings. Late readings, corrections and
    withdrawals can create, split, merge or end episodes, so each series affected by a micro-batch is
    re-evaluated. The stream indexes the date partitions in which each series has readings.
    """
    _create_tables(lake)
    results = lake.current_results
    alerts = lake.observation_alerts.create(StructType.fromDDL(_EPISODE_SCHEMA))
    partition_index = open_partition_index(results, SERIES_KEY, checkpoint)

    def update_results_and_alerts(batch_df: DataFrame, batch: Batch) -> None:
        if alerts.has_batch(batch):
            return
        with temporary_pins(lake.spark) as pin:
            affected_series = pin(
                _load_results(lake, batch_df, batch, pin)
                .select(*SERIES_KEY, "event_date")
                .distinct()
            )
            partition_index.add(affected_series, batch)
            partition_dates = results.partitions_of(
                affected_series.unionByName(
                    partition_index.earlier(affected_series, batch)
                )
            )
            series_keys = affected_series.select(*SERIES_KEY)
            readings = results.read(partition_dates).join(
                prevent_oversized_broadcast(series_keys), list(SERIES_KEY), "left_semi"
            )
            episodes = abnormal_episodes(readings, min_readings, pin=pin)
            episodes_with_date = episodes.withColumn(
                "event_date", utc_date("started_at")
            )
            plan_key_replacement(
                alerts, series_keys, episodes_with_date, partition_dates
            ).store(batch)

    return for_each_batch(bodies, update_results_and_alerts, checkpoint, **trigger)


def _create_tables(lake: Lakehouse) -> None:
    results_schema = StructType.fromDDL(
        f"{lake.unplaced_observations.schema}, event_date date"
    )
    lake.current_results.create(results_schema)
    lake.withdrawn_results.create(
        StructType([results_schema[name] for name in (*RESULT_KEY, "event_date")])
    )


def _select_observations(items: DataFrame) -> DataFrame:
    observations = items.filter(F.col("item_kind") == "observation")
    return observations.select(
        *RESULT_COLUMNS, "received_at", utc_date("event_time").alias("event_date")
    )


def _load_results(
    lake: Lakehouse, bodies: DataFrame, batch: Batch, pin: Materializer
) -> DataFrame:
    """Write a micro-batch idempotently and return its observations that have a result key."""
    results = lake.current_results
    withdrawn_results = lake.withdrawn_results
    key_columns = list(RESULT_KEY)
    lake.landed_bodies.append(
        bodies.withColumn("_ingested_at", F.current_timestamp()), batch
    )
    # Repartition before the costly parse: bodies compress well, so the few input partitions would leave most cores idle.
    items = pin(
        clinical_items(
            bodies.repartition(lake.spark.sparkContext.defaultParallelism, "receipt_no")
        )
    )
    new_observations = _select_observations(items).filter(has_result_key())
    if results.has_batch(batch):
        return new_observations

    lake.rejected_bodies.append(find_messages_without_items(bodies, items), batch)
    lake.unplaced_observations.append(
        _select_observations(items).filter(~has_result_key()), batch
    )
    if not withdrawn_results.has_batch(batch):
        withdrawn_results.append(
            new_observations.filter(is_withdrawn())
            .select(*key_columns, "event_date")
            .distinct(),
            batch,
        )
    partition_dates = results.partitions_of(new_observations)
    affected_keys = new_observations.select(*key_columns)
    reports = (
        results.read(partition_dates)
        .join(prevent_oversized_broadcast(affected_keys), key_columns, "left_semi")
        .unionByName(new_observations)
        .distinct()
    )
    current_reports = select_authoritative_reports(pin(reports)).join(
        prevent_oversized_broadcast(
            withdrawn_results.read(partition_dates).select(*key_columns)
        ),
        key_columns,
        "left_anti",
    )
    plan_key_replacement(
        results, affected_keys, current_reports, partition_dates
    ).store(batch)
    _report_kind_counts(items, batch)
    return new_observations


def _report_kind_counts(items: DataFrame, batch: Batch) -> None:
    is_first_in_body = F.coalesce("item_no", F.lit(1)) == 1
    counts_by_kind = items.groupBy(F.coalesce("item_kind", F.lit("rejected"))).agg(
        F.count("*"), F.count_if(is_first_in_body)
    )
    counts = sorted(counts_by_kind.collect())
    summary = ", ".join(f"{kind} {row_count}" for kind, row_count, _ in counts)
    report_batch(
        batch, f"{sum(body_count for _, _, body_count in counts)} bodies ({summary})"
    )
