"""Streaming alternatives to the nightly jobs that update Silver encounters and the daily volume table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.clinical.encounters import (
    ENCOUNTER_CHANGE_LAYOUT,
    clean_encounters,
    deduplication_sort_key,
    parse_changes,
    normalise_valid_rows,
)
from wardlake.layers import gold, silver
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.changes import INSERT, align_changes_to_schema, replay_in_order
from wardlake.operators.upsert import plan_changes
from wardlake.sources.batch_log import Batch
from wardlake.sources.files import FileSystem
from wardlake.sources.scratch import temporary_pins
from wardlake.streaming.batches import Trigger, for_each_batch
from wardlake.streaming.keyed import (
    KeyLog,
    deciding_changes,
    build_upsert_revision,
    open_partition_index,
)


def replicate_changes(
    changes: DataFrame, lake: Lakehouse, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Merge a CDC stream into the encounters table, tolerating duplicate and out-of-order changes.

    Each record in a micro-batch is rebuilt from the changes that can still affect its state, ordered by
    ``change_seq`` rather than arrival: a late insert never restores a deleted record, and an early update
    is deferred until its insert arrives. Existing keys are indexed once, on the first start. After that,
    the stream must be the only job that inserts encounters or moves them between date partitions.
    """
    encounters = lake.encounters.resume()
    parsed_changes = parse_changes(changes)
    layout = ENCOUNTER_CHANGE_LAYOUT
    partition_index = open_partition_index(encounters, [layout.key], checkpoint)
    compact_changes = partial(deciding_changes, layout=layout)
    change_log = KeyLog(
        lake.spark,
        f"{checkpoint}/changes",
        [layout.key],
        parsed_changes.schema,
        compact_changes,
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        if encounters.has_batch(batch):
            return
        with temporary_pins(lake.spark) as pin:
            new_changes = pin(compact_changes(batch_df))
            change_log.add(new_changes, batch)
            partition_index.add(
                align_changes_to_schema(
                    encounters.read(()), new_changes.filter(layout.is_a(INSERT)), layout
                ),
                batch,
            )
            effective_changes = pin(
                compact_changes(
                    new_changes.unionByName(change_log.earlier(new_changes, batch))
                )
            )
            partition_dates = encounters.partitions_of(
                partition_index.earlier(new_changes, batch)
            )
            plan_changes(
                encounters, effective_changes, layout, replay_in_order, partition_dates
            ).store(batch)

    return for_each_batch(parsed_changes, merge_batch, checkpoint, **trigger)


def maintain_daily_volume(
    raw: DataFrame, lake: Lakehouse, checkpoint: str, **trigger: Trigger
) -> StreamingQuery:
    """Clean and upsert streaming encounters into Silver, and recompute the daily volume for affected dates.

    Existing Silver keys are indexed once, on the first start, so the stream can take over from
    nightly runs. After that, it must be the only job that inserts or updates encounters.
    """
    encounters = lake.encounters.create(normalise_valid_rows(raw).schema)
    is_first_start = not FileSystem(lake.spark, checkpoint).holds_data(checkpoint)
    if is_first_start or not lake.encounter_daily.resume().exists():
        gold.publish_daily_volume(lake)
    partition_index = open_partition_index(encounters, ["encounter_id"], checkpoint)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if encounters.has_batch(batch):
            return
        with temporary_pins(lake.spark) as pin:
            revision = build_upsert_revision(
                encounters,
                clean_encounters(batch_df),
                partition_index,
                deduplication_sort_key(),
                batch,
                pin,
            )
            silver.store(lake, revision, [gold.follow_with_daily_volume], batch)

    return for_each_batch(raw, upsert_batch, checkpoint, **trigger)
