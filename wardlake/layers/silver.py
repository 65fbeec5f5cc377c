"""Silver layer: trusted tables and incremental update jobs for encounters."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.encounters import (
    CLUSTER_ORDER,
    ENCOUNTER_CHANGE_LAYOUT,
    clean_encounters,
    count_changed,
    deduplication_sort_key,
    parse_changes,
)
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.changes import (
    get_changed_keys,
    merge_in_phases,
    replay_in_order,
)
from wardlake.operators.compaction import compact
from wardlake.operators.relational import union_by_name
from wardlake.operators.upsert import (
    ApplyChangesFn,
    RewritePlan,
    plan_upsert,
    plan_changes,
)
from wardlake.session import run_concurrently
from wardlake.sources.batch_log import Batch
from wardlake.sources.deliveries import (
    parse_delivery_rows,
    has_columns,
    detect_header_drift,
)
from wardlake.sources.feeds import ENCOUNTER_COLUMNS
from wardlake.sources.scratch import pin, temporary_pins
from wardlake.sources.tables import Partition

# Refreshes a table derived from encounters to reflect a rewrite plan; see ``gold.DOWNSTREAM_REFRESHERS``.
DownstreamRefresher = Callable[[Lakehouse, RewritePlan], None]


def publish(lake: Lakehouse, bronze_dfs: Mapping[str, DataFrame]) -> None:
    """Overwrite each feed's Silver table. Encounters are cleaned and partitioned by date; other feeds are copied."""

    def publish_feed(feed: str) -> None:
        lake.silver(feed).replace(
            clean_encounters(bronze_dfs[feed])
            if feed == "encounters"
            else bronze_dfs[feed]
        )

    run_concurrently(lake.spark, publish_feed, bronze_dfs)


def read_encounters_between(
    lake: Lakehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read encounters in an inclusive date range. Other partitions are pruned before their files are listed."""
    partitions = [
        name
        for name in lake.encounters.partitions()
        if name and start_date.isoformat() <= name <= end_date.isoformat()
    ]
    return lake.encounters.read(partitions).filter(
        F.col("event_date").between(start_date, end_date)
    )


def store(
    lake: Lakehouse,
    plan: RewritePlan,
    refreshers: Sequence[DownstreamRefresher] = (),
    batch: Batch | None = None,
) -> None:
    """Refresh downstream tables, then commit the rewrite plan to the encounters table.

    Committing last means a failed job computes the same plan on retry, so no downstream table misses the update.
    """
    with temporary_pins(lake.spark) as temp_pin:
        if refreshers:
            plan = replace(plan, rows=temp_pin(plan.rows))
        for refresh in refreshers:
            refresh(lake, plan)
        plan.store(batch)


def merge_feed(
    lake: Lakehouse,
    changes_df: DataFrame,
    refreshers: Sequence[DownstreamRefresher] = (),
) -> DataFrame:
    """Merge a change feed into the encounters table in phases and return a single row of counts.

    Files with no changed encounters are not rewritten.
    """
    rows_before = (
        F.lit(lake.encounters.resume().read().count())
        .cast("bigint")
        .alias("rows_before")
    )
    _apply_feed(lake, changes_df, merge_in_phases, refreshers)
    metrics = (
        rows_before,
        F.count("*").alias("rows_after"),
        count_changed().alias("status_changed"),
    )
    return lake.encounters.read().agg(*metrics)


def replay_feed(
    lake: Lakehouse,
    changes_df: DataFrame,
    refreshers: Sequence[DownstreamRefresher] = (),
) -> None:
    """Replay a change feed in order onto the encounters table, rewriting only the affected files."""
    _apply_feed(lake, changes_df, replay_in_order, refreshers)


def replay_and_count(lake: Lakehouse, changes_df: DataFrame) -> DataFrame:
    """Run ``replay_feed`` and return counts per date, flagging dates with a changed encounter before or after."""
    changed_keys_df = get_changed_keys(changes_df, ENCOUNTER_CHANGE_LAYOUT).withColumn(
        "named", F.lit(True)
    )
    after_metrics = {"rows_after": F.count("*"), "status_changed": count_changed()}

    def aggregate_by_date(**metrics: Column) -> DataFrame:
        grouped = (
            lake.encounters.resume()
            .read()
            .join(changed_keys_df, "encounter_id", "left")
            .groupBy("event_date")
        )
        return grouped.agg(
            F.count("named").alias("named"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )

    with temporary_pins(lake.spark) as temp_pin:
        before_df = temp_pin(aggregate_by_date(rows_before=F.count("*")))
        replay_feed(lake, changes_df)
        totals = [F.sum(name).alias(name) for name in ("rows_before", *after_metrics)]
        counts_by_date = (
            union_by_name([before_df, aggregate_by_date(**after_metrics)])
            .fillna(0)
            .groupBy("event_date")
        )
        return pin(counts_by_date.agg((F.sum("named") > 0).alias("touched"), *totals))


def upsert_encounters(
    lake: Lakehouse, raw_df: DataFrame, refreshers: Sequence[DownstreamRefresher] = ()
) -> None:
    """Clean and upsert raw encounters. The result matches cleaning the new and existing rows together."""
    incoming_df = clean_encounters(raw_df)
    target_table = lake.encounters.create(incoming_df.schema)
    with temporary_pins(lake.spark) as temp_pin:
        store(
            lake,
            plan_upsert(
                target_table,
                incoming_df,
                "encounter_id",
                deduplication_sort_key(),
                temp_pin,
            ),
            refreshers,
        )


def load_deliveries(
    lake: Lakehouse, files_df: DataFrame, refreshers: Sequence[DownstreamRefresher] = ()
) -> None:
    """Upsert delivered encounter files. Files missing a required column are recorded in ``refused_files`` instead."""
    has_required_columns = has_columns(ENCOUNTER_COLUMNS)
    rejected_df = detect_header_drift(
        files_df.filter(~has_required_columns), ENCOUNTER_COLUMNS
    ).drop("status")
    lake.refused_files.replace(
        lake.refused_files.create(rejected_df.schema)
        .read()
        .unionByName(rejected_df)
        .distinct()
    )
    parsed_df = parse_delivery_rows(
        files_df.filter(has_required_columns), ENCOUNTER_COLUMNS
    )
    upsert_encounters(lake, parsed_df.dropna(subset=["encounter_id"]), refreshers)


def compact_encounters(
    lake: Lakehouse,
    rows_per_file: int = 100_000,
    partitions: Collection[Partition] | None = None,
) -> None:
    """Compact date ``partitions`` (all by default) into files sorted by patient, so lookups scan less data."""
    compact(lake.encounters, CLUSTER_ORDER, rows_per_file, partitions)


def _apply_feed(
    lake: Lakehouse,
    changes_df: DataFrame,
    apply_changes: ApplyChangesFn,
    refreshers: Sequence[DownstreamRefresher],
) -> None:
    with temporary_pins(lake.spark) as temp_pin:
        store(
            lake,
            plan_changes(
                lake.encounters,
                temp_pin(parse_changes(changes_df)),
                ENCOUNTER_CHANGE_LAYOUT,
                apply_changes,
            ),
            refreshers,
        )
