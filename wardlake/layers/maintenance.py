"""Maintenance jobs for an encounters table in any Parquet folder, regardless of which tool wrote it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.clinical.encounters import (
    CLUSTER_ORDER,
    ENCOUNTER_CHANGE_LAYOUT,
    SILVER_SCHEMA,
    parse_changes,
)
from wardlake.monitoring.health import check_table_health
from wardlake.operators.changes import merge_in_phases
from wardlake.operators.compaction import compact
from wardlake.operators.relational import union_with_labels
from wardlake.operators.upsert import plan_changes
from wardlake.sources.feeds import read_change_feed
from wardlake.sources.scratch import pin, temporary_pins
from wardlake.sources.tables import Table


def check_folder(
    spark: SparkSession, folder: str, not_before: date | None = None
) -> DataFrame:
    """Return a health report covering all Parquet files in the folder."""
    return check_table_health(Table.open(spark, folder).read(), not_before=not_before)


def merge_into_folder(spark: SparkSession, folder: str, change_feed_path: str) -> None:
    """Merge JSON-lines changes in phases. Only the files that contain a changed encounter are rewritten."""
    with temporary_pins(spark) as temp_pin:
        changes = temp_pin(parse_changes(read_change_feed(spark, change_feed_path)))
        plan_changes(
            _convert_folder_to_table(spark, folder),
            changes,
            ENCOUNTER_CHANGE_LAYOUT,
            merge_in_phases,
        ).store()


def compact_folder(
    spark: SparkSession, folder: str, rows_per_file: int = 100_000
) -> None:
    """Compact each date partition into a small number of files sorted by patient."""
    compact(_convert_folder_to_table(spark, folder), CLUSTER_ORDER, rows_per_file)


def maintain(
    spark: SparkSession,
    folder: str,
    change_feed_path: str,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Merge changes and compact the table, returning before and after health reports labelled by ``stage``.

    Failed health checks do not abort the job. It is idempotent and safe to rerun after any interruption.
    """
    with temporary_pins(spark) as temp_pin:
        initial_report = temp_pin(
            check_table_health(_convert_folder_to_table(spark, folder).read())
        )
        merge_into_folder(spark, folder, change_feed_path)
        compact_folder(spark, folder, rows_per_file)
        reports = union_with_labels(
            "stage", {"before": initial_report, "after": check_folder(spark, folder)}
        )
        return pin(reports.drop("checked_at"))


def _convert_folder_to_table(spark: SparkSession, folder: str) -> Table:
    table = Table(spark, folder, "event_date").create(StructType.fromDDL(SILVER_SCHEMA))
    if not table.partitions() and not table.read().isEmpty():
        raise ValueError(f"the table at {folder} is not stored by event_date")
    return table
