"""Nightly full refresh: rebuild every layer from the raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.layers import bronze, gold, silver
from wardlake.layers.lakehouse import Lakehouse
from wardlake.operators.relational import union_by_name
from wardlake.session import run_concurrently
from wardlake.sources.feeds import (
    CHANGE_FEED,
    CSV_FEEDS,
    get_raw_path,
    read_change_feed,
)

_VIEW_ROLES = ("clinician", "analyst")


def refresh_all(
    spark: SparkSession, raw_folder: str, root: str, multiline: bool = False
) -> DataFrame:
    """Rebuild the lakehouse at ``root`` and return one ``metric_value`` per ``metric`` of the run.

    ``raw_folder`` contains ``<feed>.csv`` for the six feeds and ``encounters_cdc.json``. The daily
    volume is built before the changes are merged and the profiles after; call
    ``gold.publish_daily_volume`` to bring it up to date. Every stage overwrites its table, so the job is
    safe to rerun after any interruption. Demographics are registered as the temporary views
    ``demographics_clinician`` and ``demographics_analyst``.
    """
    lake = Lakehouse(spark, root)
    bronze_feeds = bronze.ingest_feeds(lake, raw_folder, multiline)
    silver.publish(lake, bronze_feeds)
    gold.publish_daily_volume(lake)
    merge_counts = silver.merge_feed(
        lake, read_change_feed(spark, get_raw_path(raw_folder, CHANGE_FEED))
    )
    profiles, health = run_concurrently(
        spark,
        lambda job: job(lake).read(),
        [gold.publish_profiles, gold.publish_health],
    )
    for role in _VIEW_ROLES:
        lake.demographics_for(role).createOrReplaceTempView(f"demographics_{role}")

    row_count = F.count("*")
    profile_encounters = F.coalesce(F.sum("total_encounters"), F.lit(0))
    metrics = [
        *[
            df.agg(row_count.alias(f"bronze_{feed}"))
            for feed, df in bronze_feeds.items()
        ],
        merge_counts.toDF(
            "silver_before_merge", "silver_after_merge", "status_changed"
        ),
        lake.encounter_daily.read().agg(row_count.alias("gold_encounter_daily")),
        profiles.agg(
            row_count.alias("gold_patient_360"),
            profile_encounters.alias("profile_encounters"),
        ),
        health.agg(F.count_if(F.col("status") == "ALERT").alias("health_alerts")),
    ]
    return union_by_name(
        df.unpivot([], df.columns, "metric", "metric_value") for df in metrics
    )
