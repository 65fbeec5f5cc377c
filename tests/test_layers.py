"""Tests for the jobs that maintain lakehouse tables: idempotency, failure recovery and preserving unaffected files."""

import math
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal, create_df, collect_rows
from wardlake.clinical.encounters import get_rejection_conditions
from wardlake.layers import gates, gold, maintenance, semantic, silver
from wardlake.layers.refresh import refresh_all
from wardlake.plans import changes_sql, ingestion_sql, inputs
from wardlake.sources.feeds import (
    CHANGE_FEED,
    CHANGE_SCHEMA,
    CSV_FEEDS,
    get_raw_path,
    read_archived_feeds,
    read_archived_feed,
)


@pytest.fixture
def stocked(spark, lake, awkward_archive):
    silver.publish(lake, read_archived_feeds(spark, awkward_archive, CSV_FEEDS))
    return lake


def test_interrupted_refresh_can_be_rerun(
    spark, lake, awkward_archive, stop_before_publishing
):
    with inputs.raw_files(spark, awkward_archive, [*CSV_FEEDS, CHANGE_FEED]) as raw_dir:
        with stop_before_publishing("gold/patient_360"), pytest.raises(
            InterruptedError
        ):
            refresh_all(spark, raw_dir, lake.root)
        assert_matches_sql(
            refresh_all(spark, raw_dir, lake.root),
            ingestion_sql.REFRESH_METRICS_SQL,
            awkward_archive,
        )
    assert_rows_equal(
        spark.sql("SELECT DISTINCT name FROM demographics_analyst"),
        [("*** MASKED ***",)],
    )
    assert spark.sql("SELECT DISTINCT name FROM demographics_clinician").count() > 1


def get_rewritten_dates(table, files_before):
    return {
        file.split("/")[0].removeprefix("event_date=")
        for file in table.files() ^ files_before
    }


@pytest.mark.parametrize("stops_at", ["gold/patient_360", "silver/encounters"])
def test_gold_is_consistent_after_retrying_interrupted_replay(
    spark, stocked, awkward_archive, stop_after_publishing, stops_at
):
    gold.publish_profiles(stocked)
    changes_df = inputs.changes(spark, awkward_archive)
    with stop_after_publishing(stops_at), pytest.raises(InterruptedError):
        silver.replay_feed(stocked, changes_df, gold.DOWNSTREAM_REFRESHERS)
    silver.replay_feed(stocked, changes_df, gold.DOWNSTREAM_REFRESHERS)
    assert_matches_sql(
        stocked.encounter_daily.read(),
        changes_sql.REFRESHED_DAILY_VOLUME_SQL,
        awkward_archive,
    )
    assert_matches_sql(
        stocked.patient_360.read(), changes_sql.REFRESHED_PROFILES_SQL, awkward_archive
    )
    assert_matches_sql(
        spark.read.parquet(stocked.encounters.path),
        changes_sql.REPLAYED_ENCOUNTERS_SQL,
        awkward_archive,
    )


def test_changes_rewrite_only_affected_partitions_and_drop_empty_ones(spark, stocked):
    files_by_table = {
        table: table.files()
        for table in (stocked.encounters, gold.publish_daily_volume(stocked))
    }
    moved_id, *deleted_ids = [
        row[0] for row in collect_rows(stocked.encounters.read(["1970-01-02"]))
    ]
    changes = [
        (change_seq, "D", key, *[None] * 6)
        for change_seq, key in enumerate(deleted_ids, start=1)
    ]
    changes.append((0, "I", moved_id, "P1", "2025-06-01", *[None] * 4))
    silver.replay_feed(
        stocked, create_df(spark, CHANGE_SCHEMA, changes), gold.DOWNSTREAM_REFRESHERS
    )
    for table, files_before in files_by_table.items():
        assert get_rewritten_dates(table, files_before) == {"1970-01-02", "2025-06-01"}
        assert "1970-01-02" not in table.partitions()


def test_single_patient_change_rewrites_one_profile_file(spark, stocked):
    profiles_table = stocked.patient_360.replace(
        gold.publish_profiles(stocked).read().repartitionByRange(5, "patient_id")
    )
    files_before = profiles_table.files()
    change_df = create_df(
        spark, CHANGE_SCHEMA, [(1, "I", "new", "P29", "2025-03-02", *[None] * 4)]
    )
    silver.replay_feed(stocked, change_df, [gold.follow_with_profiles])
    assert (len(files_before), len(files_before - profiles_table.files())) == (5, 1)
    assert_rows_equal(
        profiles_table.read().filter("patient_id = 'P29'").select("total_encounters"),
        [(1,)],
    )


def test_external_table_is_maintained_in_place(
    spark, tmp_path, awkward_archive, stop_after_publishing
):
    table_path = f"{tmp_path}/theirs"
    inputs.encounters(spark, awkward_archive).repartition(3).write.parquet(
        table_path, partitionBy="event_date"
    )
    with inputs.raw_files(spark, awkward_archive, [CHANGE_FEED]) as raw_dir:
        with stop_after_publishing("theirs"), pytest.raises(InterruptedError):
            maintenance.maintain(spark, table_path, get_raw_path(raw_dir, CHANGE_FEED))
        report_df = maintenance.maintain(
            spark, table_path, get_raw_path(raw_dir, CHANGE_FEED)
        )
    assert_matches_sql(
        spark.read.parquet(table_path),
        changes_sql.MERGED_ENCOUNTERS_SQL,
        awkward_archive,
    )
    files = list(Path(table_path).rglob("*.parquet"))
    assert (
        len(files)
        == len({file.parent for file in files})
        == len(list(Path(table_path).glob("event_date=*")))
    )
    row_count = sum(pq.read_metadata(file).num_rows for file in files)
    assert report_df.count() == 14
    assert_rows_equal(
        report_df.filter("stage = 'after' AND check_name = 'row_count'").select(
            "measure"
        ),
        [(row_count,)],
    )


def test_date_range_read_prunes_partitions(stocked):
    files = silver.read_encounters_between(
        stocked, date(2025, 3, 3), date(2025, 3, 9)
    ).inputFiles()
    assert {Path(file).parent.name for file in files} == {
        "event_date=2025-03-03",
        "event_date=2025-03-09",
    }
    empty_df = silver.read_encounters_between(
        stocked, date(2030, 1, 1), date(2030, 1, 2)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == stocked.encounters.read().dtypes


def test_load_deliveries_is_idempotent_and_independent_of_batching(
    spark, stocked, awkward_archive
):
    deliveries_df = read_archived_feed(spark, awkward_archive, "encounter_files")
    for batch_df in (
        deliveries_df.filter("file_name >= 'f2'"),
        deliveries_df.filter("file_name < 'f2'"),
    ):
        silver.load_deliveries(stocked, batch_df)
    assert_matches_sql(
        stocked.encounters.read(),
        ingestion_sql.ENCOUNTERS_WITH_DELIVERIES_SQL,
        awkward_archive,
    )

    files_before = stocked.encounters.files()
    rejected_files = collect_rows(stocked.refused_files.read())
    silver.load_deliveries(stocked, deliveries_df)
    assert rejected_files and stocked.encounters.files() == files_before
    assert_rows_equal(stocked.refused_files.read(), rejected_files)


@pytest.mark.parametrize("rows_per_file", [4, 30, 1000])
def test_compaction_limits_file_count_and_clusters_by_patient(stocked, rows_per_file):
    rows_before = collect_rows(stocked.encounters.read())
    stocked.encounters.replace(stocked.encounters.read().repartition(3), arranged=True)
    silver.compact_encounters(stocked, rows_per_file)
    assert_rows_equal(stocked.encounters.read(), rows_before)
    partition_dirs = list(Path(stocked.encounters.path).glob("event_date=*"))
    assert len(partition_dirs) == len({row[-1] for row in rows_before})
    for partition_dir in partition_dirs:
        ids_per_file = [
            pq.read_table(file)["patient_id"].to_pylist()
            for file in partition_dir.glob("*.parquet")
        ]
        assert len(ids_per_file) < 2 * math.ceil(
            sum(map(len, ids_per_file)) / rows_per_file
        )
        assert all(
            len(ids) <= rows_per_file and ids == sorted(ids) for ids in ids_per_file
        )
        assert all(
            prev_range[1] <= next_range[0]
            for prev_range, next_range in pairwise(
                sorted((ids[0], ids[-1]) for ids in ids_per_file)
            )
        )


def test_union_of_accepted_and_rejected_rows_equals_input(spark, lake, awkward_archive):
    raw_df = read_archived_feed(spark, awkward_archive, "encounters")
    gates.quarantine(
        raw_df,
        get_rejection_conditions(raw_df),
        lake.accepted_encounters,
        lake.rejected_encounters,
    )
    assert_rows_equal(
        lake.accepted_encounters.read().union(
            lake.rejected_encounters.read().drop("reasons")
        ),
        collect_rows(raw_df),
    )


def test_entire_partition_is_published_or_quarantined_and_schema_drift_blocks_publishing(
    stocked,
):
    published_table = stocked.published_encounters
    quarantine_table = stocked.held_encounters
    in_invalid_partition = F.col("event_date") == "2025-03-02"
    encounters_df = stocked.encounters.read().withColumn(
        "provider_id",
        F.when(in_invalid_partition, F.col("provider_id")).otherwise("D1"),
    )
    with pytest.raises(gates.SchemaDriftError, match="ward"):
        gates.publish_valid_partitions(
            encounters_df.withColumnRenamed("facility", "ward"),
            published_table,
            quarantine_table,
        )
    assert not published_table.exists()

    gates.publish_valid_partitions(encounters_df, published_table, quarantine_table)
    assert_rows_equal(
        published_table.read(),
        collect_rows(encounters_df.filter(~in_invalid_partition)),
    )
    assert_rows_equal(
        quarantine_table.read(),
        collect_rows(encounters_df.filter(in_invalid_partition)),
    )


def test_daily_loads_accumulate_and_corrected_partition_is_removed_from_quarantine(
    stocked,
):
    tables = published_table, quarantine_table = (
        stocked.published_encounters,
        stocked.held_encounters,
    )
    for day, provider_id in (
        ("2025-03-02", "D1"),
        ("2025-03-09", None),
        ("2025-03-09", "D1"),
    ):
        batch_df = stocked.encounters.read([day]).withColumn(
            "provider_id", F.lit(provider_id).cast("string")
        )
        gates.publish_valid_partitions(batch_df, *tables)
    assert (published_table.partitions(), quarantine_table.partitions()) == (
        {"2025-03-02", "2025-03-09"},
        set(),
    )


def test_export_prefers_version_with_patient_id_and_preserves_unparseable_value_text(
    spark, empty_archive
):
    feeds = read_archived_feeds(spark, empty_archive, CSV_FEEDS)
    lab_versions = [
        ("L1", "", "K", "4.1"),
        ("L1", "PT1", "K", "<0.10"),
        ("L2", "PT1", "A", "?"),
        ("L2", "PT1", "K", "5"),
    ]
    feeds["labs"] = create_df(spark, feeds["labs"].schema.toDDL(), lab_versions)
    exported_df = semantic.build_objects(feeds, "analyst")["lab_result"]
    assert_rows_equal(
        exported_df.select("lab_id", "patient_id", "result_value", "result_value_text"),
        [("L1", "PT1", None, "<0.10"), ("L2", "PT1", 5.0, "5")],
    )


def test_birth_dates_are_masked_in_all_analyst_files(spark, lake, awkward_archive):
    gold.publish_for_analysts(lake, inputs.load_scored_profiles(spark, awkward_archive))
    analyst_df = spark.read.parquet(f"{lake.root}/analyst", recursiveFileLookup=True)
    assert_rows_equal(
        analyst_df.select(F.right("date_of_birth", F.lit(6))).distinct(),
        [("-**-**",), (None,)],
    )


def test_semantic_export_has_unique_keys_masking_and_referential_integrity(
    spark, lake, awkward_archive
):
    semantic.export(lake, read_archived_feeds(spark, awkward_archive, CSV_FEEDS))

    def collect_column(table, column):
        return (
            lake.table(f"semantic/analyst/{table}").read().toArrow()[column].to_pylist()
        )

    keys_by_type = {
        object_type: collect_column(
            f"objects/{object_type}", semantic.get_primary_key(object_type)
        )
        for object_type in semantic.OBJECT_FEEDS
    }
    assert all(len(ids) == len(set(ids)) for ids in keys_by_type.values())
    for link in semantic.LINKS:
        for object_type in link:
            assert (
                set()
                < set(
                    collect_column(
                        f"links/{'_'.join(link)}", semantic.get_primary_key(object_type)
                    )
                )
                <= set(keys_by_type[object_type])
            )
    assert set(collect_column("objects/patient", "name")) == {"*** MASKED ***"}
    assert any(
        status.startswith("SEE ***-**-3456")
        for status in collect_column("objects/encounter", "status")
        if status
    )
