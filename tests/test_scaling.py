"""Test the physical plan shapes and task sizes that jobs need to scale to very large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from wardlake.clinical.encounters import clean_encounters
from wardlake.clinical.identity import possible_duplicates
from wardlake.clinical.journeys import inpatient_returns
from wardlake.monitoring.health import check_table_health
from wardlake.monitoring.transport import latency_report, offset_gaps
from wardlake.operators.similar_text import similar_pairs
from wardlake.operators.skew import join_lookup
from wardlake.plans import activity, changes, ingestion, inputs, monitoring, patients
from wardlake.sources.feeds import ENCOUNTER_COLUMNS, read_archived_feed
from wardlake.sources.scratch import pin


def count_plan_nodes(df, node_pattern):
    return len(
        re.findall(rf"^\(\d+\) {node_pattern}", get_physical_plan(df), re.MULTILINE)
    )


def test_cleaning_partially_deduplicates_before_single_shuffle_at_any_size(
    spark, awkward_archive
):
    large_df = clean_encounters(
        spark.range(10**9).select(
            *[F.col("id").cast("string").alias(name) for name in ENCOUNTER_COLUMNS]
        )
    )
    for cleaned_df in (inputs.encounters(spark, awkward_archive), large_df):
        assert (
            count_plan_nodes(cleaned_df, "(Scan|Range)"),
            count_plan_nodes(cleaned_df, "Exchange"),
        ) == (1, 1)
        assert (
            "row_number(), 1, Partial"
            in get_physical_plan(cleaned_df).partition(") Exchange")[0]
        )


@pytest.mark.parametrize(
    "plan", [changes.cdc_ordered_replay, changes.encounter_lineage]
)
def test_merge_scans_and_shuffles_table_and_feed_once_each(
    wide_spark, awkward_archive, plan
):
    merged_df = plan(wide_spark, awkward_archive)
    assert (
        count_plan_nodes(merged_df, "Scan"),
        count_plan_nodes(merged_df, "Exchange"),
    ) == (2, 2)


def test_duplicate_key_check_scans_each_feed_once(wide_spark, awkward_archive):
    duplicates_df = monitoring.duplicate_keys(wide_spark, awkward_archive)
    assert (
        count_plan_nodes(duplicates_df, "Scan"),
        count_plan_nodes(duplicates_df, "Exchange"),
    ) == (4, 8)


def test_rollup_does_not_expand_patient_level_rows(wide_spark, awkward_archive):
    plan = get_physical_plan(
        activity.encounter_volume_rollup(wide_spark, awkward_archive)
    )
    (expand_input,) = re.findall(r"^\(\d+\) Expand.*\nInput (.*)", plan, re.MULTILINE)
    assert "patient_id" not in expand_input


def test_latency_report_parses_event_time_once(spark, awkward_archive):
    plans = []

    def record_plan_and_pin(df):
        plans.append(get_physical_plan(df))
        return pin(df)

    record_plan_and_pin(
        latency_report(
            read_archived_feed(spark, awkward_archive, "hl7_messages"),
            pin=record_plan_and_pin,
        )
    )
    assert sum("event_time" in plan for plan in plans) == 1


def test_all_health_checks_share_one_scan(spark, awkward_archive):
    assert (
        count_plan_nodes(
            check_table_health(
                read_archived_feed(spark, awkward_archive, "encounters")
            ),
            "Scan",
        )
        == 1
    )


def test_profiles_scan_each_feed_once_and_prune_unused_sensitive_columns(
    spark, awkward_archive
):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        get_physical_plan(inputs.load_scored_profiles(spark, awkward_archive)),
    )
    assert len(schemas) == 4
    assert not re.search("name|ssn|result_value|claim_status", "".join(schemas))


@pytest.mark.parametrize(
    "plan",
    [
        ingestion.decode_broker_records,
        changes.cdc_ordered_replay,
        changes.encounter_lineage,
        activity.facility_risk_summary,
        patients.patient_financials,
        lambda spark, archive: possible_duplicates(
            read_archived_feed(spark, archive, "demographics"), pin=pin
        ),
        monitoring.orphan_references,
        monitoring.daily_volume_anomalies,
    ],
)
def test_plans_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    wide_spark, awkward_archive, plan
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        get_physical_plan(plan(wide_spark, awkward_archive)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_join_distributes_hot_and_null_keys(wide_spark, how):
    df = wide_spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = df.where("id % 2 = 0").groupBy("key").count()
    joined_df = join_lookup(df, lookup_df, ["key"], how, hot_rows=50)
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    assert (
        max_partition_fraction(joined_df)
        < 0.15
        < max_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_lookup_join_distributes_exact_duplicates(wide_spark):
    duplicates_df = wide_spark.range(9000, numPartitions=30).selectExpr(
        "id DIV 9000 AS id"
    )
    joined_df = join_lookup(duplicates_df, wide_spark.range(5), ["id"], hot_rows=50)
    assert joined_df.count() == 9000 and max_partition_fraction(joined_df) < 0.25


def test_small_lookup_join_avoids_shuffle(spark):
    assert (
        count_plan_nodes(
            join_lookup(spark.range(10**9), spark.range(10), ["id"]), "Exchange"
        )
        == 0
    )


@pytest.mark.parametrize(
    ("registered", "is_broadcast"), [(5_000, True), (50_000, False)]
)
def test_lookup_broadcast_uses_in_memory_size_not_disk_size(
    wide_spark, registered, is_broadcast
):
    wide_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    patient_id = F.format_string("PT%09d", "id").alias("patient_id")
    lookup_df = pin(wide_spark.range(registered).select(patient_id))
    joined_df = join_lookup(
        wide_spark.range(200_000).select(patient_id), lookup_df, ["patient_id"]
    )
    assert len(joined_df.collect()) == registered
    assert ("BroadcastHashJoin Inner" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("seconds_apart", [10, 0])
def test_inpatient_returns_distributes_single_patient_across_tasks(
    wide_spark, seconds_apart
):
    stays_df = wide_spark.range(200_000).selectExpr(
        "lpad(string(id), 6, '0') AS encounter_id",
        "'shared' AS patient_id",
        f"timestamp_seconds(id * {seconds_apart}) AS event_time",
        "date(event_time) AS event_date",
        "'N' AS facility",
        "'Inpatient' AS encounter_type",
        "'FINAL' AS status",
    )
    returns_df = inpatient_returns(stays_df, pin=pin)
    assert max_partition_fraction(returns_df) < 0.3
    assert (
        returns_df.where("bigint(next_encounter_id) = bigint(encounter_id) + 1").count()
        == 199_999
    )


def test_offset_gaps_distributes_single_broker_partition_across_tasks(wide_spark):
    records_df = wide_spark.range(600_000).selectExpr(
        "'adt' AS topic",
        "0 AS partition_no",
        "id + id DIV 100 AS record_offset",
        "timestamp_seconds(id) AS broker_time",
    )
    gaps_df = offset_gaps(records_df, pin=pin)
    assert max_partition_fraction(gaps_df) < 0.3 and gaps_df.count() == 5_999


@pytest.mark.parametrize("length", [20, 200])
def test_placeholder_birth_date_with_shared_first_name_avoids_all_pairs_comparison(
    wide_spark, length
):
    """Comparing every pair in this block would take 200 million comparisons."""
    names_df = wide_spark.range(20_000).selectExpr(
        "id",
        "'filler' AS block",
        f"rpad('', {length - 12}, 'unknown ') || left(md5(string(id)), 12) AS text",
    )
    misspelled_df = names_df.where("id < 50").selectExpr(
        "-id - 1 AS id", "block", "text || 'x' AS text"
    )
    assert similar_pairs(names_df.union(misspelled_df), 2).count() == 50


def test_oversized_date_partition_is_written_by_multiple_tasks(wide_spark, lake):
    wide_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = wide_spark.range(200_000, numPartitions=8).withColumn(
        "event_date", F.current_date()
    )
    assert len(lake.encounters.replace(df).read().inputFiles()) > 1
