"""Test that streaming jobs neither lose nor duplicate data across restarts and out-of-order input."""

import json
import os
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain_decoding
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    collect_rows,
)
from wardlake.clinical.encounters import clean_encounters
from wardlake.plans import activity_sql, inputs, inputs_sql, streams_sql
from wardlake.sources.batch_log import BATCH_COLUMNS, Batch
from wardlake.sources.feeds import ARCHIVE_SCHEMAS, CHANGE_SCHEMA, read_archived_feed
from wardlake.sources.scratch import pin
from wardlake.sources.tables import Table
from wardlake.streaming import (
    activity,
    landing,
    monitors,
    patients,
    replication,
    results,
    scoring,
)
from wardlake.streaming.keyed import KeyLog


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Append rows to the source directory and run a streaming job, resuming from its checkpoint."""

    def run(df, job, *lookups):
        df.write.parquet(f"{tmp_path}/inbox", mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
        query = job(
            stream_df, *lookups, lake, f"{tmp_path}/progress", availableNow=True
        )
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def deliver_with_stops(deliver, stop_before_publishing, stop_after_publishing):
    """Run one micro-batch three times: fail before publishing to ``table``, fail midway through, then succeed."""

    def run(df, table, job, *lookups):
        for interrupt, new_df in (
            (stop_before_publishing, df),
            (stop_after_publishing, df.limit(0)),
        ):
            with interrupt(table), pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                deliver(new_df, job, *lookups)
        deliver(df.limit(0), job, *lookups)

    return run


def split_into_overlapping_batches(df):
    """Split rows into two batches that overlap in time, with duplicate rows spread across both."""
    tagged_df = pin(df.withColumn("half", F.monotonically_increasing_id() % 2))
    return [
        tagged_df.filter(F.col("half") == batch_index).drop("half")
        for batch_index in (0, 1)
    ]


ORDER_INDEPENDENT_JOBS = {
    "silver/messages": (
        "hl7_messages",
        landing.deduplicate_messages,
        lambda lake: lake.messages.read().drop("received_date"),
        inputs_sql.FIRST_DELIVERIES_SQL,
    ),
    "live/message_volume": (
        "hl7_messages",
        monitors.count_messages,
        lambda lake: lake.message_volume.read().drop("period_date"),
        streams_sql.MESSAGE_VOLUME,
    ),
    "live/message_latency": (
        "hl7_messages",
        monitors.track_latency,
        lambda lake: lake.message_latency.read().select(
            "facility", "hour_start", "measured"
        ),
        f"SELECT facility, hour_start, len(ascending) AS measured FROM ({streams_sql.LATENCIES_BY_HOUR})",
    ),
    "live/patient_status": (
        "hl7_messages",
        patients.track_status,
        patients.current_status,
        streams_sql.PATIENT_STATUS,
    ),
    "live/patient_sessions": (
        "hl7_messages",
        activity.track_sessions,
        activity.sessions,
        streams_sql.PATIENT_SESSIONS,
    ),
    "live/link_activity": (
        "hl7_messages",
        activity.track_links,
        activity.silences,
        streams_sql.LINK_GAPS,
    ),
    "live/order_results": (
        "hl7_messages",
        patients.match_orders,
        patients.order_turnaround,
        streams_sql.ORDER_TURNAROUND,
    ),
    "dead_letters": (
        "broker_records",
        landing.land_broker_records,
        landing.broker_totals,
        streams_sql.BROKER_TOTALS,
    ),
    "gold/encounter_daily": (
        "encounters",
        replication.maintain_daily_volume,
        lambda lake: lake.encounter_daily.read(),
        activity_sql.DAILY_VOLUME_SQL,
    ),
}


@pytest.mark.parametrize("table", ORDER_INDEPENDENT_JOBS)
def test_output_is_independent_of_arrival_order_and_restarts(
    spark, lake, awkward_archive, deliver, deliver_with_stops, table
):
    feed, job, read_result, expected_sql = ORDER_INDEPENDENT_JOBS[table]
    first_df, second_df = split_into_overlapping_batches(
        read_archived_feed(spark, awkward_archive, feed)
    )
    deliver(first_df, job)
    deliver_with_stops(second_df, table, job)
    assert_matches_sql(read_result(lake), expected_sql, awkward_archive)


def test_results_and_alerts_recover_after_restarts(
    spark, lake, awkward_archive, deliver, stop_after_publishing
):
    batches = split_into_overlapping_batches(
        read_archived_feed(spark, awkward_archive, "message_bodies")
    )
    for batch_df, table in zip(batches, ("current_results", "observation_alerts")):
        with stop_after_publishing(table), pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            deliver(batch_df, results.watch_observations)
    deliver(batches[0].limit(0), results.watch_observations)
    expected = list(plain_decoding.reference_episodes(awkward_archive))
    assert expected
    assert_rows_equal(lake.observation_alerts.read().drop("event_date"), expected)
    assert lake.landed_bodies.read().count() == 400
    assert (
        not lake.rejected_bodies.read().isEmpty()
        and not lake.unplaced_observations.read().isEmpty()
    )


def received(spark, patient_id, *hours, kind="ADT"):
    """Create a DataFrame with one message for the patient at each hour offset from 2025-03-01."""
    times = [at("2025-03-01") + timedelta(hours=hour) for hour in hours]
    rows = [
        (f"{patient_id} {time}", time.isoformat(), patient_id, kind, "N", time, 1)
        for time in times
    ]
    return create_df(spark, ARCHIVE_SCHEMAS["hl7_messages"], rows)


def test_latency_includes_messages_processed_weeks_late(spark, lake, deliver):
    for hour in (1000, 1001, 0):
        deliver(received(spark, "P1", hour), monitors.track_latency)
    assert_rows_equal(lake.message_latency.read().select("measured"), [(1,)] * 3)


def test_late_message_rewrites_only_affected_date_partitions(spark, lake, deliver):
    messages_df = received(spark, "long stay", *range(0, 85, 2)).union(
        received(spark, "short stay", 156)
    )
    deliver(messages_df, activity.track_sessions)
    files_before = lake.patient_sessions.files()
    deliver(received(spark, "long stay", 11, -996), activity.track_sessions)
    rewritten_partitions = {
        Path(file).parent.name for file in lake.patient_sessions.files() ^ files_before
    }
    assert rewritten_partitions == {"last_date=2025-01-18", "last_date=2025-03-04"}
    session_sizes_df = activity.sessions(lake).select("patient_id", "messages")
    assert_rows_equal(
        session_sizes_df, [("long stay", 1), ("long stay", 44), ("short stay", 1)]
    )


@pytest.mark.parametrize(
    "table", ["patient_sessions", "order_results", "message_alerts"]
)
def test_message_does_not_rewrite_other_patients_in_same_partition(
    spark, lake, deliver, table
):
    scored_df = create_df(
        spark,
        "patient_id string, risk_score int, risk_tier string",
        [(id_, 70, "HIGH") for id_ in "AB"],
    )
    job_and_lookups = {
        "patient_sessions": [activity.track_sessions],
        "order_results": [patients.match_orders],
        "message_alerts": [scoring.raise_alerts, scored_df],
    }[table]
    target_table = getattr(lake, table)
    deliver(received(spark, "A", 1, 12, kind="ORM"), *job_and_lookups)
    files_before = target_table.files()
    deliver(received(spark, "B", 13, kind="ORM"), *job_and_lookups)
    assert files_before < target_table.files()
    assert_rows_equal(
        target_table.read_files(target_table.files() - files_before).select(
            "patient_id"
        ),
        [("B",)],
    )


@pytest.mark.parametrize(
    "job",
    [
        patients.track_status,
        landing.deduplicate_messages,
        replication.replicate_changes,
        replication.maintain_daily_volume,
    ],
)
def test_micro_batch_does_not_scan_or_rewrite_full_history(spark, lake, deliver, job):
    """Load 40 days of 50 keys each, then ten rows: five new keys and five that supersede existing records."""

    def build_records(ids_df, version):
        return ids_df.selectExpr(
            *[
                f"string(id) AS {name}"
                for name in ("message_id", "encounter_id", "patient_id")
            ],
            "string(date_add('2025-01-01', int(id DIV 50))) AS event_time",
            "timestamp_seconds(id DIV 50 * 86400) AS received_at",
            *[
                f"'{9 - version}' AS {name}"
                for name in ("facility", "encounter_type", "provider_id", "status")
            ],
            "'ADT' AS message_type",
            "'I' AS op",
            f"{version}0000 + id AS change_seq",
        )

    lake.encounters.replace(clean_encounters(build_records(spark.range(1000), 0)))
    deliver(build_records(spark.range(2000), 1), job)
    row_counts = []
    original_read_files = Table.read_files
    original_load = Table._load

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    def count_and_load(table, replaced, df, *args):
        original_load(table, replaced, record_row_count(pin(df)), *args)

    with (
        patch.object(
            Table,
            "read_files",
            lambda table, files: record_row_count(original_read_files(table, files)),
        ),
        patch.object(Table, "_load", count_and_load),
    ):
        deliver(build_records(spark.range(1995, 2005), 2), job)
    assert 10 <= max(row_counts) <= 60


def test_periodic_compaction_drops_superseded_statuses(spark, lake, deliver):
    for hour in (1, 2):
        deliver(
            received(spark, "P1", hour), partial(patients.track_status, compact_every=2)
        )
    assert_rows_equal(
        spark.read.parquet(lake.patient_status.path).select("patient_id", "messages"),
        [("P1", 2)],
    )


def test_restart_does_not_duplicate_alerts(
    spark, lake, awkward_archive, deliver, deliver_with_stops
):
    messages_df = read_archived_feed(spark, awkward_archive, "hl7_messages")
    is_early = F.col("batch_no") < 1
    scored_df = pin(inputs.load_scored_profiles(spark, awkward_archive))
    deliver(messages_df.filter(is_early), scoring.raise_alerts, scored_df)
    assert not lake.message_alerts.read().isEmpty()
    deliver_with_stops(
        messages_df.filter(~is_early), "message_alerts", scoring.raise_alerts, scored_df
    )
    assert_matches_sql(
        lake.message_alerts.read().drop("alert_date"),
        streams_sql.THROTTLED_ALERTS,
        awkward_archive,
    )


def test_restart_does_not_duplicate_scored_messages(
    spark, lake, awkward_archive, deliver_with_stops
):
    scored_df = pin(inputs.load_scored_profiles(spark, awkward_archive))
    messages_df = read_archived_feed(spark, awkward_archive, "hl7_messages")
    deliver_with_stops(
        messages_df, "rule_scored_messages", scoring.score_with_rules, scored_df
    )
    stored_df = lake.rule_scored_messages.read().drop(*BATCH_COLUMNS)
    assert_matches_sql(stored_df, streams_sql.RULE_SCORED_MESSAGES, awkward_archive)


def test_cdc_applies_changes_by_sequence_not_arrival_order(
    spark, lake, empty_archive, deliver, deliver_with_stops
):
    def create_changes(*entries):
        rows = [
            (seq, op, key, "P1", "2025-03-01", None, None, None, status)
            for seq, op, key, status in entries
        ]
        return create_df(spark, CHANGE_SCHEMA, rows)

    lake.encounters.replace(inputs.encounters(spark, empty_archive))
    newer_df = create_changes(
        (11, "D", "deleted", None),
        (12, "U", "waiting", "new"),
        (3, "I", "updated", "old"),
    )
    older_df = create_changes(
        (1, "I", "deleted", "old"),
        (2, "I", "waiting", "old"),
        (4, "U", "updated", "stale"),
    )
    deliver(
        newer_df.union(create_changes((13, "U", "updated", "new"))),
        replication.replicate_changes,
    )
    deliver_with_stops(
        older_df.union(newer_df), "silver/encounters", replication.replicate_changes
    )
    deliver(older_df, replication.replicate_changes)
    assert_rows_equal(
        lake.encounters.read().select("encounter_id", "status"),
        [("waiting", "new"), ("updated", "new")],
    )


def count_state_rows(query):
    return sum(
        operator.numRowsTotal
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )


def create_raw_encounters(spark, *entries):
    """Create raw encounters from ``(encounter ID, patient ID, day in March 2025)`` tuples."""
    rows = [
        (key, patient_id, f"2025-03-{day:02}", "N", "Inpatient", "D1", "FINAL")
        for key, patient_id, day in entries
    ]
    return create_df(spark, ARCHIVE_SCHEMAS["encounters"], rows)


def test_cdc_applies_to_existing_and_moved_records_without_state_store(
    spark, lake, deliver
):
    lake.encounters.replace(
        clean_encounters(
            create_raw_encounters(
                spark, ("moved", "P1", 1), ("deleted", "P1", 2), ("kept", "P1", 3)
            )
        )
    )
    for entries in (
        [(1, "I", "moved", "old")],
        [(2, "U", "moved", "new"), (3, "D", "deleted", None)],
    ):
        rows = [
            (seq, op, key, "P1", "2025-03-09", None, None, None, status)
            for seq, op, key, status in entries
        ]
        assert (
            count_state_rows(
                deliver(
                    create_df(spark, CHANGE_SCHEMA, rows), replication.replicate_changes
                )
            )
            == 0
        )
    stored_df = lake.encounters.read().select(
        "encounter_id", "status", F.day("event_date")
    )
    assert_rows_equal(stored_df, [("moved", "new", 9), ("kept", "FINAL", 3)])


def test_newer_version_moves_encounter_to_new_date_without_state_store(
    spark, lake, deliver
):
    lake.encounters.replace(
        clean_encounters(
            create_raw_encounters(spark, ("stored", "P1", 1), ("kept", "P2", 5))
        )
    )
    for entries in (
        [("streamed", "P1", 2), ("kept", "P2", 4)],
        [("stored", "P1", 9), ("streamed", "P1", 9)],
    ):
        assert (
            count_state_rows(
                deliver(
                    create_raw_encounters(spark, *entries),
                    replication.maintain_daily_volume,
                )
            )
            == 0
        )
    daily_df = lake.encounter_daily.read().select(
        F.day("event_date"), "encounters", "unique_patients"
    )
    assert_rows_equal(daily_df, [(5, 1, 1), (9, 2, 1)])


def test_deduplicates_messages_without_state_store(spark, lake, deliver):
    for hours in ((1, 2), (2, 30)):
        assert (
            count_state_rows(
                deliver(received(spark, "P1", *hours), landing.deduplicate_messages)
            )
            == 0
        )
    assert lake.messages.read().count() == 3


def test_watch_observations_parses_each_body_once(
    spark, lake, awkward_archive, deliver
):
    with patch.object(
        results, "clinical_items", wraps=results.clinical_items
    ) as parse_spy:
        query = deliver(
            read_archived_feed(spark, awkward_archive, "message_bodies"),
            results.watch_observations,
        )
    assert (parse_spy.call_count, count_state_rows(query)) == (1, 0)
    assert_rows_equal(
        lake.observation_alerts.read().drop("event_date"),
        plain_decoding.reference_episodes(awkward_archive),
    )


def test_key_log_preserves_entries_across_compactions_and_replays(spark, tmp_path):
    def create_entries(batch_id):
        return create_df(
            spark,
            "key string, number int",
            [(key, batch_id) for key in ("a", "b", None)],
        )

    log = KeyLog(
        spark, f"{tmp_path}/notes", ["key"], create_entries(0).schema, compact_every=2
    ).begin_with(lambda: create_entries(-1))
    for batch_id in (0, 1, 2, 2, 3):
        log.add(create_entries(batch_id), Batch("stream", batch_id))
    history_df = log.earlier(
        create_df(spark, "key string", [("a",), (None,)]), Batch("stream", 3)
    )
    assert_rows_equal(
        history_df,
        [(key, batch_id) for key in ("a", None) for batch_id in range(-1, 3)],
    )
    assert len({Path(file).parent for file in history_df.inputFiles()}) <= 3
    assert "EqualTo(key,a)" in get_physical_plan(history_df)


def test_pending_deliveries_are_fully_ingested_and_counted_exactly_once(
    spark, lake, tmp_path, stop_before_publishing
):
    inbox = tmp_path / "in box"

    def write_delivery(delivery_id, *message_types):
        """Write a delivery with one file per message, plus a synthetic truncated JSON line."""
        delivery_dir = inbox / str(delivery_id)
        delivery_dir.mkdir(parents=True)
        for index, message_type in enumerate(message_types):
            (delivery_dir / f"{index}.json").write_text(
                json.dumps({"message_type": message_type} if message_type else {})
            )
        (delivery_dir / "last.json").write_text('{"message_id": "M')
        (inbox / f"{delivery_id}.ready").write_text("ready")
        os.utime(inbox / f"{delivery_id}.ready", (delivery_id + 1, delivery_id + 1))

    def run_ingestion():
        paths = str(inbox), lake.root, f"{tmp_path}/progress"
        landing.land_messages(spark, *paths, availableNow=True).awaitTermination()

    for delivery_id in range(7):
        write_delivery(delivery_id, None, *["ADT"] * (delivery_id + 1))
    with stop_before_publishing("hl7_batch_counts"), pytest.raises(
        StreamingQueryException
    ):
        run_ingestion()
    run_ingestion()
    ingested_rows = collect_rows(lake.landed_messages.read())
    run_ingestion()
    assert len(ingested_rows) == 35
    assert_rows_equal(lake.landed_messages.read(), ingested_rows)
    assert_rows_equal(
        landing.get_batch_counts(lake).select(
            "batch_id", "delivery", "message_type", "messages", "batch_total"
        ),
        [
            (n, str(n), message_type, count, n + 2)
            for n in range(7)
            for message_type, count in ((None, 1), ("ADT", n + 1))
        ],
    )
    assert_rows_equal(
        lake.broken_lines.read().select("broken_line"), [('{"message_id": "M',)] * 7
    )
