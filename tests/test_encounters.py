"""Tests for encounter cleaning and change data capture (CDC)."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, create_df, collect_rows
from wardlake.clinical.encounters import (
    clean_encounters,
    merge_changes,
    merge_with_lineage,
)
from wardlake.operators.changes import ChangeFeedSpec, merge_in_phases, replay_in_order
from wardlake.operators.history import (
    get_versions_as_of,
    audit_changes,
    version_history,
)
from wardlake.sources.feeds import (
    CHANGE_SCHEMA,
    ENCOUNTER_COLUMNS,
    read_archived_feed,
    build_string_schema,
)

RAW_SCHEMA = build_string_schema(ENCOUNTER_COLUMNS)
RAW_ENCOUNTER = (
    "V1",
    "P1",
    "2025-04-02 08:15:00",
    " north ",
    " day-case UNIT",
    "D1",
    "final ",
)
CLEANED_ENCOUNTER = (
    "V1",
    "P1",
    at("2025-04-02 08:15"),
    "NORTH",
    "Day-case Unit",
    "D1",
    "FINAL",
    date(2025, 4, 2),
)

LAYOUT = ChangeFeedSpec(key="id", value="status")
RECORD_SCHEMA = "id int, ward string, status string"
CHANGE_LOG_SCHEMA = f"change_seq bigint, op string, {RECORD_SCHEMA}"
CHANGE_OPERATIONS = [
    ("I", "old"),
    ("I", None),
    ("U", "old"),
    ("U", "new"),
    ("U", None),
    ("D", None),
    ("u", "new"),
]


def test_cleaning_drops_invalid_rows_deduplicates_and_normalizes(spark):
    missing_patient_id = ("V2", "", *RAW_ENCOUNTER[2:])
    invalid_timestamp = ("V3", "P1", "yesterday", *RAW_ENCOUNTER[3:])
    later_but_invalid = ("V1", None, "2025-05-01", *RAW_ENCOUNTER[3:])
    assert_rows_equal(
        clean_encounters(
            create_df(
                spark,
                RAW_SCHEMA,
                [
                    RAW_ENCOUNTER,
                    RAW_ENCOUNTER,
                    missing_patient_id,
                    invalid_timestamp,
                    later_but_invalid,
                ],
            )
        ),
        [CLEANED_ENCOUNTER],
    )


def test_deduplication_keeps_latest_row_and_breaks_ties_by_smallest_cleaned_values(
    spark,
):
    conflicting_rows = [
        ("V1", "P0", "2025-04-01", "A", "A", "A", "A"),
        ("V1", "P1", "2025-04-02T09:15:00+01:00", None, "A", "A", "A"),
        ("V1", "P1", "2025-04-02T08:15:00Z", "SOUTH", "A", "A", "A"),
    ]
    assert_rows_equal(
        clean_encounters(
            create_df(spark, RAW_SCHEMA, [*conflicting_rows, RAW_ENCOUNTER])
        ),
        [CLEANED_ENCOUNTER],
    )


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_archive):
    raw_df = read_archived_feed(spark, awkward_archive, "encounters")
    expected = collect_rows(clean_encounters(raw_df))
    assert_rows_equal(clean_encounters(clean_encounters(raw_df)), expected)
    assert_rows_equal(clean_encounters(raw_df.repartition(7)), expected)


def test_merge_accepts_feed_without_insert_or_sequence_columns(spark):
    updates_df = create_df(
        spark,
        "op string, encounter_id string, status string",
        [("U", "V1", "held"), ("U", "V9", "held")],
    )
    assert_rows_equal(
        merge_changes(
            clean_encounters(create_df(spark, RAW_SCHEMA, [RAW_ENCOUNTER])), updates_df
        ),
        [(*CLEANED_ENCOUNTER[:6], "held", CLEANED_ENCOUNTER[7])],
    )


def test_inserts_are_not_cleaned_and_have_change_feed_lineage(spark):
    changes_df = create_df(
        spark,
        CHANGE_SCHEMA,
        [(1, "I", "V2", None, "never", " west", None, None, "final")],
    )
    assert_rows_equal(
        merge_with_lineage(
            clean_encounters(create_df(spark, RAW_SCHEMA, [RAW_ENCOUNTER])),
            changes_df,
            "nightly",
            "log",
        ),
        [
            (*CLEANED_ENCOUNTER, "nightly"),
            ("V2", None, None, " west", None, None, "final", None, "log"),
        ],
    )


@pytest.fixture(scope="module")
def histories():
    """Return base rows and a log of every sequence of up to three changes, for both existing and missing keys."""
    sequences = [
        ops for length in range(4) for ops in product(CHANGE_OPERATIONS, repeat=length)
    ] * 2
    base_rows = [(key, "stored", "old") for key in range(len(sequences) // 2)]
    change_log = [
        (
            step * len(sequences) + key,
            op,
            key,
            f"ward {step}" if op == "I" else None,
            status,
        )
        for key, ops in enumerate(sequences)
        for step, (op, status) in enumerate(ops)
    ]
    return base_rows, sorted(change_log)


@pytest.fixture(scope="module")
def tables(spark, histories):
    base_rows, change_log = histories
    return create_df(spark, RECORD_SCHEMA, base_rows), create_df(
        spark, CHANGE_LOG_SCHEMA, change_log[::-1] + change_log[::5]
    )


def replay_sequentially(base_rows, change_log):
    """Apply changes one at a time. Return the final rows and an audit log of each outcome and previous status."""
    rows_by_key = {row[0]: row for row in base_rows}
    audit_log = []
    for change_seq, op, key, ward, status in change_log:
        existing = rows_by_key.get(key)
        if op == "I":
            rows_by_key[key], outcome = (key, ward, status), (
                "replaced" if existing else "inserted"
            )
        elif op not in "UD":
            outcome = "bad_op"
        elif not existing:
            outcome = "no_target"
        elif op == "D":
            del rows_by_key[key]
            outcome = "deleted"
        elif status in (None, existing[2]):
            outcome = "unchanged"
        else:
            rows_by_key[key], outcome = (*existing[:2], status), "updated"
        audit_log.append((change_seq, op, key, outcome, existing and existing[2]))
    return list(rows_by_key.values()), audit_log


def test_merge_applies_updates_then_deletes_then_inserts(histories, tables):
    base_rows, change_log = histories
    expected, _ = replay_sequentially(
        base_rows, sorted(change_log, key=lambda change: "UDIu".index(change[1]))
    )
    merged_df = merge_in_phases(*tables, LAYOUT)
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(merge_in_phases(merged_df, tables[1], LAYOUT), expected)


def test_full_and_incremental_replay_match_sequential_reference(histories, tables):
    (base_df, changes_df), (expected, _) = tables, replay_sequentially(*histories)
    in_first_batch = F.col("change_seq") < 1000
    assert_rows_equal(replay_in_order(base_df, changes_df, LAYOUT), expected)
    assert_rows_equal(
        replay_in_order(
            replay_in_order(base_df, changes_df.filter(in_first_batch), LAYOUT),
            changes_df.filter(~in_first_batch),
            LAYOUT,
        ),
        expected,
    )


def test_replay_rejects_feed_without_sequence_column(tables):
    base_df, changes_df = tables
    with pytest.raises(ValueError, match="change_seq"):
        replay_in_order(base_df, changes_df.drop("change_seq"), LAYOUT)


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_audit_records_outcome_and_previous_status(histories, tables, hot_rows):
    assert_rows_equal(
        audit_changes(*tables, LAYOUT, hot_rows), replay_sequentially(*histories)[1]
    )


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_version_history_reconstructs_snapshot_as_of_any_sequence_number(
    histories, tables, hot_rows
):
    (base_rows, change_log), history_df = histories, version_history(
        *tables, LAYOUT, hot_rows
    )
    for as_of_seq in (-1, 57, 1000, 1999, 10**6):
        expected, _ = replay_sequentially(
            base_rows, [change for change in change_log if change[0] <= as_of_seq]
        )
        assert_rows_equal(
            get_versions_as_of(history_df, as_of_seq).select("id", "ward", "status"),
            expected,
        )
