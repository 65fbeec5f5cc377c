"""Test that tables are plain Parquet directories that survive failed writes and never delete replaced files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from wardlake.operators.compaction import compact
from wardlake.operators.upsert import plan_key_replacement
from wardlake.sources.batch_log import Batch
from wardlake.sources.files import FileSystem
from wardlake.sources.scratch import (
    pin,
    pins_its_steps,
    get_scratch_root,
    temporary_pins,
)
from wardlake.sources.tables import Table

SCHEMA = "day date, id int"
FIRST = (date(2025, 3, 1), 1)
SECOND = (date(2025, 3, 2), 2)
UNDATED = (None, 3)


@pytest.fixture
def table(spark, lake):
    return lake.table("with space/visits", "day").replace(
        create_df(spark, SCHEMA, [FIRST, SECOND, UNDATED])
    )


def inject_failure(df):
    return df.withColumn(
        "id", F.when(F.col("id") == 2, F.raise_error("stopped")).otherwise(F.col("id"))
    )


def assert_external_read_matches(table, expected):
    assert_rows_equal(
        table.spark.read.parquet(table.path).select("day", "id"), expected
    )
    arrow_table = pq.read_table(table.path, partitioning=None)
    assert_rows_equal(arrow_table.select(["id"]), [row[1:] for row in expected])


def test_replace_accepts_rows_read_from_same_table(table):
    assert_external_read_matches(
        table.replace(table.read().filter("id > 1")), [SECOND, UNDATED]
    )
    assert table.partitions() == {"2025-03-02", None}


@pytest.mark.parametrize("partition_by", ["day", None])
def test_table_can_be_truncated_and_reloaded(spark, lake, partition_by):
    table = lake.table("visits", partition_by)
    for rows in ([FIRST, SECOND], [], [], [SECOND]):
        assert_external_read_matches(
            table.replace(create_df(spark, SCHEMA, rows)), rows
        )
    table.replace(create_df(spark, SCHEMA, [])).append(
        create_df(spark, SCHEMA, [FIRST])
    )
    assert_external_read_matches(table, [FIRST])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(table.read()), arranged=True)
    assert_external_read_matches(table, [FIRST, SECOND, UNDATED])


def test_rewrite_preserves_other_partitions_and_drops_emptied_ones(spark, table):
    untouched_files = table.read(["2025-03-01"]).inputFiles()
    table.rewrite(["2025-03-02", None], create_df(spark, SCHEMA, [(None, 4)]))
    assert_external_read_matches(table, [FIRST, (None, 4)])
    assert table.read(["2025-03-01"]).inputFiles() == untouched_files
    assert table.partitions() == {"2025-03-01", None}
    replaced_files = Path(table.path).parent.glob("_loads/visits/*/old/*/*.parquet")
    assert sorted(
        pq.read_table(file, partitioning=None)["id"][0].as_py()
        for file in replaced_files
    ) == [2, 3]


def test_resume_completes_interrupted_file_swap(spark, table, stop_after_publishing):
    with stop_after_publishing("visits"), pytest.raises(InterruptedError):
        table.replace(table.read().withColumn("id", -F.col("id")))
    assert_external_read_matches(
        Table.open(spark, table.path).resume(),
        [(FIRST[0], -1), (SECOND[0], -2), (None, -3)],
    )


def test_key_replacement_rewrites_only_files_with_matching_keys(spark, table):
    table.append(create_df(spark, SCHEMA, [(FIRST[0], 5)]))
    untouched_files = table.files_holding(create_df(spark, "id int", [(3,), (5,)]))
    plan_key_replacement(
        table,
        create_df(spark, "id int", [(1,), (2,)]),
        create_df(spark, SCHEMA, [(None, 1)]),
    ).store()
    assert_external_read_matches(table, [(FIRST[0], 5), UNDATED, (None, 1)])
    assert (
        len(untouched_files) == 2
        and untouched_files < table.files()
        and table.partitions() == {"2025-03-01", None}
    )


def test_appends_keep_existing_files_until_compaction(spark, table):
    files_before = set(table.read().inputFiles())
    for _ in range(3):
        table.append(create_df(spark, SCHEMA, [FIRST, UNDATED]))
    assert files_before < set(table.read().inputFiles())
    compact(table, ["id"], rows_per_file=100)
    assert_rows_equal(table.read(), [*[FIRST, UNDATED] * 4, SECOND])
    assert len(table.read().inputFiles()) == 3


def test_table_tracks_committed_micro_batches(spark, table):
    table.append(create_df(spark, SCHEMA, []), Batch("a", 4))
    table.append(create_df(spark, SCHEMA, []), Batch("b", 0))
    reopened = Table.open(spark, table.path)
    batches = [Batch("a", 4), Batch("b", 0), Batch("a", 5), Batch("c", 0)]
    assert list(map(reopened.has_batch, batches)) == [True, True, False, False]


def test_reading_unpublished_table_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError):
        lake.encounters.read()


def test_log_append_is_atomic_and_idempotent(spark, lake):
    log = lake.log("visits", SCHEMA)
    df = pin(create_df(spark, SCHEMA, [FIRST, SECOND]))
    with pytest.raises(Exception, match="stopped"):
        log.append(inject_failure(df), Batch("a", 0))
    assert log.read().isEmpty()
    for _ in range(2):
        log.append(df, Batch("a", 0))
    assert_rows_equal(log.read(), [(*FIRST, "a", 0), (*SECOND, "a", 0)])


def test_temporary_pins_delete_only_their_own_files(spark):
    def check_existence(files):
        return {FileSystem(spark, file).exists(file) for file in files}

    with temporary_pins(spark) as temp_pin:
        temp_files = temp_pin(spark.range(1)).inputFiles()
        persistent_files = pin(spark.range(1)).inputFiles()
        assert check_existence(temp_files) == {True}
    assert (check_existence(temp_files), check_existence(persistent_files)) == (
        {False},
        {True},
    )


def test_pins_its_steps_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    @pins_its_steps
    def duplicate_rows(df, *, pin):
        intermediates.append(pin(df))
        return intermediates[0].union(intermediates[0])

    assert duplicate_rows(spark.range(2)).count() == 4
    assert not any(
        FileSystem(spark, file).exists(file) for file in intermediates[0].inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
