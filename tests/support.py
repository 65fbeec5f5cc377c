"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.sources.feeds import ARCHIVE_SCHEMAS


def get_sample_archive(scale: str) -> str:
    """Return the sample feed directory under TEST_DATA_DIR for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    """Parse an ISO timestamp with no offset as a naive UTC datetime, matching ``collect_rows`` output."""
    return datetime.fromisoformat(text)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with naive UTC timestamps, regardless of the system or session time zone."""
    return list(
        zip(
            *[
                [_normalize_value(value) for value in column.to_pylist()]
                for column in _as_arrow(result).columns
            ]
        )
    )


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to 12 significant digits."""
    actual_counts = Counter(map(_round_floats, collect_rows(result)))
    expected_counts = Counter(map(_round_floats, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus, such as {sorted(unexpected, key=str)[:3]}; "
        f"{missing.total()} missing, such as {sorted(missing, key=str)[:3]}"
    )


def run_sql(sql: str, archive: str) -> pa.Table:
    """Run a DuckDB query with the archive's feeds registered as views."""
    with duckdb.connect() as conn:
        for feed in ARCHIVE_SCHEMAS:
            conn.read_parquet(f"{archive}/{feed}.parquet").create_view(feed)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, archive: str) -> None:
    """Assert that column names, column types and rows match the output of a DuckDB query."""
    actual = _as_arrow(result)
    expected = run_sql(sql, archive)
    assert [(f.name, _normalize_arrow_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_arrow_type(f.type)) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_arrow_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _round_floats(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.12g}") if isinstance(value, float) else value for value in row
    )
