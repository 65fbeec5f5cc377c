"""Schemas, readers and writers for a hospital group's source feeds."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.sources.files import FileSystem

ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "event_time",
    "facility",
    "encounter_type",
    "provider_id",
    "status",
)
MESSAGE_FIELDS = ("message_id", "event_time", "patient_id", "message_type", "facility")

# Columns of each CSV feed. The first column is the record key.
CSV_FEEDS = {
    "encounters": ENCOUNTER_COLUMNS,
    "demographics": ("patient_id", "name", "date_of_birth", "ssn", "sex"),
    "providers": ("provider_id", "provider_name", "specialty"),
    "claims": ("claim_id", "patient_id", "claim_amount", "claim_status"),
    "billing": ("bill_id", "patient_id", "billed_amount"),
    "labs": ("lab_id", "patient_id", "test_name", "result_value"),
}

# Change data capture (CDC) feed for encounters, delivered as JSON Lines.
CHANGE_FEED = "encounters_cdc"


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


MESSAGE_SCHEMA = build_string_schema(MESSAGE_FIELDS)
CHANGE_SCHEMA = (
    f"change_seq bigint, op string, {build_string_schema(ENCOUNTER_COLUMNS)}"
)
BODY_SCHEMA = "receipt_no bigint, received_at timestamp, batch_no int, body string"

ARCHIVE_SCHEMAS = {
    **{feed: build_string_schema(columns) for feed, columns in CSV_FEEDS.items()},
    CHANGE_FEED: CHANGE_SCHEMA,
    "encounter_files": "file_name string, delivered_at timestamp, content string",
    "hl7_messages": f"{MESSAGE_SCHEMA}, received_at timestamp, batch_no int",
    "broker_records": (
        "record_offset bigint, topic string, partition_no int, broker_time timestamp, "
        "record_key binary, record_value binary"
    ),
    "service_uptime": "service string, report_date date, uptime_minutes double, window_minutes double",
    "patient_outcomes": "patient_id string, reviewed_on date, deteriorated int",
    "message_bodies": BODY_SCHEMA,
}


def read_archived_feed(spark: SparkSession, archive_dir: str, feed: str) -> DataFrame:
    """Read a feed from ``archive_dir``, which stores each raw feed as ``<feed>.parquet``."""
    return spark.read.schema(ARCHIVE_SCHEMAS[feed]).parquet(
        f"{archive_dir}/{feed}.parquet"
    )


def read_archived_feeds(
    spark: SparkSession, archive_dir: str, feeds: Iterable[str]
) -> dict[str, DataFrame]:
    """Read archived feeds into a dict keyed by feed name."""
    return {feed: read_archived_feed(spark, archive_dir, feed) for feed in feeds}


def get_raw_path(raw_dir: str, feed: str) -> str:
    """Return a feed's landing path, which may be a single file or a directory of files."""
    return f"{raw_dir}/{feed}.{'json' if feed == CHANGE_FEED else 'csv'}"


def read_csv_feed(
    spark: SparkSession, path: str, line_breaks_in_values: bool = False
) -> DataFrame:
    """Read CSV files with headers as string columns and add ``_source_file``. Empty fields are null.

    By default each line is one record, so large files can be split across tasks. Files with line
    breaks in values are not splittable. Set ``line_breaks_in_values`` for them, or have the sender put
    the multiline records in ``<feed>.multiline.csv``. A record with the wrong field count or a file
    with a mismatched header fails the read instead of shifting values into other columns.
    """
    multiline_by_path = {path: line_breaks_in_values}
    if FileSystem(spark, path).exists(_get_multiline_path(path)):
        multiline_by_path[_get_multiline_path(path)] = True
    raw_dfs = [
        spark.read.csv(
            source,
            header=True,
            escape='"',
            multiLine=is_multiline,
            enforceSchema=False,
            mode="FAILFAST",
        )
        for source, is_multiline in multiline_by_path.items()
    ]
    dfs_with_source = [
        df.withColumn("_source_file", F.col("_metadata.file_path")) for df in raw_dfs
    ]
    return reduce(lambda acc, df: acc.unionByName(df), dfs_with_source)


def write_csv_feed(rows: DataFrame, path: str) -> None:
    """Write rows as CSV files with headers that round-trip through ``read_csv_feed`` without losing characters."""
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    record_text = F.concat_ws("", *rows.columns)
    is_multiline = record_text.contains("\n") | record_text.contains("\r")
    rows.filter(~is_multiline).write.csv(path, **options)
    # Using observe() on the write would avoid this scan, but in Spark 4.1 it breaks newly fitted models in the session.
    if not rows.filter(is_multiline).isEmpty():
        rows.filter(is_multiline).write.csv(_get_multiline_path(path), **options)


def _get_multiline_path(path: str) -> str:
    return f"{path.rstrip('/').removesuffix('.csv')}.multiline.csv"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the five message fields from JSON Lines as strings, capturing corrupt records in ``broken_line``."""
    return spark.read.json(
        path,
        f"{MESSAGE_SCHEMA}, broken_line string",
        columnNameOfCorruptRecord="broken_line",
    )


def read_change_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read encounter CDC records from JSON Lines files. Missing fields are null.

    A malformed line fails the job, since skipping it would silently lose a change.
    """
    return spark.read.json(path, schema=CHANGE_SCHEMA, mode="FAILFAST")


def write_change_feed(changes: DataFrame, path: str) -> None:
    """Write CDC records as JSON Lines, omitting null fields."""
    changes.write.json(path, ignoreNullFields=True)
