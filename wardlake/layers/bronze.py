"""Bronze: raw feeds stored unmodified, so that all downstream tables can be rebuilt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.layers.lakehouse import Lakehouse
from wardlake.session import run_concurrently
from wardlake.sources.deliveries import parse_delivery_rows
from wardlake.sources.feeds import (
    CSV_FEEDS,
    ENCOUNTER_COLUMNS,
    get_raw_path,
    read_csv_feed,
)
from wardlake.sources.tables import Table


def ingest_feed(
    lake: Lakehouse, raw_folder: str, feed: str, multiline: bool = False
) -> Table:
    """Overwrite a Bronze table with ``<feed>.csv`` (a file or folder), adding ingestion time and source file."""
    raw_df = read_csv_feed(lake.spark, get_raw_path(raw_folder, feed), multiline)
    bronze_df = raw_df.selectExpr(
        "* EXCEPT (_source_file)", "current_timestamp() AS _ingested_at", "_source_file"
    )
    return lake.bronze(feed).replace(bronze_df)


def ingest_feeds(
    lake: Lakehouse, raw_folder: str, multiline: bool = False
) -> dict[str, DataFrame]:
    """Ingest all CSV feeds concurrently and return the stored rows by feed."""

    def ingest_and_read(feed: str) -> tuple[str, DataFrame]:
        return feed, ingest_feed(lake, raw_folder, feed, multiline).read()

    return dict(run_concurrently(lake.spark, ingest_and_read, CSV_FEEDS))


def ingest_deliveries(lake: Lakehouse, files: DataFrame) -> Table:
    """Ingest encounter files with schema drift, mapping each file's columns by its own header."""
    return lake.delivered_encounters.replace(
        parse_delivery_rows(files, ENCOUNTER_COLUMNS)
    )


def compute_control_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows, nulls and characters per column so that a sender can reconcile the load."""

    def build_column_totals(col_name: str) -> Column:
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(col_name).isNull()).alias("null_count"),
            F.coalesce(F.sum(F.length(col_name)), F.lit(0)).alias("total_chars"),
        )

    return df.agg(F.array(*map(build_column_totals, columns)).alias("totals")).select(
        F.inline("totals")
    )
