"""Data quality gates: invalid rows and loads are quarantined for inspection, never dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.text import concat_matching_names
from wardlake.monitoring.health import (
    SILVER_ENCOUNTER_EXPECTATIONS,
    TableExpectations,
    SchemaDrift,
    validate_daily_loads,
)
from wardlake.operators.relational import null_safe_join
from wardlake.session import run_concurrently
from wardlake.sources.scratch import pin
from wardlake.sources.tables import Table


class SchemaDriftError(ValueError):
    """Raised when a table's column names do not match the expected schema."""


def quarantine(
    df: DataFrame,
    reject_conditions: Mapping[str, Column],
    accepted: Table,
    rejected: Table,
) -> None:
    """Split rows into accepted and rejected tables. Rejected rows list every failed check in ``reasons``."""
    checked_df = df.withColumn("reasons", concat_matching_names(reject_conditions))
    is_valid = F.col("reasons") == ""
    outputs = {
        accepted: checked_df.filter(is_valid).drop("reasons"),
        rejected: checked_df.filter(~is_valid),
    }
    run_concurrently(
        df.sparkSession, lambda table: table.replace(outputs[table]), outputs
    )


def publish_valid_partitions(
    df: DataFrame,
    published: Table,
    quarantined: Table,
    expectations: TableExpectations = SILVER_ENCOUNTER_EXPECTATIONS,
) -> DataFrame:
    """Publish the date partitions that meet the null-rate objective and quarantine the rest, each in full.

    Only the dates in ``df`` are overwritten, so earlier loads are preserved. Returns each date's status
    with its row counts in both tables. If the column names have drifted, nothing is written and
    ``SchemaDriftError`` is raised.
    """
    if drift := SchemaDrift.of(df, expectations.columns):
        raise SchemaDriftError(str(drift))
    report = pin(validate_daily_loads(df, expectations))
    status_by_date = dict(
        report.select(
            F.col(expectations.date_column).cast("string"), "status"
        ).collect()
    )
    targets = {"MET": published, "BREACHED": quarantined}

    def write_partitions(target_status: str) -> None:
        partitions = [
            partition
            for partition, status in status_by_date.items()
            if status == target_status
        ]
        targets[target_status].create(df.schema).rewrite(
            status_by_date, df.filter(published.within(partitions))
        )

    run_concurrently(published.spark, write_partitions, targets)
    for count_col, table in {
        "published_rows": published,
        "held_rows": quarantined,
    }.items():
        row_counts = (
            table.read(status_by_date)
            .groupBy(expectations.date_column)
            .agg(F.count("*").alias(count_col))
        )
        report = null_safe_join(
            report, row_counts, [expectations.date_column], "left"
        ).fillna(0, subset=[count_col])
    return report
