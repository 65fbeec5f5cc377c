"""Table health checks: freshness, schema drift, null rates and row count.

Each check is a set of aggregate expressions, so any number of checks run in a single scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import share
from wardlake.functions.text import concat_matching_names
from wardlake.sources.feeds import ENCOUNTER_COLUMNS

# Service-level objective (SLO) for nulls: a column's null rate must be strictly below this value.
MAX_NULL_RATE = 0.02


@dataclass(frozen=True)
class TableExpectations:
    """Expected columns and data quality thresholds for a table."""

    columns: tuple[str, ...]
    date_column: str
    rarely_null: tuple[str, ...]
    max_null_rate: float = MAX_NULL_RATE


SILVER_ENCOUNTER_EXPECTATIONS = TableExpectations(
    columns=(*ENCOUNTER_COLUMNS, "event_date"),
    date_column="event_date",
    rarely_null=("patient_id", "event_time", "provider_id"),
)


class HealthCheck(NamedTuple):
    """A named table-level check, with an optional metric and detail message."""

    name: str
    passes: Column
    measure: Column | None = None
    detail: Column | None = None


class SchemaDrift(NamedTuple):
    """Differences between actual and expected column names. Column order and types are ignored."""

    missing: list[str]
    unexpected: list[str]

    @classmethod
    def of(cls, df: DataFrame, expected_columns: Collection[str]) -> SchemaDrift:
        actual = set(df.columns)
        expected = set(expected_columns)
        return cls(
            missing=sorted(expected - actual), unexpected=sorted(actual - expected)
        )

    def __bool__(self) -> bool:
        return bool(self.missing or self.unexpected)

    def __str__(self) -> str:
        return f"missing={self.missing} unexpected={self.unexpected}"


def to_check_status(passes: Column) -> Column:
    """Map a check result to OK or ALERT."""
    return F.when(passes, "OK").otherwise("ALERT")


def to_slo_status(passes: Column) -> Column:
    """Map an SLO result to MET or BREACHED, or null if it could not be measured."""
    return F.when(passes, "MET").when(~passes, "BREACHED")


def freshness_check(date_column: str, not_before: date | None = None) -> HealthCheck:
    """Build a check that reports the latest date. It can fail only if ``not_before`` is given."""
    latest_date = F.max(date_column)
    passes = (
        F.lit(True)
        if not_before is None
        else (latest_date >= not_before).eqNullSafe(True)
    )
    return HealthCheck(
        "freshness",
        passes,
        detail=F.coalesce(latest_date.cast("string"), F.lit("None")),
    )


def schema_check(df: DataFrame, expected_columns: Collection[str]) -> HealthCheck:
    """Build a check that fails if any column is missing or unexpected."""
    drift = SchemaDrift.of(df, expected_columns)
    return HealthCheck("schema_drift", F.lit(not drift), detail=F.lit(str(drift)))


def null_rate_check(column: str, max_rate: float = MAX_NULL_RATE) -> HealthCheck:
    """Build a check that fails if the null rate is at least ``max_rate``. The rate is rounded for display only."""
    null_rate = share(F.count_if(F.col(column).isNull()), F.count("*"))
    return HealthCheck(
        f"null_anomaly[{column}]", null_rate < max_rate, measure=F.round(null_rate, 4)
    )


def row_count_check() -> HealthCheck:
    """Build a check that fails if the table is empty."""
    return HealthCheck("row_count", F.count("*") > 0, measure=F.count("*"))


def run_checks(df: DataFrame, checks: Sequence[HealthCheck]) -> DataFrame:
    """Return one numbered row per check, plus a final SLA/SLO row that is MET only if all checks are OK."""

    def build_report_row(check: HealthCheck, status: Column) -> Column:
        return F.struct(
            F.lit(check.name).alias("check_name"),
            status.alias("status"),
            F.lit(check.measure).cast("double").alias("measure"),
            F.lit(check.detail).cast("string").alias("detail"),
        )

    overall_check = HealthCheck(
        "SLA/SLO",
        ~F.array_contains(F.array(*[check.passes for check in checks]), False),
    )
    rows = [build_report_row(check, to_check_status(check.passes)) for check in checks]
    rows.append(build_report_row(overall_check, to_slo_status(overall_check.passes)))
    return (
        df.agg(F.array(*rows).alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("check_no"),
            "row.*",
            F.current_timestamp().alias("checked_at"),
        )
    )


def check_table_health(
    df: DataFrame,
    expectations: TableExpectations = SILVER_ENCOUNTER_EXPECTATIONS,
    not_before: date | None = None,
) -> DataFrame:
    """Run all health checks and return the report. Missing columns are treated as all null."""
    checks = [
        freshness_check(expectations.date_column, not_before),
        schema_check(df, expectations.columns),
        *[
            null_rate_check(column, expectations.max_null_rate)
            for column in expectations.rarely_null
        ],
        row_count_check(),
    ]
    missing_columns = SchemaDrift.of(df, expectations.columns).missing
    return run_checks(
        df.withColumns({name: F.lit(None).cast("string") for name in missing_columns}),
        checks,
    )


def validate_daily_loads(
    df: DataFrame, expectations: TableExpectations = SILVER_ENCOUNTER_EXPECTATIONS
) -> DataFrame:
    """Return the null rate SLO status and the failing columns for each date."""
    failed_columns = concat_matching_names(
        {
            c: ~null_rate_check(c, expectations.max_null_rate).passes
            for c in expectations.rarely_null
        }
    )
    return df.groupBy(expectations.date_column).agg(
        to_slo_status(failed_columns == "").alias("status"),
        failed_columns.alias("failed_columns"),
    )
