"""Data quality profiling and row count reconciliation for the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.clinical.encounters import get_rejection_conditions
from wardlake.functions.numbers import share
from wardlake.functions.text import as_code, is_non_empty, concat_matching_names
from wardlake.monitoring.health import MAX_NULL_RATE, to_check_status
from wardlake.operators.frequent import find_frequent_values
from wardlake.operators.relational import null_safe_join, union_with_labels

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(feed: DataFrame, max_null_rate: float = MAX_NULL_RATE) -> DataFrame:
    """Compute missing (null or empty) and approximate distinct counts per string column in a single scan."""

    def profile_column(name: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(is_non_empty(name), F.col(name)), _SKETCH_BITS)
        missing_count = F.count_if(~is_non_empty(name))
        null_rate = share(missing_count, F.count("*"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            missing_count.alias("missing_count"),
            null_rate.alias("null_rate"),
            to_check_status(null_rate < max_null_rate).alias("status"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return feed.agg(
        F.array(*map(profile_column, feed.columns)).alias("profiles")
    ).select(F.inline("profiles"))


def find_duplicate_ids(feed: DataFrame, id_column: str) -> DataFrame:
    """Return duplicate ids with their row count (``copies``), distinct row count (``versions``) and differing columns."""

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        feed.groupBy(*feed.columns)
        .count()
        .groupBy(F.col(id_column).alias("record_id"))
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            concat_matching_names(
                {
                    name: has_conflicting_values(name)
                    for name in feed.columns
                    if name != id_column
                }
            ).alias("differing_columns"),
        )
        .filter(F.col("copies") > 1)
    )


def find_orphan_ids(
    feeds: Mapping[str, DataFrame], registry: DataFrame, id_column: str
) -> DataFrame:
    """Find ``id_column`` values missing from the registry, suggesting a match that differs only in case or padding."""
    feed_ids = union_with_labels(
        "feed", {name: df.select(id_column) for name, df in feeds.items()}
    )
    normalized_ids = registry.groupBy(as_code(id_column).alias("code")).agg(
        F.min(id_column).alias("likely_id")
    )
    return (
        feed_ids.filter(is_non_empty(id_column))
        .groupBy("feed", id_column)
        .agg(F.count("*").alias("row_count"))
        .join(registry, id_column, "left_anti")
        .join(normalized_ids, as_code(id_column) == F.col("code"), "left")
        .select(
            "feed",
            F.lit(id_column).alias("column_name"),
            F.col(id_column).alias("orphan_id"),
            "row_count",
            "likely_id",
        )
    )


def find_frequent_patient_ids(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find patient ids, such as shared placeholders, in at least ``min_share`` of the rows with a non-empty id."""
    patient_ids = feed.select("patient_id").filter(is_non_empty("patient_id"))
    return find_frequent_values(patient_ids, "patient_id", min_share).toDF(
        "patient_id", "approx_rows", "feed_rows"
    )


def reconcile_encounters(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Reconcile row counts per facility, counting each raw row once as bad time, missing patient, duplicate or kept."""
    rejection_conditions = get_rejection_conditions(raw)
    flagged = raw.select(
        as_code("facility").alias("facility"),
        *[condition.alias(name) for name, condition in rejection_conditions.items()],
    )
    raw_counts = flagged.groupBy("facility").agg(
        F.count("*").alias("raw_rows"),
        F.count_if("bad_event_time").alias("bad_time"),
        F.count_if(~F.col("bad_event_time") & F.col("missing_patient")).alias(
            "missing_patient"
        ),
    )
    cleaned_counts = cleaned.groupBy("facility").agg(F.count("*").alias("kept"))
    duplicate_count = (
        F.col("raw_rows") - F.col("bad_time") - F.col("missing_patient") - F.col("kept")
    )
    return (
        null_safe_join(raw_counts, cleaned_counts, ["facility"], "left")
        .fillna(0, subset=["kept"])
        .select(*raw_counts.columns, duplicate_count.alias("duplicates"), "kept")
    )
