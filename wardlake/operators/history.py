"""Build an audit trail and SCD Type 2 version history from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    ChangeFeedSpec,
    align_changes_to_schema,
)
from wardlake.operators.ordered import scan_in_order
from wardlake.operators.relational import union_by_name
from wardlake.operators.skew import HOT_KEY_THRESHOLD
from wardlake.sources.scratch import Materializer, pins_its_steps

_NEW_VERSION_OUTCOMES = ("inserted", "replaced", "updated")


@pins_its_steps
def audit_changes(
    base: DataFrame,
    changes: DataFrame,
    layout: ChangeFeedSpec,
    hot_rows: int = HOT_KEY_THRESHOLD,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return one row per distinct change, with its ``outcome`` and the record's previous value.

    The outcomes are inserted, replaced, updated, unchanged, deleted, no_target (the record did
    not exist) and bad_op.
    """
    return _compute_change_outcomes(base, changes, layout, hot_rows, pin).select(
        layout.sequence,
        layout.operation,
        layout.key,
        "outcome",
        F.col("_value").alias(f"{layout.value}_before"),
    )


@pins_its_steps
def version_history(
    base: DataFrame,
    changes: DataFrame,
    layout: ChangeFeedSpec,
    hot_rows: int = HOT_KEY_THRESHOLD,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return all record versions, valid from ``valid_from_seq`` (inclusive) to ``valid_to_seq`` (exclusive).

    Rows in ``base`` are initial versions with a null start. Each insert starts a new version, as does
    each update that changes the value. Current versions have a null end.
    """
    key, sequence = layout.key, F.col(layout.sequence)
    starts_version = F.col("outcome").isin(*_NEW_VERSION_OUTCOMES)
    outcomes = _compute_change_outcomes(base, changes, layout, hot_rows, pin)
    effective_changes = pin(
        outcomes.filter(starts_version | (F.col("outcome") == "deleted"))
    )

    first_changes = effective_changes.groupBy(key).agg(
        F.min(sequence).alias("valid_to_seq")
    )
    initial_versions = base.join(first_changes, key, "left").select(
        *base.columns,
        F.lit(1).alias("version_no"),
        F.lit(None).cast("bigint").alias("valid_from_seq"),
        "valid_to_seq",
    )

    inherited_cols = [
        name for name in base.columns if name not in (key, *layout.updated_columns)
    ]
    new_versions = (
        scan_in_order(
            effective_changes,
            [key],
            [layout.sequence],
            hot_rows=hot_rows,
            pin=pin,
            following={"valid_to_seq": sequence},
            running={"_started": starts_version.cast("int")},
        )
        .filter(starts_version)
        .withColumns(
            {
                c: F.when(layout.is_a(INSERT), F.col(c)).otherwise(F.col("_record")[c])
                for c in inherited_cols
            }
        )
        .select(
            *base.columns,
            (F.col("_started") + F.col("_in_base").isNotNull().cast("int"))
            .cast("int")
            .alias("version_no"),
            sequence.alias("valid_from_seq"),
            "valid_to_seq",
        )
    )
    return initial_versions.unionByName(new_versions).withColumn(
        "is_current", F.col("valid_to_seq").isNull()
    )


def get_versions_as_of(history: DataFrame, sequence: int) -> DataFrame:
    """Return the versions that were current immediately after the change at ``sequence``."""
    valid_from = F.col("valid_from_seq")
    valid_to = F.col("valid_to_seq")
    return history.filter(
        (valid_from.isNull() | (valid_from <= sequence))
        & (valid_to.isNull() | (valid_to > sequence))
    )


def _compute_change_outcomes(
    base: DataFrame,
    changes: DataFrame,
    layout: ChangeFeedSpec,
    hot_rows: int,
    pin: Materializer,
) -> DataFrame:
    """Return deduplicated changes with their ``outcome`` and the prior ``_record`` and ``_value``.

    A base row enters the scan as a synthetic insert just before its key's first change. A record then
    exists if the latest insert or delete was an insert, and its value is the one most recently set.
    """
    value = F.col(layout.value)
    prev_record = F.col("_record")
    is_change = F.col("_is_change")
    row_struct = F.struct(*[name for name in base.columns if name != layout.key])
    first_changes = changes.groupBy(layout.key).agg(
        F.min(layout.sequence).alias(layout.sequence)
    )
    base_inserts = base.join(first_changes, layout.key).withColumn(
        layout.operation, F.lit(INSERT)
    )
    scanned_df = scan_in_order(
        pin(
            union_by_name(
                [
                    align_changes_to_schema(base, changes, layout)
                    .distinct()
                    .withColumn("_is_change", F.lit(True)),
                    base_inserts,
                ]
            )
        ),
        [layout.key],
        [layout.sequence, "_is_change"],
        hot_rows=hot_rows,
        pin=pin,
        previous={
            "_reset": F.when(
                layout.is_a(INSERT, DELETE),
                F.struct(F.when(layout.is_a(INSERT), row_struct).alias("row")),
            ),
            "_set": F.when(
                layout.is_a(INSERT) | layout.sets_value(), F.struct(layout.value)
            ),
            "_in_base": F.when(is_change.isNull(), True),
        },
    )
    outcome = (
        F.when(
            layout.is_a(INSERT),
            F.when(prev_record.isNull(), "inserted").otherwise("replaced"),
        )
        .when(layout.is_a(UPDATE, DELETE) & prev_record.isNull(), "no_target")
        .when(layout.is_a(DELETE), "deleted")
        .when(layout.sets_value() & ~value.eqNullSafe(F.col("_value")), "updated")
        .when(layout.is_a(UPDATE), "unchanged")
        .otherwise("bad_op")
    )
    return (
        scanned_df.filter(is_change)
        .withColumn("_record", F.col("_reset.row"))
        .withColumn(
            "_value", F.when(prev_record.isNotNull(), F.col("_set")[layout.value])
        )
        .withColumn("outcome", outcome)
        .drop("_reset", "_set", "_is_change")
    )
