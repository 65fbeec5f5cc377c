"""Apply a CDC feed of inserts, updates and deletes to a table with one row per key.

The feed is first reduced to each key's latest insert, update and delete. Map-side partial
aggregation keeps a key with millions of changes from causing skew. A single full outer join with
the table then resolves every key. The table and the feed are each read once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "I", "U", "D"


@dataclass(frozen=True)
class ChangeFeedSpec:
    """Column mapping for a change feed.

    An insert contains a full row. An update sets only ``value`` and is a no-op if that is
    null; otherwise it also writes the audit columns in ``stamps``. Higher ``sequence``
    numbers are more recent. Operations other than exactly I, U and D are ignored.
    """

    key: str
    value: str
    stamps: tuple[str, ...] = ()
    operation: str = "op"
    sequence: str = "change_seq"

    @property
    def updated_columns(self) -> tuple[str, ...]:
        return (self.value, *self.stamps)

    def is_a(self, *operations: str) -> Column:
        """Return a predicate matching changes with any of the given operations."""
        return F.col(self.operation).isin(*operations)

    def sets_value(self) -> Column:
        """Return a predicate matching updates with a non-null value."""
        return self.is_a(UPDATE) & F.col(self.value).isNotNull()


def get_changed_keys(changes: DataFrame, layout: ChangeFeedSpec) -> DataFrame:
    """Return the distinct keys that have an insert, update or delete."""
    return (
        changes.filter(layout.is_a(INSERT, UPDATE, DELETE))
        .select(layout.key)
        .distinct()
    )


def merge_in_phases(
    base: DataFrame, changes: DataFrame, layout: ChangeFeedSpec
) -> DataFrame:
    """Apply all updates, then all deletes, then all inserts, regardless of log order.

    Inserted rows are therefore unaffected by updates and deletes. The sequence only orders a
    key's changes of the same operation; without one, the largest values take precedence.
    """
    return _apply_latest_changes(
        base, changes, layout, outlasts_insert=lambda change: F.lit(False)
    )


def replay_in_order(
    base: DataFrame, changes: DataFrame, layout: ChangeFeedSpec
) -> DataFrame:
    """Return the table that results from applying the changes one at a time, in sequence order."""
    if layout.sequence not in changes.columns:
        raise ValueError(f"an ordered replay needs the column {layout.sequence}")
    insert_seq = F.col("_insert")[layout.sequence]
    return _apply_latest_changes(
        base,
        changes,
        layout,
        outlasts_insert=lambda change: change[layout.sequence] > insert_seq,
    )


def align_changes_to_schema(
    base: DataFrame, changes: DataFrame, layout: ChangeFeedSpec
) -> DataFrame:
    """Cast the feed to the table's schema plus sequence and operation, filling missing columns with null."""
    target_types = {
        layout.sequence: "bigint",
        layout.operation: "string",
        **dict(base.dtypes),
    }
    feed_cols = set(changes.columns)
    return changes.select(
        *[
            (F.col(name) if name in feed_cols else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in target_types.items()
        ]
    )


def _get_latest_changes(
    base: DataFrame, changes: DataFrame, layout: ChangeFeedSpec
) -> DataFrame:
    def get_latest(condition: Column, *columns: str) -> Column:
        return F.max(F.when(condition, F.struct(layout.sequence, *columns)))

    return (
        align_changes_to_schema(base, changes, layout)
        .groupBy(layout.key)
        .agg(
            get_latest(
                layout.is_a(INSERT),
                *[name for name in base.columns if name != layout.key],
            ).alias("_insert"),
            get_latest(layout.sets_value(), *layout.updated_columns).alias("_update"),
            get_latest(layout.is_a(DELETE)).alias("_delete"),
        )
    )


def _apply_latest_changes(
    base: DataFrame,
    changes: DataFrame,
    layout: ChangeFeedSpec,
    outlasts_insert: Callable[[Column], Column],
) -> DataFrame:
    """Upsert each key's latest insert, then apply its latest update and delete unless the insert supersedes them."""
    is_inserted = F.col("_insert").isNotNull()

    def should_apply(change: Column) -> Column:
        return change.isNotNull() & (
            ~is_inserted | outlasts_insert(change).eqNullSafe(True)
        )

    def resolve_column(name: str) -> Column:
        if name == layout.key:
            return F.col(name)
        value = F.when(is_inserted, F.col("_insert")[name]).otherwise(F.col(name))
        if name in layout.updated_columns:
            value = F.when(
                should_apply(F.col("_update")), F.col("_update")[name]
            ).otherwise(value)
        return value.alias(name)

    return (
        base.withColumn("_stored", F.lit(True))
        .join(_get_latest_changes(base, changes, layout), layout.key, "full")
        .filter((F.col("_stored") | is_inserted) & ~should_apply(F.col("_delete")))
        .select(*map(resolve_column, base.columns))
    )
