"""Copy-on-write upserts and merges that rewrite only the files containing the affected keys."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.changes import ChangeFeedSpec, get_changed_keys
from wardlake.operators.relational import first_per_key, null_safe_join, union_by_name
from wardlake.operators.sizing import prevent_oversized_broadcast
from wardlake.sources.batch_log import Batch
from wardlake.sources.scratch import Materializer
from wardlake.sources.tables import Partition, Table

ApplyChangesFn = Callable[[DataFrame, DataFrame, ChangeFeedSpec], DataFrame]


@dataclass(frozen=True)
class RewritePlan:
    """An uncommitted rewrite that replaces the contents of ``files`` with ``rows``."""

    table: Table
    files: set[str]
    rows: DataFrame

    def replaced_rows(self) -> DataFrame:
        return self.table.read_files(self.files)

    def partitions(self) -> set[Partition]:
        """Return the partitions affected by the rewrite."""
        return self.table.partitions_of(
            union_by_name([self.replaced_rows(), self.rows])
        )

    def outcome(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Preview the rewritten table, optionally limited to ``partitions``, which must include all affected ones."""
        unchanged_files = (
            self.table.files(
                self.table.partitions() if partitions is None else partitions
            )
            - self.files
        )
        return self.table.read_files(unchanged_files).unionByName(self.rows)

    def store(self, batch: Batch | None = None) -> None:
        self.table.rewrite_files(self.files, self.rows, batch)


def plan_changes(
    table: Table,
    changes: DataFrame,
    layout: ChangeFeedSpec,
    apply_changes: ApplyChangesFn,
    partitions: Collection[Partition] | None = None,
) -> RewritePlan:
    """Plan a merge or replay of changes onto a table.

    If given, ``partitions`` must include every partition that may contain a changed key.
    """
    files = table.resume().files_holding(get_changed_keys(changes, layout), partitions)
    return RewritePlan(
        table, files, apply_changes(table.read_files(files), changes, layout)
    )


def plan_key_replacement(
    table: Table,
    keys: DataFrame,
    new_rows: DataFrame,
    partitions: Collection[Partition] | None = None,
) -> RewritePlan:
    """Plan to delete the rows in ``partitions`` that match ``keys`` on all its columns, and insert ``new_rows``."""
    files = table.files_holding(keys, partitions)
    if not files:
        return RewritePlan(table, files, new_rows)
    retained_rows = null_safe_join(
        table.read_files(files),
        prevent_oversized_broadcast(keys),
        keys.columns,
        "left_anti",
    )
    return RewritePlan(table, files, retained_rows.unionByName(new_rows))


def plan_upsert(
    table: Table,
    incoming: DataFrame,
    key: str,
    precedence: Column,
    materialize: Materializer,
) -> RewritePlan:
    """Plan an upsert of one row per key, replacing an existing row only if the incoming ``precedence`` is lower.

    Ties keep the existing row, so redelivered rows cause no file rewrites.
    """
    incoming = materialize(incoming)
    is_new = F.col("_new")
    existing_rows = table.read_files(table.resume().files_holding(incoming.select(key)))
    matched_rows = materialize(existing_rows.join(incoming, key, "left_semi"))
    candidates = union_by_name(
        [
            matched_rows.withColumn("_new", F.lit(False)),
            incoming.withColumn("_new", F.lit(True)),
        ]
    )
    upserts = materialize(
        first_per_key(candidates, [key], [precedence, is_new])
        .filter(is_new)
        .drop("_new")
    )
    return plan_key_replacement(
        table, upserts.select(key), upserts, table.partitions_of(matched_rows)
    )
