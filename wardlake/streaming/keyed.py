"""Per-key stream state that lets a micro-batch locate the existing rows for its keys.

A table partitioned by date but updated by key would otherwise need a full scan for every micro-batch.
To avoid this, an index from keys to date partitions is stored with the checkpoint. Keys never expire,
so the index is written to Parquet and queried with joins rather than held as state on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.operators.changes import DELETE, INSERT, ChangeFeedSpec
from wardlake.operators.relational import first_per_key, null_safe_join, union_by_name
from wardlake.operators.sizing import prevent_oversized_broadcast
from wardlake.operators.upsert import RewritePlan, plan_key_replacement
from wardlake.sources.batch_log import BATCH_COLUMNS, Batch, BatchLog
from wardlake.sources.scratch import Materializer
from wardlake.sources.tables import Table

# Key sets up to this size are also pushed down to the Parquet reader so it can skip non-matching pages.
_SMALL_KEY_SET_LIMIT = 200

# Sentinel batch for the state that predates a log's first micro-batch.
_BOOTSTRAP_BATCH = Batch("before", -1)


@dataclass(frozen=True)
class KeyLog:
    """A single stream's log of per-key entries in ``folder``. Each micro-batch must call ``add`` before any lookup.

    Every ``compact_every`` micro-batches, the entries are compacted with ``condense`` into a new segment
    directory to limit the number of files a lookup opens. Older segments are not read again.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    schema: StructType
    condense: Callable[[DataFrame], DataFrame] = (
        lambda entries_df: entries_df.distinct()
    )
    compact_every: int = 100

    def begin_with(self, load_entries: Callable[[], DataFrame]) -> KeyLog:
        """Bootstrap the log with its initial entries. ``load_entries`` is called only on the first start."""
        self._begin(0, load_entries)
        return self

    def add(self, entries_df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch's entries unless they have already been written."""
        segment = batch.number // self.compact_every
        if segment:
            self._begin(
                segment,
                lambda: self.condense(
                    self._part(segment - 1).read().drop(*BATCH_COLUMNS)
                ),
            )
        self._write(segment, entries_df, batch)

    def earlier(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the entries logged before ``batch`` for the keys in ``df``.

        Materialize ``df`` first, as it is read several times.
        """
        entries_df = (
            self._part(batch.number // self.compact_every)
            .read()
            .filter(F.col("batch_id") < batch.number)
        )
        keys_df = df.select(*self.keys)
        leading_key = F.col(self.keys[0])
        if (
            len(collected_keys := keys_df.take(_SMALL_KEY_SET_LIMIT + 1))
            <= _SMALL_KEY_SET_LIMIT
        ):
            entries_df = entries_df.filter(
                leading_key.isin({key[0] for key in collected_keys} - {None})
                | leading_key.isNull()
            )
        return null_safe_join(
            entries_df.drop(*BATCH_COLUMNS),
            prevent_oversized_broadcast(keys_df),
            self.keys,
            "left_semi",
        )

    def _part(self, segment: int) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{segment}", self.schema.toDDL())

    def _begin(self, segment: int, load_entries: Callable[[], DataFrame]) -> None:
        if not self._part(segment).has_batch(_BOOTSTRAP_BATCH):
            self._write(segment, load_entries(), _BOOTSTRAP_BATCH)

    def _write(self, segment: int, entries_df: DataFrame, batch: Batch) -> None:
        self._part(segment).append(
            entries_df.select(*self.schema.names).sortWithinPartitions(*self.keys),
            batch,
        )


def open_partition_index(table: Table, keys: Sequence[str], checkpoint: str) -> KeyLog:
    """Open the index of partitions that may contain each key, bootstrapping it from the table on the first start."""
    schema = StructType([table.schema[name] for name in (*keys, table.partition_by)])
    return KeyLog(table.spark, f"{checkpoint}/homes", keys, schema).begin_with(
        table.read
    )


def build_upsert_revision(
    table: Table,
    updates_df: DataFrame,
    partition_index: KeyLog,
    sort_key: Column,
    batch: Batch,
    materialize: Materializer,
) -> RewritePlan:
    """Plan the upsert of a micro-batch, where ``updates_df`` has one row per key.

    An incoming row replaces the existing row only if its ``sort_key`` is lower. Only previously seen
    keys are looked up, so new keys are appended without reading the table.
    """
    updates_df = materialize(updates_df)
    keys = partition_index.keys
    is_new = F.col("_new")
    partition_index.add(updates_df, batch)
    seen_keys_df = materialize(partition_index.earlier(updates_df, batch))
    if not (partitions := table.partitions_of(seen_keys_df)):
        return RewritePlan(table, set(), updates_df)

    combined_df = union_by_name(
        [
            table.read(partitions).withColumn("_new", F.lit(False)),
            updates_df.withColumn("_new", F.lit(True)),
        ]
    )
    candidates_df = null_safe_join(
        combined_df,
        prevent_oversized_broadcast(seen_keys_df.select(*keys)),
        keys,
        "left_semi",
    )
    resolved_df = materialize(
        first_per_key(candidates_df, keys, [sort_key, is_new]).select(*keys, is_new)
    )
    upserts_df = null_safe_join(
        updates_df,
        prevent_oversized_broadcast(resolved_df.filter(~is_new).select(*keys)),
        keys,
        "left_anti",
    )
    return plan_key_replacement(
        table, resolved_df.filter(is_new).select(*keys), upserts_df, partitions
    )


def deciding_changes(changes: DataFrame, layout: ChangeFeedSpec) -> DataFrame:
    """Return the latest insert, update and delete per key. Older changes can no longer affect the final state."""
    effective_df = changes.filter(layout.is_a(INSERT, DELETE) | layout.sets_value())
    tiebreaker_cols = changes.drop(
        layout.key, layout.operation, layout.sequence
    ).columns
    return first_per_key(
        effective_df,
        [layout.key, layout.operation],
        [*map(F.desc, (layout.sequence, *tiebreaker_cols))],
    )
