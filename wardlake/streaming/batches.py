"""Helpers for processing micro-batches with exactly-once results across restarts.

Jobs accept arbitrarily late messages, so none uses a watermark. Per-key state lives in a ``KeyLog``,
in Spark's state store, or in the job's own table when a key's date identifies its partition. Table
loads are named after their micro-batch so that replays can be detected.

Every job accepts the same ``**trigger`` options as ``DataStreamWriter.trigger``, such as
``availableNow=True`` or ``processingTime="30 seconds"``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.times import utc_date
from wardlake.operators.relational import null_safe_join
from wardlake.operators.upsert import plan_key_replacement
from wardlake.sources.batch_log import Batch
from wardlake.sources.scratch import temporary_pins
from wardlake.sources.tables import Partition, Table

Trigger = str | bool

READY_SUFFIX = ".ready"


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    **trigger: Trigger,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows, saving progress in ``checkpoint``.

    For stateful streams, ``handler`` must consume all rows exactly once, even in a replayed micro-batch.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(rows, Batch(query_id, batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def for_each_delivery(
    spark: SparkSession,
    inbox: str,
    handler: Callable[[str, Batch], None],
    checkpoint: str,
    **trigger: Trigger,
) -> StreamingQuery:
    """Call ``handler`` with the path of one complete delivery per micro-batch, oldest first, regardless of backlog.

    A delivery is either a single ``NAME.json`` file or a ``NAME`` directory of any number of files. The
    sender marks a directory as complete by writing a non-empty ``NAME.ready`` marker file next to it.
    """
    file_stream_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", 1)
        .load(f"{inbox}/*{{.json,{READY_SUFFIX}}}")
    )

    def process_batch(files_df: DataFrame, batch: Batch) -> None:
        for (path,) in files_df.collect():
            handler(path.removesuffix(READY_SUFFIX), batch)

    return for_each_batch(
        file_stream_df.select("path"), process_batch, checkpoint, **trigger
    )


def maintain_summary(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    checkpoint: str,
    affected: Callable[[DataFrame], Collection[Partition]] | None = None,
    **trigger: Trigger,
) -> StreamingQuery:
    """Incrementally maintain a mergeable aggregate, recomputing only the ``keys`` in each micro-batch.

    Each micro-batch is aggregated with ``summarise``. The result of ``merge(existing_df, updates_df)``
    then replaces the existing rows for those keys in the partitions returned by ``affected``. These
    default to, and must include, every partition in which ``updates_df`` has rows.
    """
    table.create(summarise(stream_df).schema)

    def merge_batch(rows: DataFrame, batch: Batch) -> None:
        with temporary_pins(table.spark) as materialize:
            updates_df = materialize(summarise(rows))
            if not table.has_batch(batch) and (
                partitions := (affected or table.partitions_of)(updates_df)
            ):
                updated_keys_df = updates_df.select(*keys)
                existing_df = null_safe_join(
                    table.read(partitions), updated_keys_df, keys, "left_semi"
                )
                plan_key_replacement(
                    table, updated_keys_df, merge(existing_df, updates_df), partitions
                ).store(batch)

    return for_each_batch(stream_df, merge_batch, checkpoint, **trigger)


def get_spanned_dates(
    rows: DataFrame, start_time: Column, end_time: Column
) -> set[str]:
    """Return the UTC dates covered by any row's interval from ``start_time`` to ``end_time``, inclusive."""
    epoch_days = F.explode(
        F.sequence(
            *[F.unix_date(utc_date(timestamp)) for timestamp in (start_time, end_time)]
        )
    )
    dates_df = (
        rows.select(epoch_days.alias("day"))
        .distinct()
        .select(F.date_from_unix_date("day").cast("string"))
    )
    return {date for (date,) in dates_df.collect()}


def report_batch(batch: Batch, summary: str) -> None:
    """Print a micro-batch summary to stderr."""
    print(f"micro-batch {batch.number}: {summary}", file=sys.stderr, flush=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple table writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
