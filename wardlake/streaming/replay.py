"""Replay an archived table through a streaming job, one delivery at a time.

This backfills a live table using the same code that will maintain it. The job is stopped midway
and restarted from its checkpoint, so a replay also exercises recovery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.sources.files import FileSystem
from wardlake.sources.scratch import temporary_folder
from wardlake.streaming.batches import READY_SUFFIX

NUM_DELIVERIES = 3


def assign_deliveries_by_time(
    df: DataFrame, time_col: Column | str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery numbers by bucketing ``df`` into consecutive time ranges with roughly equal row counts."""
    epoch_micros = F.unix_micros(time_col)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        df.agg(F.percentile_approx(epoch_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        (F.when(epoch_micros > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )


def assign_deliveries_unordered(
    df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery numbers by row hash, ignoring row order."""
    return F.pmod(F.hash(*df.columns), F.lit(num_deliveries))


def parse_delivery_number(delivery_name: Column | str) -> Column:
    """Extract the delivery number from the name of a replayed delivery."""
    return F.substring_index(delivery_name, "_", -1).cast("int")


def replay(
    df: DataFrame,
    delivery_col: Column,
    job: Callable[..., StreamingQuery],
    *job_args: object,
) -> None:
    """Stream ``df`` through ``job(stream_df, *job_args, checkpoint)``, one delivery at a time in ``delivery_col`` order."""
    with _DeliveryWriter.staging(
        df.withColumn("delivery", delivery_col), "parquet"
    ) as writer:
        stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
            writer.inbox, recursiveFileLookup=True
        )
        for delivery_numbers in writer.halves():
            query = job(stream_df, *job_args, writer.checkpoint)
            try:
                for delivery_number in delivery_numbers:
                    writer.send(delivery_number)
                    query.processAllAvailable()
                # A trigger that was already listing files when the last delivery arrived may have missed it.
                query.processAllAvailable()
            finally:
                query.stop()


def replay_deliveries(
    df: DataFrame,
    columns: Sequence[str],
    delivery_col: Column,
    job: Callable[..., StreamingQuery],
    root: str,
) -> None:
    """Write ``columns`` as JSON Lines deliveries and process them with ``job(spark, inbox, root, checkpoint)``.

    The job runs twice, each time with a backlog of half the deliveries, so it must split them into
    separate micro-batches itself.
    """
    with _DeliveryWriter.staging(
        df.select(*columns, delivery_col.alias("delivery")), "json"
    ) as writer:
        for delivery_numbers in writer.halves():
            for delivery_number in delivery_numbers:
                writer.files.write_text(
                    f"{writer.send(delivery_number)}{READY_SUFFIX}", "ready"
                )
            job(
                df.sparkSession,
                writer.inbox,
                root,
                writer.checkpoint,
                availableNow=True,
            ).awaitTermination()


class _DeliveryWriter:
    """Stages deliveries in parallel as directories of files, then moves each into the inbox as a unit."""

    def __init__(self, fs: FileSystem, base_dir: str) -> None:
        self.files = fs
        self.staged = f"{base_dir}/staged"
        self.inbox = f"{base_dir}/inbox"
        self.checkpoint = f"{base_dir}/checkpoint"

    @classmethod
    @contextmanager
    def staging(cls, df: DataFrame, file_format: str) -> Iterator[_DeliveryWriter]:
        with temporary_folder(df.sparkSession) as temp_dir:
            writer = cls(FileSystem(df.sparkSession, temp_dir), temp_dir)
            df.write.save(writer.staged, file_format, partitionBy="delivery")
            writer.files.make_folder(writer.inbox)
            yield writer

    def halves(self) -> tuple[list[int], list[int]]:
        delivery_numbers = sorted(
            int(name.removeprefix("delivery="))
            for name in self.files.names_in(self.staged)
        )
        midpoint = (len(delivery_numbers) + 1) // 2
        return delivery_numbers[:midpoint], delivery_numbers[midpoint:]

    def send(self, delivery_number: int) -> str:
        target_dir = f"{self.inbox}/delivery_{delivery_number}"
        self.files.publish(f"{self.staged}/delivery={delivery_number}", target_dir)
        return target_dir
