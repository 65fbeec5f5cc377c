"""Append-only Parquet sink for streams that write multiple tables per micro-batch."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.sources.files import FileSystem

BATCH_COLUMNS = ("stream_id", "batch_id")


class Batch(NamedTuple):
    """Identifier for a micro-batch, made up of its stream ID and batch number."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


@dataclass(frozen=True)
class BatchLog:
    """A plain Parquet table with one ``stream_id=<stream>/batch_id=<number>`` partition per micro-batch.

    Each partition is written to a hidden staging directory and renamed when complete, so readers
    never see a partial micro-batch. Writes are idempotent: replayed micro-batches are skipped.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Write the columns in this log's schema for a micro-batch, unless it is already committed."""
        fs = FileSystem(self.spark, self.path)
        partition_path = self._folder(batch)
        if not fs.exists(partition_path):
            staging_path = f"{self.path}/_draft-{uuid4().hex}"
            df.select(*StructType.fromDDL(self.schema).names).write.parquet(
                staging_path
            )
            fs.publish(staging_path, partition_path)

    def has_batch(self, batch: Batch) -> bool:
        """Return whether the micro-batch is already committed."""
        return FileSystem(self.spark, self.path).exists(self._folder(batch))

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read one micro-batch, or all by default, including the ``stream_id`` and ``batch_id`` partition columns."""
        reader = self.spark.read.schema(
            f"{self.schema}, stream_id string, batch_id bigint"
        )
        if not FileSystem(self.spark, self.path).exists(self.path):
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            self._folder(batch) if batch else self.path
        )

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/stream_id={batch.stream}/batch_id={batch.number}"
