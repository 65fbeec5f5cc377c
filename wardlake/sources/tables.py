"""Tables stored as plain Parquet directories, compatible with any Parquet reader or writer.

Overwriting a directory in place destroys the table if the job fails midway or reads from the same
directory. Writes are therefore staged next to the table, and the new files are swapped in only
once they are complete::

    silver/encounters/event_date=2025-03-01/part-*.parquet    table data only
    silver/_loads/encounters/pending/new/...                  staged files awaiting commit
    silver/_loads/encounters/<load>/old/...                   files replaced by this load

The next job completes any interrupted commit. Replaced files are retained indefinitely but are
not needed to read the table. Only one writer per table is supported at a time.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone
from functools import cached_property
from itertools import groupby
from posixpath import basename, dirname, join
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.operators.relational import null_safe_join
from wardlake.operators.sizing import prevent_oversized_broadcast
from wardlake.sources.batch_log import Batch
from wardlake.sources.files import FileSystem

# A partition value as a string, or None for the null partition.
Partition = str | None

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Spark writes no files for an empty partitioned table, so readers need a placeholder to infer the schema.
_PLACEHOLDER_FILE = "no-rows.parquet"


class Table:
    """A Parquet table. Set ``small_partitions`` for aggregates whose partitions always fit in one task."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        small_partitions: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.small_partitions = small_partitions
        self._loads = join(dirname(self.path), "_loads", basename(self.path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table, inferring the partition column from its directory names."""
        partition_cols = [
            name.partition("=")[0]
            for name in FileSystem(spark, path).names_in(path)
            if "=" in name
        ]
        return cls(spark, path, partition_cols[0] if partition_cols else None)

    def exists(self) -> bool:
        return self._files.holds_data(self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, restricting file listing to ``partitions`` if given.

        The DataFrame is valid only until the next write to the table.
        """
        return self.read_files(
            [""] if partitions is None else self._folders_of(partitions)
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files or directories, relative to the table root."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[join(self.path, name) for name in files]).select(
            *self.schema.names
        )

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist."""
        if not self.resume().exists():
            with self._files.temporary_folder(self._loads) as staging_dir:
                self._write_placeholder(schema, staging_dir, self.path)
            self.schema = schema
        return self

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, arranged: bool = False
    ) -> Table:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Set ``arranged`` to skip the shuffle when each task already holds only a few table partitions.
        """
        self.resume()._load(
            self._files.names_in(self.path),
            rows if arranged else self._spread(rows),
            batch,
        )
        self.schema = rows.schema
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` without rewriting existing files."""
        self.resume().rewrite((), rows, batch)

    def rewrite(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        batch: Batch | None = None,
        arranged: bool = False,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Rows belonging to other partitions are appended."""
        aligned_df = rows.select(*self.schema.names)
        self._load(
            self._folders_of(partitions),
            aligned_df if arranged else self._spread(aligned_df),
            batch,
            rows_per_file,
        )

    def rewrite_files(
        self, files: Collection[str], rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace ``files`` with ``rows``, dropping any partition left without files."""
        replaced_paths = []
        for folder, group in groupby(sorted(files), dirname):
            partition_files = list(group)
            is_full_partition = folder and len(partition_files) == len(
                self._files.names_in(join(self.path, folder))
            )
            replaced_paths += [folder] if is_full_partition else partition_files
        self._load(replaced_paths, self._spread(rows.select(*self.schema.names)), batch)

    def resume(self) -> Table:
        """Complete any pending commit. Jobs that modify the table call this before reading it."""
        pending_dir = join(self._loads, "pending")
        if self._files.exists(pending_dir):
            load_id, *replaced_paths = self._files.read_text(
                join(pending_dir, "replaces")
            ).split("\n")
            for name in replaced_paths:
                if not self._files.exists(join(pending_dir, "old", name)):
                    self._files.publish(
                        join(self.path, name), join(pending_dir, "old", name)
                    )
            self._files.merge_into(join(pending_dir, "new"), self.path)
            self._files.publish(pending_dir, join(self._loads, load_id))
        return self

    def has_batch(self, batch: Batch) -> bool:
        """Return whether a micro-batch is already committed, which can happen when it is replayed."""
        return self.resume()._files.exists(join(self._loads, str(batch)))

    def partitions(self) -> set[Partition]:
        """Return the table's non-empty partitions."""
        return {
            _parse_partition_value(name)
            for name in self._files.names_in(self.path)
            if "=" in name
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows``."""
        values_df = (
            rows.select(self.partition_by)
            .distinct()
            .select(F.col(self.partition_by).cast("string"))
        )
        return {value for (value,) in values_df.collect()}

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate on the partition column that matches ``partitions``."""
        partition_col = F.col(self.partition_by)
        predicate = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return predicate | partition_col.isNull() if None in partitions else predicate

    def files(self, partitions: Collection[Partition] | None = None) -> set[str]:
        """Return data file paths relative to the table root."""
        return set(map(self._relative, self.read(partitions).inputFiles()))

    def files_holding(
        self, keys_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> set[str]:
        """Return the files containing any key in ``keys_df``, scanning only the key columns."""
        if partitions is not None and not self._folders_of(partitions):
            return set()
        existing_df = self.read(partitions).select(
            *keys_df.columns, "_metadata.file_path"
        )
        matched_files_df = (
            null_safe_join(
                existing_df,
                prevent_oversized_broadcast(keys_df),
                keys_df.columns,
                "left_semi",
            )
            .select("file_path")
            .distinct()
        )
        return {self._relative(uri) for (uri,) in matched_files_df.collect()}

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @cached_property
    def schema(self) -> StructType:
        """The schema last written by this instance, falling back to the one Spark infers."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        df = self.spark.read.parquet(self.path)
        # Spark cannot infer that the partition column is a date if only the null partition exists.
        void_cols = [name for name, dtype in df.dtypes if dtype == "void"]
        return df.withColumns(
            {name: F.col(name).cast("date") for name in void_cols}
        ).schema

    def _relative(self, uri: str) -> str:
        return unquote("/".join(uri.split("/")[-2 if self.partition_by else -1 :]))

    def _folders_of(self, partitions: Collection[Partition]) -> list[str]:
        names = self._files.names_in(self.path) if partitions else []
        return [
            name
            for name in names
            if "=" in name and _parse_partition_value(name) in partitions
        ]

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Shuffle by the partition column to avoid writing one file per task for every date."""
        if not self.partition_by:
            return rows
        if self.small_partitions:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        # Unlike repartition, rebalance lets Spark split a skewed date partition across tasks.
        return rows.hint("rebalance", self.partition_by)

    def _load(
        self,
        replaced_paths: list[str],
        rows: DataFrame,
        batch: Batch | None,
        rows_per_file: int | None = None,
    ) -> None:
        fs = self._files
        load_id = (
            str(batch)
            if batch
            else f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        with fs.temporary_folder(self._loads) as staging_dir:
            output_dir = join(staging_dir, "new")
            writer = (
                rows.write.option("maxRecordsPerFile", rows_per_file)
                if rows_per_file
                else rows.write
            )
            writer.parquet(output_dir, partitionBy=self.partition_by)
            if fs.holds_data(output_dir):
                if fs.exists(join(self.path, _PLACEHOLDER_FILE)):
                    replaced_paths = sorted({*replaced_paths, _PLACEHOLDER_FILE})
            elif set(fs.names_in(self.path)) <= set(replaced_paths):
                self._write_placeholder(rows.schema, staging_dir, output_dir)
            fs.write_text(
                join(staging_dir, "replaces"), "\n".join([load_id, *replaced_paths])
            )
            fs.publish(staging_dir, join(self._loads, "pending"))
        self.resume()

    def _write_placeholder(
        self, schema: StructType, staging_dir: str, target_dir: str
    ) -> None:
        placeholder_dir = join(staging_dir, "blank")
        self.spark.read.schema(schema).parquet().write.parquet(placeholder_dir)
        self._files.publish(
            join(placeholder_dir, self._files.names_in(placeholder_dir)[0]),
            join(target_dir, _PLACEHOLDER_FILE),
        )


def _parse_partition_value(dir_name: str) -> Partition:
    value = dir_name.partition("=")[2]
    return None if value == _NULL_PARTITION_VALUE else unquote(value)
