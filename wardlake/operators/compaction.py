"""Compact small files into fewer, sorted files to enable data skipping."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import functions as F

from wardlake.sources.tables import Partition, Table

# Each task leaves one partially filled file per partition, so it must also write several full ones.
_FULL_FILES_PER_TASK = 4


def compact(
    table: Table,
    cluster_by: Sequence[str],
    rows_per_file: int,
    partitions: Collection[Partition] | None = None,
) -> None:
    """Rewrite ``partitions`` (all by default) into files of consecutive ``cluster_by`` ranges.

    A partition that fits in one file gets exactly one. Larger ones are range-partitioned across
    tasks and produce fewer than twice the minimum number of files. End ``cluster_by`` with a unique
    column so that a skewed value can span tasks. Readers see the old files until the new ones
    are complete.
    """
    if not table.partition_by:
        raise ValueError(f"the table at {table.path} has no partitions to compact")
    partition_col = F.col(table.partition_by)
    existing_df = table.resume().read(partitions)
    row_counts = dict(
        existing_df.groupBy(partition_col)
        .count()
        .select(partition_col.cast("string"), "count")
        .collect()
    )
    large_partitions = {
        name for name, row_count in row_counts.items() if row_count > rows_per_file
    }

    parallelism = table.spark.sparkContext.defaultParallelism
    repartitioned_df = existing_df.filter(
        table.within(row_counts.keys() - large_partitions)
    ).repartition(parallelism, partition_col)
    if large_partitions:
        num_tasks = max(
            1,
            sum(row_counts[name] for name in large_partitions)
            // (_FULL_FILES_PER_TASK * rows_per_file),
        )
        range_partitioned_df = existing_df.filter(
            table.within(large_partitions)
        ).repartitionByRange(num_tasks, partition_col, *cluster_by)
        repartitioned_df = repartitioned_df.unionByName(range_partitioned_df)
    sorted_df = repartitioned_df.sortWithinPartitions(partition_col, *cluster_by)
    table.rewrite(row_counts, sorted_df, arranged=True, rows_per_file=rows_per_file)
