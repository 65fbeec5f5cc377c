"""Skew-resistant lag, lead and running totals per key.

A plain window sorts all rows of a key in one task. Here the rows of hot keys are range-partitioned
into equal-sized slices, regardless of how they cluster in time. Each slice is aggregated, and a window
over those aggregates produces two boundary rows per slice that hold the state before and after it.
Every other key is a single slice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.operators.relational import null_safe_join, union_by_name
from wardlake.operators.skew import HOT_KEY_THRESHOLD, find_hot_keys
from wardlake.sources.scratch import Materializer, pins_its_steps

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 4

_BEFORE, _DATA, _AFTER = range(3)


@pins_its_steps
def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    hot_rows: int = HOT_KEY_THRESHOLD,
    pin: Materializer,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, which must be unique per key.

    Each mapping pairs output column names with input expressions: ``previous`` and
    ``following`` take the nearest non-null value in an earlier or a later row, and ``running``
    sums through the current row. ``rows`` is read several times, so materialize it if it is expensive.
    """
    previous, following, running = previous or {}, following or {}, running or {}

    def build_window_columns(
        window: WindowSpec, sum_frame_end: int = Window.currentRow
    ) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        sum_frame = window.rowsBetween(Window.unboundedPreceding, sum_frame_end)
        return {
            **{
                name: F.last(name, ignorenulls=True).over(preceding_frame)
                for name in previous
            },
            **{
                name: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                for name in following
            },
            **{name: F.sum(name).over(sum_frame) for name in running},
        }

    def sort_key_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(*order))

    hot_keys = pin(find_hot_keys(rows, keys, hot_rows))
    num_tasks = math.ceil(
        sum(size for (size,) in hot_keys.select("_size").collect()) / hot_rows
    )
    rows = rows.withColumns({**previous, **following, **running})
    if not num_tasks:
        return rows.withColumns(
            build_window_columns(Window.partitionBy(*keys).orderBy(*order))
        )

    hot_keys = F.broadcast(hot_keys)
    sliced_df = pin(
        _assign_range_slices(
            null_safe_join(rows, hot_keys, keys, "left_semi"),
            [*keys, *order],
            num_tasks,
        )
    )
    boundary_rows = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *[
                F.max_by(name, sort_key_if_not_null(name)).alias(name)
                for name in previous
            ],
            *[
                F.min_by(name, sort_key_if_not_null(name)).alias(name)
                for name in following
            ],
            *[F.sum(name).alias(name) for name in running],
        )
        .withColumns(
            build_window_columns(
                Window.partitionBy(*keys).orderBy("_slice"), sum_frame_end=-1
            )
        )
        .withColumn("_role", F.explode(F.lit([_BEFORE, _AFTER])))
    )
    data_rows = union_by_name(
        [null_safe_join(rows, hot_keys, keys, "left_anti"), sliced_df]
    ).withColumn("_role", F.lit(_DATA))
    return (
        union_by_name([data_rows, boundary_rows])
        .withColumns(
            build_window_columns(
                Window.partitionBy(*keys, "_slice").orderBy("_role", *order)
            )
        )
        .filter(F.col("_role") == _DATA)
        .drop("_slice", "_role")
    )


def _assign_range_slices(
    df: DataFrame, order: Sequence[str], num_tasks: int
) -> DataFrame:
    """Add an ascending ``_slice`` ID. Range bounds are resampled on every evaluation, so materialize the result."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned_df = df.repartitionByRange(
        _SLICES_PER_TASK * min(num_tasks, shuffle_partitions), *order
    )
    return range_partitioned_df.withColumn("_slice", F.spark_partition_id())
