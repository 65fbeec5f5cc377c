"""Hot key detection and salted joins that avoid straggler tasks on skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream relies on its partitioning. That rules out joins to or before an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.relational import null_safe_join, scalar_aggregate
from wardlake.operators.sizing import fits_broadcast, would_auto_broadcast

HOT_KEY_THRESHOLD = 50_000

# A key is hot only if it has more than 1/_PARTS of all rows. This guarantees fewer than _PARTS hot keys and
# fewer than 2 * _PARTS salts, while no other key exceeds one task's share of an even split into _PARTS tasks.
_PARTS = 100_000


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return hot keys with more than ``threshold`` rows, with their row count (``_size``) and salt count (``_salts``).

    The result is small enough to broadcast.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    num_salts = F.ceil(
        F.col("_size")
        / F.greatest(
            scalar_aggregate(key_counts, F.sum("_size")) / _PARTS, F.lit(threshold)
        )
    )
    return key_counts.withColumn("_salts", num_salts.cast("int")).filter(
        F.col("_salts") > 1
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with one row per key.

    The lookup is broadcast if its in-memory size fits the session's broadcast threshold. Otherwise hot keys
    are salted, and only their lookup rows are replicated. The salt is a hash of the row and its input
    partition ID, which also spreads exact duplicates and is deterministic across task retries.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    hot_keys = F.broadcast(find_hot_keys(df, keys, hot_rows).drop("_size"))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return null_safe_join(side, hot_keys, keys, "left").select(
            *side.columns, salt.alias("_salt")
        )

    salted_df = add_salt(
        df, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if would_auto_broadcast(lookup):
        # With no hot keys, Spark replans the join and would broadcast the lookup based on its file size.
        salted_lookup = salted_lookup.hint("merge")
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
