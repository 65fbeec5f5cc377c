"""Find a column's frequent values (heavy hitters) without shuffling all its distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return non-null values found in at least ``min_support`` of the rows, with exact ``rows`` and ``total_rows``.

    A frequent-items sketch yields at most 2 / ``min_support`` candidates, which bounds the broadcast,
    and has no false negatives. A second pass counts them and puts all other rows in a single group.
    """
    sketch = df.stat.freqItems([column], min_support / 2)
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("_candidate"))
    value_count = F.struct(
        F.col("_candidate").alias(column), F.col("count").alias("rows")
    )
    return (
        df.join(F.broadcast(candidates), F.col(column) == F.col("_candidate"), "left")
        .groupBy("_candidate")
        .count()
        .agg(
            F.collect_list(value_count).alias("counted"),
            F.sum("count").alias("total_rows"),
        )
        .select(F.inline("counted"), "total_rows")
        .filter(
            F.col(column).isNotNull()
            & (F.col("rows") / F.col("total_rows") >= min_support)
        )
    )
