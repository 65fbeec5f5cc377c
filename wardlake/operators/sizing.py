"""Size estimation for broadcast join decisions. Unknown sizes are treated as too large.

Spark estimates a stored table's size from its compressed files. A broadcast first builds a hash table
in a single process, where the same rows take tens of times more space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Skip the measurement job if the estimate times this factor is still within the broadcast threshold.
_SIZE_SAFETY_FACTOR = 100

# Hash table overhead per row and per field, excluding variable-width data.
_ROW_BYTES, _FIELD_BYTES = 64, 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def would_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` based on its own size estimate."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold in memory. Runs a job if the estimate is inconclusive."""
    estimate = _estimate_size_bytes(df)
    threshold = _get_broadcast_threshold(df)
    return estimate <= threshold and (
        estimate * _SIZE_SAFETY_FACTOR <= threshold
        or _measure_size_bytes(df) <= threshold
    )


def prevent_oversized_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would broadcast ``df`` but its in-memory size exceeds the threshold."""
    return (
        df.hint("merge") if would_auto_broadcast(df) and not fits_broadcast(df) else df
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _measure_size_bytes(df: DataFrame) -> int:
    variable_width_cols = [
        F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_size = (
        F.octet_length(F.concat_ws("", *variable_width_cols))
        + _ROW_BYTES
        + _FIELD_BYTES * len(df.columns)
    )
    return df.agg(F.sum(row_size)).first()[0] or 0
