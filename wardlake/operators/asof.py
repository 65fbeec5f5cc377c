"""As-of join: match the nearest earlier or later row with the same key.

Both sides are unioned into one ordered scan, which avoids a per-key Cartesian product.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.times import to_microseconds, shift_timestamp
from wardlake.operators.ordered import scan_in_order
from wardlake.operators.relational import scalar_aggregate, union_by_name
from wardlake.operators.skew import HOT_KEY_THRESHOLD
from wardlake.sources.scratch import Materializer


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    direction: Literal["previous", "following"],
    tolerance: timedelta,
    pin: Materializer,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per distinct ``keys`` and non-null ``time_col`` in ``probes``, with its ``match``.

    ``match`` is a struct of the candidate's timestamp and other non-key columns, or null if there is
    no candidate within ``tolerance``. Both bounds are inclusive and null keys never match. Timestamp
    ties resolve to the largest struct for "previous" and the smallest for "following".
    """
    value_cols = [name for name in candidates.columns if name not in (*keys, time_col)]
    distinct_probes = pin(probes.select(*keys, time_col).distinct()).filter(
        F.col(time_col).isNotNull()
    )
    time_bounds = scalar_aggregate(
        distinct_probes, shift_timestamp(F.min(time_col), -tolerance)
    ), scalar_aggregate(distinct_probes, shift_timestamp(F.max(time_col), tolerance))
    candidates_in_range = pin(
        candidates.dropna(subset=list(keys)).filter(
            F.col(time_col).between(*time_bounds)
        )
    )
    candidate_structs = candidates_in_range.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_offer")
    )
    is_probe = F.col("_offer").isNull()
    # On equal timestamps, a probe must sort after candidates for "previous" and before them for "following".
    combined_df = union_by_name([distinct_probes, candidate_structs]).withColumn(
        "_turn", is_probe if direction == "previous" else ~is_probe
    )
    scan_kwargs = {direction: {"match": F.col("_offer")}}
    scanned_df = scan_in_order(
        combined_df,
        keys,
        [time_col, "_turn", "_offer"],
        **scan_kwargs,
        hot_rows=hot_rows,
        pin=pin,
    )
    gap_micros = F.abs(
        F.unix_micros(F.col("match")[time_col]) - F.unix_micros(time_col)
    )
    valid_match = F.when(gap_micros <= to_microseconds(tolerance), F.col("match"))
    return scanned_df.filter(is_probe).select(
        *keys, time_col, valid_match.alias("match")
    )
