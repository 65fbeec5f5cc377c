"""Exact quantiles per group without sorting or collecting a whole group.

The first pass builds a fine-grained histogram and finds the bin containing each target rank. The
second pass ranks only the distinct values in those bins. Both use map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.ordered import scan_in_order
from wardlake.operators.relational import null_safe_join
from wardlake.sources.scratch import Materializer, pins_its_steps

# Bins are about 0.4% wide, so the whole range of doubles has fewer than 400,000 of them.
_BINS_PER_LOG_UNIT = 256


@pins_its_steps
def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    *,
    pin: Materializer,
) -> DataFrame:
    """Return one row per group that has non-null values, with one quantile column per name in ``fractions``.

    Quantile q of n non-null, finite values is the value at ascending rank ceil(q * n).
    """
    value_col = F.col(value)
    row_count = F.col("count")
    target_rank = F.col("_rank")
    bin_index = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT
    )
    binned_df = rows.select(*keys, value, bin_index.alias("_bin"))

    # Use decimals so that floating-point error cannot push a product such as 0.07 * 100 up to the next rank.
    quantile_specs = [
        F.struct(F.lit(name).alias("_name"), F.lit(Decimal(str(q))).alias("_q"))
        for name, q in fractions.items()
    ]
    window = Window.partitionBy(*keys)
    target_bins = pin(
        binned_df.groupBy(*keys, "_bin")
        .agg(F.count(value_col).alias("count"))
        .withColumns(
            {
                "_total": F.sum(row_count).over(window),
                "_below": F.sum(row_count).over(window.orderBy("_bin")) - row_count,
            }
        )
        .select("*", F.inline(F.array(*quantile_specs)))
        .withColumn(
            "_rank",
            F.greatest(F.ceil(F.col("_q") * F.col("_total")), F.lit(1))
            - F.col("_below"),
        )
        .filter(target_rank.between(1, row_count))
        .select(*keys, "_bin", "_name", target_rank.cast("bigint"))
    )

    candidates = (
        null_safe_join(binned_df, target_bins, [*keys, "_bin"])
        .groupBy(*keys, "_name", "_rank", value)
        .count()
    )
    ranked_df = scan_in_order(
        pin(candidates),
        [*keys, "_name"],
        [value],
        running={"_reached": row_count},
        pin=pin,
    )
    return (
        ranked_df.filter(F.col("_reached") >= target_rank)
        .groupBy(*keys)
        .agg(
            *[
                F.min(F.when(F.col("_name") == name, value_col)).alias(name)
                for name in fractions
            ]
        )
    )
