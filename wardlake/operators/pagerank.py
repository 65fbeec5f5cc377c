"""Weighted PageRank with a guaranteed relative error bound for every node.

Teleport mass and the scores of dangling nodes are both distributed uniformly, so at convergence every
node's mass exceeds its inflow by the same amount. If the excesses of an estimate lie between ``low``
and ``high``, each score is within a factor of ``high / low`` of its limit. This is the convergence
criterion: it needs no fixed iteration count, and a well-mixed graph meets it in a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.relational import scalar_aggregate
from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer, pin, temporary_pins

_CONVERGENCE_CHECK_INTERVAL = 4


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    keep: Materializer = pin,
) -> DataFrame:
    """Return a ``score`` per ``node``; scores sum to 1 and have a relative error of at most ``tolerance``.

    ``edges`` must have one row per ``source`` and ``target``, both in ``nodes``, with a positive ``weight``.
    ``keep`` materializes the result.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    with temporary_pins(edges.sparkSession) as materialize_temp:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
        damped_weight = damping * F.col("weight") / F.col("total")
        transitions = materialize_temp(
            join_lookup(edges, out_weights, ["source"]).select(
                "source", "target", damped_weight.alias("share")
            )
        )

        inflows = transitions.groupBy(F.col("target").alias("node")).agg(
            F.sum("share").alias("inflow")
        )
        uniform_mass = 1 - damping
        while True:
            for _ in range(_CONVERGENCE_CHECK_INTERVAL):
                prev_inflows, inflows = inflows, _propagate_scores(
                    transitions, inflows, uniform_mass
                )
            joined_df = nodes.join(
                prev_inflows.toDF("node", "earlier"), "node", "left"
            ).join(inflows, "node", "left")
            inflows = materialize_temp(
                joined_df.fillna(0, subset=["earlier", "inflow"])
            )
            excess = uniform_mass + F.col("earlier") - F.col("inflow")
            low, high, uniform_mass = inflows.agg(
                F.min(excess), F.max(excess), F.avg(excess)
            ).first()
            if low is None or high <= low * (1 + tolerance):
                break

        mass = F.col("inflow") + uniform_mass
        return keep(
            inflows.select(
                "node", (mass / scalar_aggregate(inflows, F.sum(mass))).alias("score")
            )
        )


def _propagate_scores(
    transitions: DataFrame, inflows: DataFrame, uniform_mass: float
) -> DataFrame:
    """Distribute each node's mass (its inflow plus ``uniform_mass``) over its outgoing edges."""
    mass = uniform_mass + F.coalesce("inflow", F.lit(0.0))
    return (
        transitions.join(inflows.withColumnRenamed("node", "source"), "source", "left")
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum(F.col("share") * mass).alias("inflow"))
    )
