"""Connected components by randomised contraction.

In each iteration every node finds its neighbour with the lowest hash. Its representative (``leader``)
is that neighbour or that neighbour's own choice, whichever hashes lower. Edges are then contracted
onto the representatives. A star converges in one iteration, a path of n nodes in about log n, and
finished components drop out. Based on Boegeholz, Brand and Todor, "In-database connected component
analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer, pin, temporary_pins


def connected_components(edges: DataFrame, keep: Materializer = pin) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component`` (the smallest
    node in it) and the component's ``size``. Self-loops are ignored. ``keep`` materializes the result.
    """
    with temporary_pins(edges.sparkSession) as materialize_temp:
        remaining_edges = materialize_temp(
            edges.filter(F.col("a") != F.col("b")).select("a", "b")
        )
        levels: list[DataFrame] = []
        while not levels or not remaining_edges.isEmpty():
            min_neighbours = materialize_temp(
                _find_min_rank_neighbours(remaining_edges, seed=len(levels))
            )
            representatives = materialize_temp(
                _choose_representatives(min_neighbours, seed=len(levels))
            )
            remaining_edges = materialize_temp(
                _contract_edges(remaining_edges, representatives)
            )
            levels.append(representatives)

        roots = levels.pop()
        for representatives in reversed(levels):
            roots = materialize_temp(_compress_paths(representatives, roots))
        component_stats = roots.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return keep(join_lookup(roots, component_stats, ["leader"]).drop("leader"))


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("pick"))
        for src, dst in ("ab", "ba")
    ]
    neighbours = edges.select(F.inline(F.array(*directions)))
    return neighbours.groupBy("node").agg(
        F.min(_hash_rank("pick", seed))["id"].alias("pick")
    )


def _choose_representatives(min_neighbours: DataFrame, seed: int) -> DataFrame:
    representative = F.least(_hash_rank("pick", seed), _hash_rank("next", seed))["id"]
    return join_lookup(
        min_neighbours, min_neighbours.toDF("pick", "next"), ["pick"]
    ).select("node", representative.alias("leader"))


def _hash_rank(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("id")
    )


def _compress_paths(representatives: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each representative with its own representative in ``roots``, if it has one."""
    next_hop = roots.select(
        F.col("node").alias("leader"), F.col("leader").alias("next")
    )
    joined_df = join_lookup(representatives, next_hop, ["leader"], "left")
    return joined_df.select("node", F.coalesce("next", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = join_lookup(edges, representatives.toDF(end, f"{end}_leader"), [end])
    endpoint_cols = ("a_leader", "b_leader")
    return (
        edges.filter(F.col("a_leader") != F.col("b_leader"))
        .select(
            F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
        )
        .distinct()
    )
