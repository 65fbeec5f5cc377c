"""Exact top-k search by inner product of integer vectors.

Queries are hash-partitioned by id into blocks, and candidates into shards. Each (block, shard) pair
is processed in one task of bounded size, so nothing is broadcast or collected. A task runs a tiled
matrix multiplication and keeps a running top-k. The per-shard results are then tree-aggregated.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
    mark_run_starts,
)
from wardlake.llm.tasks import Columns, map_groups

_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_MAX_SCORE = 2**63 - 1

# Scores are negated so that an ascending sort puts high scores first and breaks ties by id.
_PARTIAL_TOP_K_SCHEMA = (
    "query_id long, shard int, best array<struct<negated_score: long, vec_id: long>>"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with floor(scale * x) for each component x of ``embedding``.

    The vector is null if the embedding is null or has a null or non-finite component.
    """
    is_invalid = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.select("vec_id", F.when(~is_invalid, vector).alias("vector"))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    side_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller id, and a query never matches its own id. Rows with a null id, vector or component are
    dropped, and duplicate ids keep the lexicographically smallest vector. Shorter vectors are
    zero-padded. Scores are exact, but clamped to 64 bits. The result is empty if either input is empty.

    Each task holds about ``side_rows`` rows from each input, and each merge step combines up to
    ``fan_in`` partial results per query.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(-(-queries.count() // side_rows), 1)
    num_shards = max(-(-candidates.count() // side_rows), -(-parallelism // num_blocks))
    query_blocks = _filter_valid_vectors(queries).withColumns(
        {"block": _hash_partition_id(num_blocks), "is_query": F.lit(True)}
    )
    candidate_shards = _filter_valid_vectors(candidates).withColumns(
        {"shard": _hash_partition_id(num_shards), "is_query": F.lit(False)}
    )
    replicated = query_blocks.withColumn(
        "shard", _explode_partition_ids(num_shards)
    ).unionByName(
        candidate_shards.withColumn("block", _explode_partition_ids(num_blocks))
    )

    top_k_lists = map_groups(
        replicated,
        ["block", "shard"],
        partial(_search_shard, k=k),
        _PARTIAL_TOP_K_SCHEMA,
    )
    while num_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        top_k_lists = top_k_lists.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged.alias("best"))
        num_shards = -(-num_shards // fan_in)
    return top_k_lists.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.negated_score")).alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(meeting: pa.RecordBatch, k: int) -> Columns:
    width = max(pc.max(pc.list_value_length(meeting["vector"])).as_py(), 1)
    query_ids, queries = _build_vector_matrix(
        meeting.filter(meeting["is_query"]), width
    )
    vec_ids, candidates = _build_vector_matrix(
        meeting.filter(pc.invert(meeting["is_query"])), width
    )
    # Doubles are fast, and exact as long as every sum stays below 2^53. Otherwise fall back to Python integers.
    max_abs = [
        np.abs(matrix, dtype=float).max(initial=0) for matrix in (queries, candidates)
    ]
    exact_dtype = float if width * max_abs[0] * max_abs[1] < 2**53 else object
    queries, candidates = queries.astype(exact_dtype), candidates.astype(exact_dtype)

    # Each hit is an array column of (query row index, negated score, candidate id).
    hit_batches = [no_hits := np.empty((3, 0), np.int64)]
    for query_slice in _make_tile_slices(len(query_ids), _TILE_QUERIES):
        top_hits = no_hits
        for candidate_slice in _make_tile_slices(len(vec_ids), _TILE_CANDIDATES):
            tile = queries[query_slice] @ candidates[candidate_slice].T
            row_idx, col_idx = _find_top_k_candidates(tile, k + 1)
            scores = (
                tile[row_idx, col_idx].clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
            )
            hits = np.array(
                [
                    query_slice.start + row_idx,
                    -scores,
                    vec_ids[candidate_slice][col_idx],
                ]
            )
            top_hits = _select_top_k_per_query(
                np.hstack([top_hits, hits[:, hits[2] != query_ids[hits[0]]]]), k
            )
        hit_batches.append(top_hits)

    row_idx, *hits = np.hstack(hit_batches)
    entries = pa.StructArray.from_arrays(hits, ["negated_score", "vec_id"])
    top_k_lists = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_idx, minlength=len(query_ids))), entries
    )
    return query_ids, meeting["shard"][: len(query_ids)], top_k_lists


def _build_vector_matrix(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their vectors, zero-padded to ``width``."""
    ids = batch["vec_id"].to_numpy()
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[counts_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        batch["vector"].flatten().to_numpy()
    )
    order = np.argsort(ids)
    if not mark_run_starts(ids[order]).all():
        order = np.lexsort([*matrix.T[::-1], ids])
        order = order[mark_run_starts(ids[order])]
    return ids[order], matrix[order]


def _make_tile_slices(count: int, tile_size: int) -> list[slice]:
    return [slice(start, start + tile_size) for start in range(0, count, tile_size)]


def _find_top_k_candidates(tile: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices for a small superset of each row's top ``k`` scores, including ties.

    Each row is split into chunks. The k-th largest chunk maximum is a lower bound on the row's top
    ``k`` scores, so no row needs to be sorted.
    """
    width = tile.shape[1]
    num_chunks = min(4 * k, width)
    chunk_maxima = np.maximum.reduceat(
        tile, np.arange(num_chunks) * width // num_chunks, axis=1
    )
    threshold_idx = max(num_chunks - k, 0)
    return np.divmod(
        np.flatnonzero(
            tile
            >= np.partition(chunk_maxima, threshold_idx, axis=1)[:, threshold_idx, None]
        ),
        width,
    )


def _select_top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    hits = hits[:, np.lexsort(hits[::-1])]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]
