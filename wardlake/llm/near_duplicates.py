"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest with exact verification.

1. Documents with identical shingle sets are exact duplicates, represented by the one with the smallest id.
2. The paths of the distinct sets are sorted, so the leaves under each trie node are contiguous.
   The prefix is shortened until the target recall is met (``LshForest.prefix_length``).
3. Sets that share a node are candidates. Candidate pairs are never materialized: each set is assigned to one
   bounded-size block, and two blocks that share a node form a tile, compared in one task. Each pair is in one tile.
4. Each tile computes exact similarities and emits a count of links (similar pairs) and one edge per linked set.

Exact duplicates therefore add no comparisons. A cluster of n distinct but similar texts needs O(n^2)
comparisons, distributed over tiles, to count its links. Deduplication needs only the connected components, so it
first connects large clusters with a ring of tiles and then skips sets already known to be connected.

All results identify documents by ``doc_id``. Rows with a null id are not compared, and for duplicate ids the
text with the smallest hash is used. Null text is treated as empty. See ``build_shingle_sets`` for very short texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.minhash import (
    LEVELS,
    LshForest,
    compute_jaccard_matrix,
    compute_set_digests,
    compare_path_levels,
    build_shingle_sets,
)
from wardlake.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
    map_texts,
    sanitize_text,
)
from wardlake.operators.components import connected_components
from wardlake.operators.relational import null_safe_join
from wardlake.sources.scratch import Materializer, pin, temporary_pins

SETS_PER_BLOCK = 256
_SHINGLES_PER_BLOCK = 400_000

# Nodes that fill more than this many blocks are hot enough to justify a separate pass.
_HOT_NODE_BLOCKS = 8

_PROBE_COLUMNS = ("doc_id", "version", "copies")


def compute_similarity_classes(
    docs: DataFrame, forest: LshForest = LshForest(), block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts other documents with similarity of at least ``forest.threshold``, including exact duplicates.
    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``.
    """
    with temporary_pins(docs.sparkSession) as materialize:
        search = _LshSearch(docs, forest, block_sets, materialize)
        edges = search.edges(search.candidate_visits())
        components = connected_components(edges, materialize).select(
            F.col("node").alias("doc_id"), "component"
        )
        link_counts = edges.groupBy(F.col("a").alias("doc_id")).agg(
            F.sum("links").alias("links")
        )
        set_classes = search.sets.join(
            link_counts.join(components, "doc_id"), "doc_id", "left"
        ).select(
            "digest",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        return pin(
            search.members.join(materialize(set_classes), "digest").select(
                "doc_id", "class_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each class, plus all rows with a null id, preserving all columns."""
    join_keys = ["doc_id", "version"]
    with temporary_pins(docs.sparkSession) as materialize:
        search = _LshSearch(docs, forest, block_sets, materialize)
        duplicates = connected_components(
            search.connecting_edges(), materialize
        ).filter(F.col("node") != F.col("component"))
        representatives = pin(
            search.sets.join(
                duplicates, F.col("doc_id") == F.col("node"), "left_anti"
            ).select(*join_keys)
        )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(sanitize_text()), F.struct("*")
    ).toDF(*join_keys, "row")
    deduplicated = (
        keyed_docs.join(representatives.hint("merge"), join_keys, "left_semi")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def find_similar_pairs(
    docs: DataFrame, forest: LshForest = LshForest(), block_sets: int = SETS_PER_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct shingle sets (``a`` < ``b``, ``jaccard``) and a mapping from
    ``doc_id`` to ``set_id``. Each set is identified by its smallest ``doc_id``.
    """
    with temporary_pins(docs.sparkSession) as materialize:
        search = _LshSearch(docs, forest, block_sets, materialize)
        pairs = search.in_tiles(
            search.candidate_visits(), _list_links, "a long, b long, jaccard double"
        )
        doc_to_set = search.members.join(
            search.sets.select("digest", F.col("doc_id").alias("set_id")), "digest"
        )
        return pin(pairs), pin(doc_to_set.select("doc_id", "set_id"))


class _LshSearch:
    """LSH search over a corpus. A probe (or visit) is a set with its ``block`` and the blocks to compare it to (``others``).

    Both ``node`` and the blocking key ``home`` can be heavily skewed. Their aggregates are materialized before
    being joined back, because adaptive query execution does not otherwise split the skewed join partition.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: LshForest,
        block_sets: int,
        materialize: Materializer,
    ) -> None:
        self._docs = docs
        self._forest = forest
        self._block_sets = block_sets
        self._hold = materialize
        self.members, self.sets = _build_sketches(docs, forest, materialize)
        self._leaves = materialize(
            _find_candidate_leaves(
                self.sets,
                forest,
                forest.prefix_length(_sample_prefix_histogram(self.sets, forest)),
            )
        )
        nodes = self._leaves.groupBy("node").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("leaves")
        )
        self._nodes = materialize(nodes.filter(F.col("leaves") > 1))

    def candidate_visits(self, known_components: DataFrame | None = None) -> DataFrame:
        """Build probes for all sets that share a node, skipping pairs already connected in ``known_components``."""
        # Use the smallest candidate id as the blocking key, so similar sets tend to share blocks.
        candidates = (
            self._leaves.join(self._nodes, "node")
            .groupBy("doc_id")
            .agg(F.min("first").alias("home"), F.collect_list("node").alias("nodes"))
        )
        if known_components is None:
            candidates = candidates.withColumn("component", F.lit(None).cast("long"))
        else:
            blocking_key = F.when(
                F.col("component").isNotNull(), F.xxhash64("component")
            ).otherwise(F.col("home"))
            candidates = candidates.join(known_components, "doc_id", "left").withColumn(
                "home", blocking_key
            )
        block_assignments = self._in_blocks(candidates).select(
            *_PROBE_COLUMNS, "block", "component", F.explode("nodes").alias("node")
        )

        unconnected_blocks = F.filter(
            "blocks",
            lambda other: ~(other.component == F.col("component")).eqNullSafe(True),
        )
        probe_targets = self._hold(
            block_assignments.groupBy("node")
            .agg(
                F.sort_array(F.collect_set(F.struct("block", "component"))).alias(
                    "blocks"
                )
            )
            .withColumn("component", F.explode(F.array_distinct("blocks.component")))
            .select("node", "component", unconnected_blocks["block"].alias("others"))
        )
        target_blocks = F.array_distinct(F.flatten(F.collect_set("others"))).alias(
            "others"
        )
        return (
            null_safe_join(block_assignments, probe_targets, ["node", "component"])
            .groupBy(*_PROBE_COLUMNS, "block")
            .agg(target_blocks)
        )

    def connecting_edges(self) -> DataFrame:
        """Return enough edges to connect each class, avoiding all-pairs comparison within large clusters."""
        hot_nodes = self._nodes.filter(
            F.col("leaves") > _HOT_NODE_BLOCKS * self._block_sets
        )
        if hot_nodes.isEmpty():
            return self.edges(self.candidate_visits())
        ring_edges = self.edges(self._ring_visits(hot_nodes))
        large_components = connected_components(ring_edges, self._hold).filter(
            F.col("size") > self._block_sets
        )
        known_components = large_components.select(
            F.col("node").alias("doc_id"), "component"
        )
        return ring_edges.union(self.edges(self.candidate_visits(known_components)))

    def edges(self, probes: DataFrame) -> DataFrame:
        """Return one row per tile and linked set ``a``, with a connected set ``b`` and the tile's ``links`` count for ``a``."""
        return self._hold(
            self.in_tiles(probes, _summarize_links, "a long, b long, links long")
        )

    def in_tiles(
        self, probes: DataFrame, kernel: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Replicate each set's text to its tiles and apply ``kernel``. Tiles are range partitioned as their sizes vary widely."""
        # Force a sort-merge join: block lists compress so well that their on-disk size underestimates a broadcast.
        tiles = (
            _select_versioned_texts(self._docs)
            .join(self._hold(probes).hint("merge"), ["doc_id", "version"])
            .dropDuplicates(["doc_id"])
            .select(
                "doc_id", "copies", "text", "block", F.explode("others").alias("other")
            )
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .repartitionByRange("low", "high")
        )
        return map_groups(
            tiles, ["low", "high"], partial(kernel, forest=self._forest), schema
        )

    def _ring_visits(self, hot_nodes: DataFrame) -> DataFrame:
        """Cluster hot nodes that share a set, and pair each block with only the previous and next block in its cluster."""
        members = self._hold(
            self._leaves.join(hot_nodes, "node")
            .groupBy("doc_id")
            .agg(F.min("node").alias("node"), F.collect_list("node").alias("nodes"))
        )
        node_edges = members.select(
            F.col("node").alias("a"), F.explode("nodes").alias("b")
        ).distinct()
        clustered_sets = members.join(
            connected_components(node_edges, self._hold), "node", "left"
        )
        block_assignments = self._in_blocks(
            clustered_sets.select(
                "doc_id", F.coalesce("component", "node").alias("home")
            )
        )
        adjacent_blocks = F.array_distinct(
            F.array(_block_key(further=-1), _block_key(further=1))
        )
        return block_assignments.select(
            *_PROBE_COLUMNS, "block", adjacent_blocks.alias("others")
        )

    def _in_blocks(self, keyed_sets: DataFrame) -> DataFrame:
        """Hash the sets of each ``home`` key into as many ``blocks`` as their set and shingle counts require."""
        sets_with_sizes = self._hold(
            keyed_sets.join(self.sets.select(*_PROBE_COLUMNS, "shingles"), "doc_id")
        )
        num_blocks = F.ceil(
            F.greatest(
                F.count("*") / self._block_sets, F.sum("shingles") / _SHINGLES_PER_BLOCK
            )
        )
        block_counts = self._hold(
            sets_with_sizes.groupBy("home").agg(num_blocks.alias("blocks"))
        )
        return self._hold(
            sets_with_sizes.join(block_counts, "home").withColumn("block", _block_key())
        )


def _block_key(further: int = 0) -> Column:
    return F.xxhash64("home", F.pmod(F.hash("doc_id").cast("long") + further, "blocks"))


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    return (
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("version", F.xxhash64("text"))
    )


def _build_sketches(
    docs: DataFrame, forest: LshForest, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return documents with their set digest, and distinct sets with their smallest id, document count and paths."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], forest.shingle_words)
        paths = pa.FixedSizeListArray.from_arrays(
            forest.paths(shingles, offsets).ravel(), forest.trees + 1
        )
        return (
            batch["doc_id"],
            batch["version"],
            compute_set_digests(shingles, offsets),
            np.diff(offsets),
            paths,
        )

    schema = (
        "doc_id long, version long, digest binary, shingles long, paths array<long>"
    )
    min_version = F.min(F.struct("version", "digest", "shingles", "paths")).alias(
        "least"
    )
    sketches = map_texts(_select_versioned_texts(docs), sketch_batch, schema)
    members = materialize(
        sketches.groupBy("doc_id").agg(min_version).select("doc_id", "least.*")
    )
    representative = F.min(F.struct("doc_id", "version", "shingles", "paths")).alias(
        "first"
    )
    shingle_sets = members.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    return members, materialize(shingle_sets.select("digest", "first.*", "copies"))


def _sample_prefix_histogram(
    shingle_sets: DataFrame, forest: LshForest
) -> dict[int, int]:
    """Count similar adjacent pairs in the held-out tree by their longest common prefix in the other trees."""

    def count_prefix_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            paths = (
                batch["paths"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), forest.trees + 1)[:, 1:]
            )
            level_matches = compare_path_levels(paths[:-1], paths[1:])
            similar_pairs = level_matches[
                level_matches.mean(axis=(1, 2)) >= forest.threshold
            ]
            yield np.unique(
                np.logical_and.accumulate(similar_pairs, axis=2)
                .sum(axis=2)
                .max(axis=1),
                return_counts=True,
            )

    sorted_paths = shingle_sets.orderBy(F.col("paths")[0], "doc_id").select("paths")
    counts = map_partitions(
        sorted_paths, count_prefix_lengths, "shared int, links long"
    )
    return dict(counts.groupBy("shared").agg(F.sum("links")).collect())


def _find_candidate_leaves(
    shingle_sets: DataFrame, forest: LshForest, prefix_length: int
) -> DataFrame:
    """Scan the sorted tries and keep each ``doc_id`` whose ``node`` at depth ``prefix_length`` may have another leaf."""

    def filter_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes = batch["path"].to_numpy() >> 8 * (LEVELS - prefix_length)
            # A node may span batch boundaries, so always keep the first and last leaf of a batch.
            same_node = np.concatenate([[True], nodes[1:] == nodes[:-1], [True]])
            is_candidate = same_node[:-1] | same_node[1:]
            yield nodes[is_candidate], batch["doc_id"].filter(is_candidate)

    leaves = shingle_sets.select(
        F.explode(F.slice("paths", 2, forest.trees)).alias("path"), "doc_id"
    )
    return map_partitions(
        leaves.orderBy("path", "doc_id"), filter_leaves, "node long, doc_id long"
    )


def _verify_candidate_pairs(tile: pa.RecordBatch, forest: LshForest) -> np.ndarray:
    """Return the Jaccard matrix, with 0 for pairs that are below the threshold or do not belong to this tile."""
    similarity = compute_jaccard_matrix(
        *build_shingle_sets(tile["text"], forest.shingle_words)
    )
    in_tile = tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()
    return similarity * (in_tile & (similarity >= forest.threshold))


def _list_links(tile: pa.RecordBatch, forest: LshForest) -> Columns:
    ids = tile["doc_id"].to_numpy()
    similarity = _verify_candidate_pairs(tile, forest)
    a, b = np.nonzero(similarity * (ids[:, None] < ids))
    return ids[a], ids[b], similarity[a, b]


def _summarize_links(tile: pa.RecordBatch, forest: LshForest) -> Columns:
    """Return each linked set's id, the smallest id in its component within the tile, and its linked document count."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    adjacency = _verify_candidate_pairs(tile, forest) > 0
    roots, previous_roots = np.arange(len(ids)), None
    while not np.array_equal(roots, previous_roots):
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        previous_roots = roots
        roots = min_roots[min_roots]
    link_counts = adjacency @ tile["copies"].to_numpy()
    return (
        ids[link_counts > 0],
        ids[roots][link_counts > 0],
        link_counts[link_counts > 0],
    )
