"""Exact substring deduplication of a corpus using a distributed suffix array.

1. Suffixes start at anchors (see ``suffixes``). A suffix with a unique prefix cannot match any other,
   so counting prefix hashes filters out most of the text before sorting.
2. The remaining suffixes are range-partitioned by prefix, using splitters sampled from them.
3. Each bucket sorts its suffixes with multikey quicksort and finds duplicates by longest common prefix.
4. Hot prefixes that fill several buckets are salted across them. Each of those buckets emits one
   representative per distinct window, and the representatives are then compared across buckets.

Sampling and prefix hashing only affect performance: the result is the same as comparing all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_spans,
    mix64,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from wardlake.llm.suffixes import (
    Anchors,
    choose_anchors,
    find_duplicate_windows,
    get_prefix_length,
    find_marked_runs,
    merge_spans,
)
from wardlake.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    get_shuffle_partitions,
    split_text_batches,
)
from wardlake.sources.scratch import pin, temporary_pins

# Rows share this join key only if they have the same id and text, in which case their results are identical.
_KEY_COLUMNS = ["owner", "version"]
_SPAN_SCHEMA = "owner long, version int, start int, end int, content binary"
_SUFFIX_SCHEMA = f"{_SPAN_SCHEMA}, before int, straddles boolean, bucket int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"

_CONTEXT_BATCH_SIZE = 8192
_SAMPLED_TEXTS_PER_PARTITION = 64
_SAMPLED_SUFFIXES_PER_BUCKET = 32


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the ``kept`` bytes and the maximal ``removed`` spans for each row.
    All occurrences are removed, and a span may split a multi-byte character. Matches never cross
    documents, and null text is treated as empty. Every row is a separate document, even if its id is
    null or not unique, so repeated rows count as duplicates. Other columns are ignored. Each task
    sorts about ``bucket_suffixes`` suffixes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("owner"),
        F.hash(text).alias("version"),
        text.alias("text"),
    )
    with_singletons = texts.join(
        pin(_find_singleton_anchors(texts, width)), _KEY_COLUMNS, "left"
    )
    splitters = _sample_bucket_boundaries(
        with_singletons, docs.count(), width, bucket_suffixes
    )

    suffixes = map_partitions(
        with_singletons,
        partial(_partition_suffixes, splitters=splitters, width=width),
        _SUFFIX_SCHEMA,
    )
    buckets = suffixes.repartitionById(len(splitters) + 1, "bucket")
    spans = map_partitions(
        buckets, partial(_find_duplicates_in_bucket, width=width), _SPAN_SCHEMA
    )
    if not mark_run_starts(splitters).all():
        spans = _find_cross_bucket_duplicates(spans, width)

    spans_by_text = spans.groupBy(*_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return map_texts(
        texts.join(spans_by_text, _KEY_COLUMNS, "left"), _remove_spans, _RESULT_SCHEMA
    )


def _find_singleton_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's anchors whose prefix occurs only once.

    Finding these instead of the repeated anchors avoids a join on hot keys.
    """

    def count_prefix_hashes(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        anchors = choose_anchors(data, offsets, width)
        prefix_hashes = hash_spans(
            data, anchors.positions, anchors.positions + get_prefix_length(width)
        )
        prefix_hashes, first_indices, counts = np.unique(
            prefix_hashes, return_index=True, return_counts=True
        )
        rows, positions, _, _ = anchors.take(first_indices)
        return (
            prefix_hashes.view(np.int64),
            counts,
            *_keys(batch, rows),
            positions - offsets[rows],
        )

    prefix_counts = (
        map_texts(
            texts,
            count_prefix_hashes,
            "lead long, occurrences int, owner long, version int, position int",
        )
        .groupBy("lead")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            *(F.min(name).alias(name) for name in (*_KEY_COLUMNS, "position")),
        )
    )
    return (
        prefix_counts.filter(F.col("occurrences") == 1)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_list("position").alias("lone"))
    )


def _sample_bucket_boundaries(
    texts: DataFrame, n_rows: int, width: int, bucket_suffixes: int
) -> np.ndarray:
    """Return the splitters: the lower-bound prefix of every bucket except the first.

    The sample scales with the corpus, so bucket size stays stable even with few shuffle partitions.
    """
    spark = texts.sparkSession
    prefix_length = get_prefix_length(width)
    max_stride = bucket_suffixes // _SAMPLED_SUFFIXES_PER_BUCKET
    stride = max(
        min(
            n_rows // (_SAMPLED_TEXTS_PER_PARTITION * get_shuffle_partitions(spark)),
            max_stride,
        ),
        1,
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            for anchors, _, _ in _deduplicate_contexts(batch, data, offsets, width):
                yield _gather_byte_ranges(
                    data, anchors.positions, anchors.positions + prefix_length
                ), _hash_anchors(batch, anchors, offsets)

    sampled_texts = texts.filter(F.pmod(F.xxhash64(*_KEY_COLUMNS), F.lit(stride)) == 0)
    with temporary_pins(spark) as pin_temporarily:
        prefixes = pin_temporarily(
            map_partitions(sampled_texts, extract_prefixes, "lead binary, lot long")
        )
        n_suffixes = prefixes.count()
        n_buckets = max(
            -(-n_suffixes * stride // bucket_suffixes), get_shuffle_partitions(spark)
        )
        subsample = prefixes.filter(
            F.col("lot")
            % max(n_suffixes // (_SAMPLED_SUFFIXES_PER_BUCKET * n_buckets), 1)
            == 0
        )
        sorted_prefixes = np.sort(
            flatten_bytes(subsample.select("lead").toArrow()["lead"].combine_chunks())[
                0
            ].view(f"S{prefix_length}")
        )
    n_buckets = max(
        min(n_buckets, 2 * len(sorted_prefixes) // _SAMPLED_SUFFIXES_PER_BUCKET), 1
    )
    return sorted_prefixes[np.arange(1, n_buckets) * len(sorted_prefixes) // n_buckets]


def _deduplicate_contexts(
    batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[Anchors, pa.Array, Anchors]]:
    """Drop singleton anchors and deduplicate the remaining contexts before the shuffle.

    For each chunk, yields one anchor per distinct context, those contexts, and all anchors with a duplicate context.
    """
    anchors = choose_anchors(data, offsets, width)
    singletons = (
        offsets[pc.list_parent_indices(batch["lone"]).to_numpy()]
        + batch["lone"].flatten().to_numpy()
    )
    anchors = anchors.take(~np.isin(anchors.positions, singletons))
    for chunk_start in range(0, len(anchors.positions), _CONTEXT_BATCH_SIZE):
        chunk = anchors.take(slice(chunk_start, chunk_start + _CONTEXT_BATCH_SIZE))
        contexts = _gather_byte_ranges(
            data, chunk.starts, chunk.ends
        ).dictionary_encode()
        context_ids = contexts.indices.to_numpy()
        _, first_indices, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        yield chunk.take(first_indices), contexts.dictionary, chunk.take(
            counts[context_ids] > 1
        )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], splitters: np.ndarray, width: int
) -> Iterator[Columns]:
    """Assign each suffix to a bucket. Spans already known to be duplicates are emitted with null content."""
    for batch in split_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        for anchors, contexts, duplicates in _deduplicate_contexts(
            batch, data, offsets, width
        ):
            prefixes = (
                data[anchors.positions[:, None] + np.arange(splitters.itemsize)]
                .view(splitters.dtype)
                .ravel()
            )
            first_bucket = np.searchsorted(splitters, prefixes)
            n_salts = np.maximum(
                np.searchsorted(splitters, prefixes, side="right") - first_bucket, 1
            )
            bucket_ids = first_bucket + _hash_anchors(batch, anchors, offsets) % n_salts
            spans = _to_relative_spans(
                batch, offsets, anchors.texts, anchors.starts, anchors.ends
            )
            yield *spans, contexts, anchors.positions - anchors.starts, n_salts > 1, bucket_ids

            rows, starts, ends = merge_spans(
                duplicates.texts, duplicates.starts, duplicates.ends
            )
            nulls = pa.nulls(len(rows))
            hash_bucket_ids = mix64(starts.view(np.uint64)) % (len(splitters) + 1)
            yield *_to_relative_spans(
                batch, offsets, rows, starts, ends
            ), nulls, nulls, nulls, hash_bucket_ids


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Yield confirmed duplicate spans with null content, and cross-bucket candidates with their content."""
    buffered = []
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).columns[:5]
        buffered.append(batch.filter(batch["content"].is_valid()))
    if not sum(map(len, buffered)):
        return
    bucket = pa.concat_batches(buffered)
    data, offsets = flatten_bytes(bucket["content"])
    context_starts = bucket["start"].to_numpy()
    is_duplicate, is_representative = find_duplicate_windows(
        data, offsets, bucket["before"].to_numpy(), width
    )

    rows, starts, ends = find_marked_runs(is_duplicate, width)
    yield *_keys(bucket, rows), context_starts[rows] + starts, context_starts[
        rows
    ] + ends, pa.nulls(len(rows))
    rows, starts, ends = find_marked_runs(
        is_representative & bucket["straddles"].to_numpy(zero_copy_only=False)[:, None],
        width,
    )
    content = _gather_byte_ranges(data, offsets[rows] + starts, offsets[rows] + ends)
    yield *_keys(bucket, rows), context_starts[rows] + starts, context_starts[
        rows
    ] + ends, content


def _find_cross_bucket_duplicates(spans: DataFrame, width: int) -> DataFrame:
    """Keep confirmed duplicates and windows emitted by multiple buckets. A bucket emits each window at most once."""
    shifts = F.explode_outer(F.sequence(F.lit(0), F.length("content") - width))
    start = F.col("start") + F.col("shift")
    windows = spans.withColumn("shift", shifts).select(
        *_KEY_COLUMNS,
        F.coalesce(start, "start").alias("start"),
        F.coalesce(start + width, "end").alias("end"),
        F.unhex(F.sha2(F.substring("content", F.col("shift") + 1, width), 256)).alias(
            "digest"
        ),
    )
    is_confirmed = F.col("digest").isNull()
    by_digest = Window.partitionBy(
        "digest", F.when(is_confirmed, F.xxhash64(*_KEY_COLUMNS, "start"))
    )
    return windows.withColumn(
        "repeats", is_confirmed | (F.count("*").over(by_digest) > 1)
    ).filter("repeats")


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    rows = pc.list_parent_indices(batch["spans"]).to_numpy()
    starts, ends = (
        offsets[rows] + bound.to_numpy() for bound in batch["spans"].flatten().flatten()
    )
    rows, starts, ends = merge_spans(rows, starts, ends)

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        to_binary_array(
            kept_bytes, offsets - counts_to_offsets(ends - starts)[span_offsets]
        ),
        pa.ListArray.from_arrays(span_offsets, removed_spans),
    )


def _keys(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [batch[name].take(rows) for name in _KEY_COLUMNS]


def _to_relative_spans(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    return *_keys(batch, rows), starts - offsets[rows], ends - offsets[rows]


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], counts_to_offsets(ends - starts)
    )


def _hash_anchors(
    batch: pa.RecordBatch, anchors: Anchors, offsets: np.ndarray
) -> np.ndarray:
    """Return a pseudorandom hash for each anchor that is deterministic across task retries."""
    doc_hashes = mix64(batch["owner"].to_numpy()[anchors.texts].view(np.uint64))
    return (
        mix64(doc_hashes + (anchors.positions - offsets[anchors.texts]).view(np.uint64))
        >> 1
    ).view(np.int64)
