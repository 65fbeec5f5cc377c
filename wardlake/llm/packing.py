"""Pack documents into training sequences, splitting only documents that exceed the sequence capacity.

Only the length histogram, at most ``capacity`` rows, is collected to the driver. The plan built from
it (``packing_plan``) maps the n-th piece of each length to a position, so each piece can look up its
placement by rank. The packing is global and independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)
from wardlake.llm.packing_plan import SequencePlacement, plan_packing
from wardlake.llm.tasks import Columns, select_id_and_text, map_partitions, map_texts
from wardlake.llm.tokenizing import TOKENIZING_SLICE_BYTES, SharedTokenizer
from wardlake.sources.scratch import pin, temporary_pins

SEQUENCE_CAPACITY = 2048


def tokenize_and_split(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each row and split it into pieces of ``capacity`` tokens; the last piece may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one piece containing only the EOS token.
    Each row is treated as a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.encode(batch["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        row_idx = counts_to_row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        bounds = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
        return (
            batch["doc_id"].take(row_idx),
            piece_idx,
            piece_idx * capacity,
            np.diff(bounds),
            to_binary_array(ids, bounds),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_id_and_text(docs), split_batch, schema, TOKENIZING_SLICE_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    groups: int = 512,
    small_piece_ratio: float = 0.125,
    num_salts: int = 1024,
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Raises ``ValueError`` unless every ``length`` in ``pieces`` is between 1 and ``capacity``. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Offsets are contiguous,
    duplicate rows are placed separately, and empty input gives empty output. Rounding wastes about one
    sequence in ``groups``. Rows of each length are ranked in ``num_salts`` salted buckets to mitigate skew,
    since full-length pieces make up a large fraction of any corpus.
    """
    spark = pieces.sparkSession
    payload = F.struct(
        *(pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns)
    )
    salt = F.pmod(F.xxhash64(payload), F.lit(num_salts))
    with temporary_pins(spark) as pin_temporarily:
        salted_df = pin_temporarily(
            pieces.select(
                F.col("length").cast("long"), salt.alias("salt"), payload.alias("row")
            )
        )
        bucket_counts_df = pin_temporarily(
            salted_df.groupBy("length", "salt").agg(F.count("*").alias("pieces"))
        )
        plan = sorted(
            plan_packing(
                _build_length_histogram(bucket_counts_df, capacity),
                capacity,
                groups,
                small_piece_ratio,
            )
        )
        return pin(
            _place(_rank_within_length(salted_df, bucket_counts_df), plan).select(
                "row.*", "sequence_id", "offset"
            )
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_length_histogram(
    bucket_counts_df: DataFrame, capacity: int
) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(
        bucket_counts_df.groupBy(valid_length).agg(F.sum("pieces")).collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(salted_df: DataFrame, bucket_counts_df: DataFrame) -> DataFrame:
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("pieces")
    bucket_offsets_df = bucket_counts_df.select(
        "length", "salt", preceding_count.alias("first")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    return salted_df.join(bucket_offsets_df, ["length", "salt"]).select(
        "row", "length", (F.col("first") + rank_in_bucket).alias("rank")
    )


def _place(ranked_df: DataFrame, plan: list[SequencePlacement]) -> DataFrame:
    """Look up each piece's sequence and offset in ``plan``, which must be sorted by length."""
    broadcast_plan = ranked_df.sparkSession.sparkContext.broadcast(
        np.array(plan, np.int64).reshape(-1, len(SequencePlacement._fields))
    )

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lengths, first_sequences, sequence_counts, per_sequence, offsets = (
            broadcast_plan.value.T
        )
        entry_starts = counts_to_offsets(sequence_counts * per_sequence)
        for batch in batches:
            global_rank = (
                entry_starts[np.searchsorted(lengths, batch["length"].to_numpy())]
                + batch["rank"].to_numpy()
            )
            entry_idx = np.searchsorted(entry_starts, global_rank, side="right") - 1
            sequence_idx, slot = np.divmod(
                global_rank - entry_starts[entry_idx], per_sequence[entry_idx]
            )
            yield batch["row"], first_sequences[entry_idx] + sequence_idx, offsets[
                entry_idx
            ] + slot * lengths[entry_idx]

    return map_partitions(
        ranked_df,
        assign_positions,
        f"{ranked_df.select('row').schema.toDDL()}, sequence_id long, offset long",
    )
