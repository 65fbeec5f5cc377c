"""Read and write token ids in ascending ``doc_id`` order, compressed with a corpus-wide frequency table.

A token dataset consists of three Parquet tables. Spark commits them, so task retries leave no orphan files::

    frequencies/  token_id, frequency: the table shared by all blocks
    blocks/       one row per block of whole documents: their ids and lengths, and the encoded tokens (``rans``)
    shards/       shard, n_tokens: written last, so its presence marks the dataset as complete

Blocks are independent of each other and are decoded in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.arrays import to_binary_array, split_by_cost, counts_to_offsets
from wardlake.llm.rans import FrequencyTable, decode_block, encode_block
from wardlake.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    split_text_batches,
)
from wardlake.llm.tokenizing import TOKENIZING_SLICE_BYTES, SharedTokenizer

_FREQUENCY_SCHEMA = "token_id long, frequency long"
_BLOCK_SCHEMA = "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"
_SHARD_SCHEMA = "shard int, n_tokens long"

# Blocks are large and already compressed, so the writer must be able to close a row group after a few rows.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: SharedTokenizer, block_tokens: int = 2**21
) -> None:
    """Tokenize every row and write a token dataset to ``path``, which must not already exist.

    Null or empty text produces a document containing only the end token. Null ids sort first, and rows
    with duplicate ids are all written, ordered by text hash. Empty input produces an empty dataset.
    Texts are tokenized twice, to count and to encode, which is cheaper than storing uncompressed ids.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    frequencies = FrequencyTable.from_counts(
        _count_token_frequencies(texts, tokenizer)
    ).frequencies
    frequency_rows = pa.table(
        {
            "token_id": np.arange(len(frequencies)),
            "frequency": frequencies.astype(np.int64),
        }
    )
    spark.createDataFrame(frequency_rows).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = FrequencyTable(frequencies)
        shard_offset = 0
        for batch in split_text_batches(batches, TOKENIZING_SLICE_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            for rows in split_by_cost(np.diff(offsets), block_tokens):
                block = ids[offsets[rows.start] : offsets[rows.stop]]
                doc_ids = batch["doc_id"][rows].to_pylist()
                lengths = np.diff(offsets)[rows]
                yield batch["shard"][:1], [shard_offset], [len(block)], [doc_ids], [
                    lengths
                ], [encode_block(block, table)]
                shard_offset += len(block)

    sorted_texts = texts.orderBy("doc_id", F.xxhash64("text")).withColumn(
        "shard", F.spark_partition_id()
    )
    id_range = {
        "lowest_id": F.array_min("doc_ids"),
        "highest_id": F.array_max("doc_ids"),
    }
    blocks = map_partitions(sorted_texts, encode_partition, _BLOCK_SCHEMA).withColumns(
        id_range
    )
    blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    shard_totals = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_totals.coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. An inclusive ``id_range`` reads only the blocks,
    and decodes only the segments, that contain those documents. A corrupt segment fails the job.
    """
    frequency_rows = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("token_id")
    )
    frequencies = frequency_rows["frequency"].to_numpy().astype("<u8")
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .toArrow()
        .sort_by("shard")
    )
    shard_starts = dict(
        zip(
            shards["shard"].to_pylist(),
            counts_to_offsets(shards["n_tokens"].to_numpy()).tolist(),
        )
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = FrequencyTable(frequencies)
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            first, end = _find_row_range(block["doc_ids"], id_range)
            offsets = counts_to_offsets(block["lengths"])[first : end + 1]
            ids = decode_block(block["coded"], table, int(offsets[0]), int(offsets[-1]))
            starts = (
                shard_starts[block["shard"]] + block["start_in_shard"] + offsets[:-1]
            )
            yield block["doc_ids"][first:end], starts, np.diff(
                offsets
            ), to_binary_array(ids, offsets - offsets[0])

    blocks = _read_blocks(spark, path)
    if id_range:
        blocks = blocks.filter(
            (F.col("highest_id") >= id_range[0]) & (F.col("lowest_id") <= id_range[1])
        )
    return map_partitions(
        blocks, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_frequencies(
    texts: DataFrame, tokenizer: SharedTokenizer
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. The result's length is at most the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for batch in split_text_batches(batches, TOKENIZING_SLICE_BYTES):
            counts = np.bincount(
                tokenizer.encode(batch["text"])[0], minlength=len(totals)
            )
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_partitions(
        texts.select("text"), count_tokens, "token_id long, occurrences long"
    )
    token_counts = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    token_ids = token_counts["token_id"].to_numpy()
    totals = np.zeros(token_ids.max(initial=tokenizer.end_id) + 1, np.int64)
    totals[token_ids] = token_counts["occurrences"].to_numpy()
    return totals


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{_BLOCK_SCHEMA}, lowest_id long, highest_id long"
    ).parquet(f"{path}/blocks")


def _find_row_range(
    doc_ids: list[int | None], id_range: tuple[int, int] | None
) -> tuple[int, int]:
    if id_range is None:
        return 0, len(doc_ids)
    rows = [
        row
        for row, doc_id in enumerate(doc_ids)
        if doc_id is not None and id_range[0] <= doc_id <= id_range[1]
    ]
    return (rows[0], rows[-1] + 1) if rows else (0, 0)
