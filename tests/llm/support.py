"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df, collect_rows

_SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "wen", "zor", "bü", "da"]
VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row version owner spans start end value values gaps features score length rank ids piece shard salt "
    "digest class_id keep fingerprint block lone bucket item_id grade path"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "!!!",
    "one",
    "é" * 300,
    "a\0b 𝒸 日本語。",
    "word " * 30_000,
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(Random(seed).choices(VOCABULARY, k=num_words))


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with ``source`` and extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return create_df(spark, "doc_id long, text string", rows).withColumns(
        {"source": F.lit("web"), **extra_columns}
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, a null id and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, "no id"),
        (first_id - 1, "twice"),
        (first_id - 1, "twice"),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def read_archive_documents(archive_dir: str) -> list[tuple[int, str | None]]:
    return collect_rows(
        pq.read_table(f"{archive_dir}/documents.parquet", columns=["doc_id", "text"])
    )


def query_table(sql: str, archive_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{archive_dir}/{table_name}.parquet").create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def get_tokenizer_path(tokenizer_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    """Tokenize each text in full, without chunking, and append the EOS token id."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]
