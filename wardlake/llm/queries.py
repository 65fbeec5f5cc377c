"""Queries that run each corpus operator on an archive's full tables with production settings.

An archive is a directory containing ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, where
needed, ``embeddings.parquet``, ``labels.parquet`` and ``benchmark.parquet``. The queries return digests
instead of texts and token ids, so results are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import (
    decontamination,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    token_files,
    top_k,
)
from wardlake.llm.ordinal import OrdinalModel
from wardlake.llm.personal_spans import RULE_BASED_KINDS
from wardlake.llm.tokenizing import SharedTokenizer
from wardlake.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, archive_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{archive_dir}/{table_name}.parquet")


def license_matches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find every license text or notice in the documents, with its span and match coverage."""
    return licenses.scan_licenses(read_table(spark, archive_dir, "documents"))


def archive_grader(spark: SparkSession, archive_dir: str) -> OrdinalModel:
    """Train a quality model on the archive's labelled documents."""
    ratings = quality.grades_from_labels(read_table(spark, archive_dir, "labels"))
    return quality.train_quality_model(
        read_table(spark, archive_dir, "documents"), ratings
    )


def document_grades(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being neither junk nor toxic, and keep flag."""
    return quality.grade_documents(
        read_table(spark, archive_dir, "documents"), archive_grader(spark, archive_dir)
    )


def near_duplicate_classes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a 0.8 threshold on five-word shingles."""
    return near_duplicates.compute_similarity_classes(
        read_table(spark, archive_dir, "documents")
    )


def repeated_passages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    return repeats.remove_duplicate_substrings(
        read_table(spark, archive_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    return decontamination.split_answers(read_table(spark, archive_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and how closely it matches."""
    docs = read_table(spark, archive_dir, "documents")
    return decontamination.build_contamination_report(
        docs, benchmark_items(spark, archive_dir)
    )


def nearest_embeddings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantize(read_table(spark, archive_dir, "embeddings"))
    return top_k.exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_documents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_table(spark, archive_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, _tokenizer(docs.sparkSession, tokenizer_dir, "word_bpe_49k.json", 0)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_tokens(
    spark: SparkSession, archive_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's position, length and checksum."""
    output_dir = new_scratch_path(spark)
    tokenizer = _tokenizer(spark, tokenizer_dir, "byte_bpe_50k.json", 2)
    token_files.write_token_files(
        read_table(spark, archive_dir, "documents"), output_dir, tokenizer
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _tokenizer(
    spark: SparkSession, tokenizer_dir: str | None, filename: str, eos_id: int
) -> SharedTokenizer:
    return SharedTokenizer.from_file(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename),
        eos_id,
    )
