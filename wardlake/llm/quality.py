"""Score and filter documents by quality using ordinal regression on hashed text features.

Features are a text's distinct words and stems, plus binned text statistics hashed into the same space,
such as its uppercase, digit, symbol and repetition ratios. The model has a fixed size and is trained on a
bounded sample of rated documents. Scoring reads each text in full and requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    distinct,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    row_sums,
)
from wardlake.llm.ordinal import OrdinalModel, fit_ordinal
from wardlake.llm.tasks import Columns, map_text_column, select_id_and_text, map_texts
from wardlake.llm.words import HashedWords

JUNK, TOXIC, GOOD = 0, 1, 2

_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b".?",
    b"\n",
)
_CHARACTER_CLASS_TABLES = [
    bytes(byte in char_class for byte in range(256))
    for char_class in _CHARACTER_CLASSES
]

# Stem features let the inflected forms of a rare word share learned weights.
_STEM_BYTES = (4, 6)

# Each text statistic is a ratio between 0 and 1 and sets one indicator feature per bin edge it exceeds.
_SHAPE_BIN_EDGES = np.array(
    [0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map 0/1 ``quality`` and ``toxic`` labels to ratings (``doc_id``, ``grade``): junk, well-formed but toxic, or good."""
    well_formed_grade = F.when(F.col("toxic") == 1, TOXIC).otherwise(GOOD)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_formed_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rated: int = 10_000,
    feature_bits: int = 20,
    prior_width: float = 10.0,
) -> OrdinalModel:
    """Train a model on at most ``max_rated`` rated documents, sampled by a hash of their id.

    ``ratings`` has a ``doc_id`` and an integer ``grade`` on any scale. Ratings with nulls or no matching
    document are ignored. A document with multiple ratings gets its lowest grade, and documents are
    deduplicated by id. With fewer than two distinct grades, the model's predictions are constant.
    """
    doc_ids_df = docs.select(F.col("doc_id").cast("long"))
    sample_df = (
        ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("long"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(doc_ids_df.distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rated)
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features, offsets = extract_hashed_features(
            batch["text"], HashedWords(batch["text"]), 2**feature_bits
        )
        return (
            batch["doc_id"],
            batch["grade"],
            pa.ListArray.from_arrays(offsets, features),
        )

    rated_df = select_id_and_text(docs).join(F.broadcast(sample_df), "doc_id")
    features_df = map_texts(
        rated_df, featurize_batch, "doc_id long, grade long, features array<int>"
    )
    train_table = (
        features_df.groupBy("doc_id", "grade")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = train_table["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    offsets = counts_to_offsets(feature_lists.value_lengths().to_numpy())
    return fit_ordinal(
        features, offsets, train_table["grade"].to_numpy(), 2**feature_bits, prior_width
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``keep`` per row.

    A text is kept if its tail probability is at least ``min_probability`` and it contains a word, so null and
    empty texts are never kept. A model trained on no ratings gives a null expected grade and a probability
    of 1. Rows are scored independently, regardless of id, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_score_texts(
            batch["text"], broadcast_model.value, min_grade, min_probability
        )

    schema = "doc_id long, expected_grade double, tail_probability double, keep boolean"
    return map_texts(select_id_and_text(docs), grade_batch, schema)


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``keep``, preserving all columns."""
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def should_keep(texts: pa.Array) -> pa.Array:
        return pa.array(
            _score_texts(texts, broadcast_model.value, min_grade, min_probability)[2]
        )

    return docs.filter(map_text_column(spark, should_keep, "boolean"))


def extract_hashed_features(
    texts: pa.Array, words: HashedWords, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices below ``num_features`` (a power of two), and the row offsets."""
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    byte_lengths = np.diff(offsets)
    # Smooth the denominators so that very short texts do not produce extreme ratios.
    ratios = [
        row_sums(np.frombuffer(raw_bytes.translate(table), bool), offsets)
        / (byte_lengths + 20)
        for table in _CHARACTER_CLASS_TABLES
    ]
    for ngram_size in (1, 3):
        ngram_hashes, ngram_starts = words.grams(ngram_size)
        ngram_rows = words.text_of[ngram_starts]
        distinct_ngram_rows = (
            distinct(ngram_rows << 32 | (ngram_hashes >> 32).view(np.int64)) >> 32
        )
        repeat_counts = np.bincount(ngram_rows, minlength=len(texts)) - np.bincount(
            distinct_ngram_rows, minlength=len(texts)
        )
        ratios.append(repeat_counts / (words.counts + 5))

    bin_rows, bin_ids = np.nonzero(
        (np.column_stack(ratios)[:, :, None] > _SHAPE_BIN_EDGES).reshape(len(texts), -1)
    )
    stem_hashes, stem_word_idx = map(
        np.concatenate, zip(*map(words.stems, _STEM_BYTES))
    )
    hashes = np.concatenate(
        [words.hashes, stem_hashes, mix64(bin_ids.astype(np.uint64) + 1)]
    ).view(np.int64)
    keys = distinct(
        np.concatenate([words.text_of, words.text_of[stem_word_idx], bin_rows]) << 32
        | hashes & num_features - 1
    )
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def _score_texts(
    texts: pa.Array, model: OrdinalModel, min_grade: int, min_probability: float
) -> Columns:
    words = HashedWords(texts)
    if not len(model.grades):
        return pa.nulls(len(texts)), np.ones(len(texts)), words.counts > 0
    tail_probs = model.tails(*extract_hashed_features(texts, words, len(model.weights)))
    pass_probs = tail_probs[:, np.searchsorted(model.grades, min_grade)]
    return (
        -np.diff(tail_probs) @ model.grades,
        pass_probs,
        (pass_probs >= min_probability) & (words.counts > 0),
    )
