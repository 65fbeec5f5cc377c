"""Pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the archive containing the labels and the
benchmark, and processes the full output of the previous stage. All but the last preserve the input schema.

The first stage drops texts that are null, empty or contain no words. The second keeps one row per id.
Rows with a null id are never treated as duplicates. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import queries
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.near_duplicates import drop_near_duplicates
from wardlake.llm.personal_data import redact_personal_data, train_detector
from wardlake.llm.quality import filter_by_quality
from wardlake.llm.starter_examples import starter_annotations
from wardlake.sources.scratch import pin, temporary_pins


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words and those a classifier trained on the archive's labels rates low quality or toxic."""
    return filter_by_quality(docs, queries.archive_grader(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each similarity class."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the archive's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.benchmark_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = redact_personal_data(docs, train_detector(starter_annotations(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into chunks and pack them into 2,048-token sequences. Null text is treated as empty."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the archive's documents, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_pins(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pin(final_stage(spark, docs, sf_dir))
