"""Helpers for running NumPy kernels in Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.llm.arrays import split_by_cost
from wardlake.sources.files import FileSystem
from wardlake.sources.scratch import new_scratch_path

# A kernel's output columns, in schema order: Arrow arrays, NumPy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Kernels use tens of bytes of memory per byte of text, so this size keeps their working set in the CPU cache.
SLICE_BYTES = 2**20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. It may yield any number of output batches."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in kernel(batches)),
        schema,
    )


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches of whole rows, each with about ``slice_bytes`` of ``text``."""
    return map_partitions(
        rows,
        lambda batches: map(kernel, split_text_batches(batches, slice_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group as a single batch. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_execution(rows.sparkSession, schema)

    def process_group(group):
        return pa.Table.from_batches(
            [_batch(kernel(pa.concat_batches(group.to_batches())), arrow_schema)]
        )

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_text_column(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, for operators that pass all other columns through."""
    _distribute_library(spark)

    def process_batch(texts):
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in _slice_by_bytes(texts, SLICE_BYTES)]
        )

    return F.arrow_udf(process_batch, result_type)(sanitize_text())


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. Slices are never empty and exceed ``slice_bytes`` by at most one text."""
    return (
        batch[rows]
        for batch in batches
        for rows in _slice_by_bytes(batch["text"], slice_bytes)
    )


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    return split_by_cost(pc.binary_length(texts).to_numpy(), slice_bytes)


def _batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    _distribute_library(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to current and future executors, so they can import it without having it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules_to_archive(archive, resources.files("wardlake"), "wardlake")
    path = f"{new_scratch_path(spark)}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _add_modules_to_archive(
    archive: zipfile.ZipFile, directory: Traversable, name: str
) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules_to_archive(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
