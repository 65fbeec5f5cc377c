"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.files import FileSystem

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_scratch_root(spark)}/wardlake-{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory and return a DataFrame backed by those files.

    This truncates lineage and gives Spark accurate size statistics, so that it broadcasts the
    result only if it is small enough.
    """
    return _materialize_to_parquet(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession)
    )


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the checkpoint directory."""
    scratch_root = get_scratch_root(spark)
    return FileSystem(spark, scratch_root).temporary_folder(scratch_root)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``pin`` whose files are deleted when the ``with`` block exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{temp_dir}/{uuid4().hex}"
        )


def pins_its_steps(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make the ``pin`` keyword argument optional for a function whose first argument is a DataFrame.

    If the caller passes ``pin``, the result stays lazy. Otherwise the final result is materialized,
    and materialized intermediate results are deleted when the call returns.
    """

    @wraps(build)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        if "pin" in kwargs:
            return build(rows, *args, **kwargs)
        with temporary_pins(rows.sparkSession) as temp_materializer:
            return pin(build(rows, *args, **kwargs, pin=temp_materializer))

    return wrapper


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
