"""File and directory operations via the Hadoop FileSystem API, for any file system Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List sorted entry names, excluding hidden and marker files. A missing directory yields an empty list."""
        return sorted(self._visible_names(directory))

    def holds_data(self, directory: str) -> bool:
        """Return whether the directory contains anything other than hidden and marker files."""
        return any(self._visible_names(directory))

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to ``target_path``, which must not already exist."""
        if self.exists(target_path):
            raise FileExistsError(
                f"{target_path} already exists; is a second writer running?"
            )
        self._system.mkdirs(self._path(target_path).getParent())
        if not self._system.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"could not rename {staging_path} to {target_path}")

    def merge_into(self, staging_path: str, target_path: str) -> None:
        """Recursively move staged files into ``target_path``, preserving existing files. Safe to retry."""
        if not self.exists(target_path):
            self.publish(staging_path, target_path)
        elif self._system.isFile(self._path(target_path)):
            raise FileExistsError(
                f"{target_path} already exists; is a second writer running?"
            )
        else:
            for name in self.names_in(staging_path):
                self.merge_into(f"{staging_path}/{name}", f"{target_path}/{name}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a staging path and renaming it."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(staging_path, path)

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a temporary directory under ``parent_dir`` and delete only that directory on exit."""
        temp_dir = f"{parent_dir}/wardlake-{uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _visible_names(self, directory: str) -> Iterator[str]:
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))
