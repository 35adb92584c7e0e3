"""Utilities for reading and writing small files on Spark's configured file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

MAX_CONCURRENT_READS = 32


class HadoopFolder:
    """A directory on a Hadoop file system. Existing files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def names_in(self, name: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_texts(self, names: Sequence[str]) -> list[str]:
        """Read multiple text files concurrently to hide remote storage latency."""
        if len(names) < 2:
            return [self.read_text(name) for name in names]
        with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
            return list(pool.map(self.read_text, names))

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to `name`, which must not already exist."""
        if self.contains(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            error_class = FileExistsError if self.contains(name) else OSError
            raise error_class(f"cannot publish {self.path}/{name}")
