"""File utilities backed by the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path.getFileSystem(self._settings)

    def arrow_uri(self) -> str:
        """Return the fully qualified URI in a form that ``pyarrow.fs`` accepts on executors."""
        uri = self._system.makeQualified(self._path).toUri().toASCIIString()
        return re.sub(r"\As3[an]:", "s3:", uri)

    def literal_pattern(self) -> str:
        """Return the path with glob characters escaped so Spark's readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())

    def name(self) -> str:
        """Return the final path component."""
        return self._system.makeQualified(self._path).getName()

    def parquet_files(self) -> Iterator[tuple[int, int]]:
        """Lazily yield the byte size and row group count of each Parquet file under this path."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        listing = self._system.listFiles(self._path, True)
        while listing.hasNext():
            status = listing.next()
            if status.getLen() and status.getPath().getName().endswith(".parquet"):
                yield status.getLen(), len(
                    reader.readFooter(self._settings, status).getBlocks()
                )

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str):
        return self._new_path(self._path, name)
