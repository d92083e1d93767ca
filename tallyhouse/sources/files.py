"""File utilities for any file system Spark is configured to use: HDFS, an object store or local disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
"""File stream options. By default, Spark silently ignores files over a week older than the newest file it has seen."""


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Pre-existing files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        self._files.mkdirs(self._at(target).getParent())
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)
