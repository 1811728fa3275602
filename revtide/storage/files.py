"""File operations on any file system that Spark can access (local, HDFS, object stores)."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def children(self, prefix: str) -> list[str]:
        """Return sorted entry names starting with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def count_children(self) -> int:
        """Count this folder's entries, excluding the hidden ones that Spark skips."""
        return len(self._files.globStatus(self._path.suffix("/[^_.]*")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not publish {self}")

    @contextmanager
    def create(self) -> Iterator[Callable[[bytes], None]]:
        """Create a new file and yield a function that appends bytes to it."""
        stream = self._files.create(self._path, False)
        try:
            yield lambda data: stream.write(bytearray(data))
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
