"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute_path(self) -> str:
        return self._files.makeQualified(self._path).toString()

    @property
    def bare_path(self) -> str:
        """The absolute path without scheme and host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._path, name))

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's files and subdirectories, non-recursively."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. The target must not exist."""
        temp_path = self._path_of(self._path, f"_draft-{uuid.uuid4().hex}")
        target = self._path_of(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def move(self, name: str, destination: Folder) -> None:
        """Move the entry ``name``, if it exists, into ``destination``.

        The destination must be an existing directory on the same file system and must not already contain ``name``.
        """
        source = self._path_of(self._path, name)
        target = self._path_of(destination._path, name)
        if self.has(name) and (
            destination.has(name) or not self._files.rename(source, target)
        ):
            raise FileExistsError(target.toString())

    def remove(self) -> None:
        """Delete the directory recursively. Use only on a uniquely named directory that the caller has just written."""
        self._files.delete(self._path, True)
