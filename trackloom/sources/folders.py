"""Directory listing and small JSON file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def contains(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path, including its scheme, is under this folder."""
        return qualified_path.startswith(
            self._files.makeQualified(self._hadoop_path(self.path)).toString() + "/"
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder called `name` exists in this folder."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child(pattern)) or []
        )

    def names_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over matching entry names in reverse order, fetching each name lazily."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return (
            entries[index].getPath().getName()
            for index in reversed(range(len(entries)))
        )

    def holders(self, pattern: str, name: str) -> list[str]:
        """Return the names of subfolders that match a glob pattern and contain an entry called `name`."""
        entries = self._files.globStatus(self._child(f"{pattern}/{name}")) or []
        return [entry.getPath().getParent().getName() for entry in entries]

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a new JSON file via a temporary file and rename, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A temporary folder under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._hadoop_path(self.path), True)
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))
