"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system whose entries are accessed by relative path."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.location)
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Fails if the file already exists."""
        temp_path = self._resolve(f"{relative_path}.{uuid4().hex}.draft")
        final_path = self._resolve(relative_path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(self.path(relative_path))

    def move(self, source: str, destination: str) -> str:
        """Move a file or directory within this folder and return its new path. Never overwrites."""
        destination_path = self._resolve(destination)
        self._fs.mkdirs(destination_path.getParent())
        if self._fs.exists(destination_path) or not self._fs.rename(
            self._resolve(source), destination_path
        ):
            raise OSError(
                f"cannot move {self.path(source)} to {self.path(destination)}"
            )
        return self.path(destination)

    def remove(self, relative_path: str) -> None:
        """Recursively delete a path. Callers must only pass paths they generated and wrote in the current run."""
        self._fs.delete(self._resolve(relative_path), True)

    def _resolve(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
