"""Minimal file operations for stored tables, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same in every session."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._at(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, or raise `FileExistsError` if it already exists."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
