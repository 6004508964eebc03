"""File operations used by tables, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A base path on a Hadoop file system. All ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the base path is a file."""
        return self._system.isFile(self._at(""))

    def partition_values(self, column: str, name: str = "") -> list[str]:
        """List the partition values from the ``column=value`` entries in a subdirectory."""
        statuses = self._system.listStatus(self._at(name)) if self.exists(name) else []
        name_parts = (status.getPath().getName().partition("=") for status in statuses)
        return [value for prefix, _, value in name_parts if prefix == column]

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        return self._create(name, text)

    def claim(self, name: str) -> bool:
        """Reserve a name by creating a marker file. Exactly one concurrent writer succeeds."""
        return not self.exists(name) and self._create(name, "")

    def _create(self, name: str, text: str) -> bool:
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_uri = self._system.resolvePath(temp_path).toUri()
        if temp_uri.getScheme() != "file":
            is_renamed = not self.exists(name) and self._system.rename(
                temp_path, self._at(name)
            )
            if not is_renamed and not self.exists(name):
                raise OSError(f"Could not create {self.path}/{name}.")
            return is_renamed
        # On a locally mounted file system, a rename overwrites an existing target but a hard link fails.
        source = Path(temp_uri.getPath())
        try:
            source.with_name(Path(name).name).hardlink_to(source)
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)
        return True

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
