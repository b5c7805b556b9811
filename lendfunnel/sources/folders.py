"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_SETTINGS_FILE = "_settings.json"


class Folder:
    """A folder on a local disk, HDFS or an object store. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        file_system, path = (self / name)._locate()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this path and its contents."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def file_version(self) -> list[int] | None:
        """Return the size and modification time if this path is a file, otherwise None."""
        file_system, path = self._locate()
        status = file_system.getFileStatus(path)
        return (
            [status.getLen(), status.getModificationTime()] if status.isFile() else None
        )

    def temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted on application exit."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = temp_folder._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_folder

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a small JSON file."""
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        self.add_file(name, json.dumps(record, indent=2).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        file_system, path = (self / name)._locate()
        _, temp_path = (self / f".draft-{uuid.uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def pin_settings(self, settings: dict[str, Any]) -> None:
        """Save the job settings on the first run, and fail if they differ on a later run.

        Incremental jobs never backfill rows they have skipped, so resuming with a wider date
        range or more sites would silently omit those rows.
        """
        if not self.has(_SETTINGS_FILE):
            self.add_record(_SETTINGS_FILE, settings)
            return
        saved_settings = self.read_record(_SETTINGS_FILE)
        changed_keys = [
            key for key in settings if settings[key] != saved_settings.get(key)
        ]
        if changed_keys:
            raise ValueError(
                f"{self.path} was built with other settings: {', '.join(changed_keys)}"
            )

    def _locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
