"""Lightweight metadata operations on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Data folders written by this process, which are the only ones it may delete.
_OWN_FOLDERS: set[str] = set()


class FolderUsage(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    size: int


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the Spark session's credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at ``location``."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def usage(self, folder: str) -> FolderUsage:
        """Return the file count and size under ``folder``, excluding its ``_SUCCESS`` marker."""
        fs, path = self._locate(folder)
        summary = fs.getContentSummary(path)
        marker_count = int(self.exists(f"{folder}/_SUCCESS"))
        return FolderUsage(summary.getFileCount() - marker_count, summary.getLength())

    def read_text(self, file: str) -> str:
        """Return the contents of a small text file."""
        fs, path = self._locate(file)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, file: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._locate(file)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_into(self, location: str, folder: str) -> None:
        """Move ``location`` into ``folder``, creating the folder if needed."""
        fs, path = self._locate(location)
        target = self._path_type(folder)
        if not (
            fs.mkdirs(target) and fs.rename(path, target.suffix(f"/{path.getName()}"))
        ):
            raise OSError(f"can't move {location} into {folder}")

    def qualified(self, location: str) -> str:
        """Return ``location`` as a fully qualified path, including the file system scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def note_own(self, folder: str) -> None:
        """Mark ``folder`` as created by this process."""
        _OWN_FOLDERS.add(folder)

    def is_own(self, folder: str) -> bool:
        return folder in _OWN_FOLDERS

    def remove_own(self, folder: str) -> None:
        """Delete a folder created by this process. Raises for any other folder."""
        fs, path = self._locate(folder)
        if not (self.is_own(folder) and fs.delete(path, True)):
            raise OSError(f"can't remove {folder}")
        _OWN_FOLDERS.discard(folder)

    def write_once(self, folder: str, text_by_filename: Mapping[str, str]) -> bool:
        """Create ``folder`` with the given files; return False if another writer created it first.

        The folder is published atomically by a rename. File systems handle an existing target
        differently, but none overwrites its files, so reading the first back identifies the winner.
        """
        parent = folder.rpartition("/")[0]
        temp_name = f".draft-{uuid.uuid4().hex}"
        fs, temp_path = self._locate(f"{parent}/{temp_name}")
        for filename, text in text_by_filename.items():
            self.write_new(f"{parent}/{temp_name}/{filename}", text.encode())
        fs.rename(temp_path, self._path_type(folder))
        filename, text = next(iter(text_by_filename.items()))
        if self.read_text(f"{folder}/{filename}") == text:
            return True
        for temp_parent in (parent, folder):
            fs.delete(self._path_type(f"{temp_parent}/{temp_name}"), True)
        return False

    def _locate(self, location: str) -> tuple[JavaObject, JavaObject]:
        path = self._path_type(location)
        return path.getFileSystem(self._settings), path
