"""Paths on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import threading
from contextlib import suppress
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_FIRST_WRITE_LOCK = threading.Lock()


class SharedPath:
    """A file or directory path for listing, renaming and small text I/O. Use Spark for datasets."""

    def __init__(self, spark: SparkSession, location: str | SharedPath):
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._volume = _HadoopFileSystem(spark, self._location)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return self._on_same_volume(f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        parent_dir, separator, _ = self._location.rpartition("/")
        return self._on_same_volume(parent_dir if separator else ".")

    def qualified(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def mounted(self) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus((self / pattern)._path) or ()
        matches = sorted(status.getPath().toString() for status in statuses)
        return [self._on_same_volume(location) for location in matches]

    def make_folder(self) -> SharedPath:
        self._files.mkdirs(self._path)
        return self

    def rename(self, target: SharedPath) -> None:
        """Rename the file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete the path recursively. Only use this on data the caller wrote in this run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self.parent / f".draft-{uuid4().hex}"
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def keep_first(self, text: str) -> str:
        """Write ``text`` if the file does not exist, and return the file's contents."""
        with _FIRST_WRITE_LOCK, suppress(FileExistsError):
            if not self.exists():
                self.create_text(text)
                return text
        return self.read_text()

    @property
    def _files(self):
        return self._volume.file_system

    @cached_property
    def _path(self):
        return self._volume.path_class(self._location)

    def _on_same_volume(self, location: str) -> SharedPath:
        path = SharedPath(self.spark, location)
        path._volume = self._volume
        return path


class _HadoopFileSystem:
    """The Hadoop file system of a location, resolved once and shared by all derived paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    @cached_property
    def path_class(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def file_system(self):
        return self.path_class(self._location).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )
