"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of ``path``. If the scheme is explicit, the file system need not be reachable."""
    return urlsplit(path).scheme or urlsplit(str(Location(spark, path))).scheme


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. URIs with a host are not resolved, so they need no Spark connector."""
    return path.rstrip("/") if urlsplit(path).netloc else str(Location(spark, path))


class Location:
    """A file or directory on a Hadoop file system. ``str`` returns its fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def child_names(self) -> list[str]:
        children = self._system.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted on application exit unless it is published."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory and delete it when the ``with`` block exits."""
        child = self.make_temporary_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(child._path, True)
            self._system.cancelDeleteOnExit(child._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: Location) -> bool:
        """Atomically rename this directory to ``target``. Return False if another writer created it first.

        This directory's name must start with an underscore. If the target is created just before the rename,
        Hadoop moves the directory inside it, and the underscore keeps it hidden from readers.
        """
        if target.exists():
            return False
        if not self._system.rename(self._path, target._path) and not target.exists():
            raise OSError(f"Cannot rename {self} to {target}.")
        return not self.exists() and not (target / self._path.getName()).exists()
