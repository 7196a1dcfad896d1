"""Utilities for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. Deleting and overwriting are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI in a form that PyArrow file systems accept."""
        qualified_uri = self._system.makeQualified(self._handle).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", qualified_uri)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._system.getFileStatus(self._handle).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, excluding hidden ones."""
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        with self.staged() as tmp, closing(
            self._system.create(tmp._handle, False)
        ) as stream:
            stream.write(text.encode())

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden sibling path for staging, and rename it to this path on success."""
        self.require_absent()
        parent, name = posixpath.split(self.path)
        tmp = Location(
            self.spark, posixpath.join(parent, f"_{name}.{uuid.uuid4().hex}")
        )
        yield tmp
        self.require_absent()
        if not self._system.rename(tmp._handle, self._handle):
            raise OSError(f"could not move {tmp.path} to {self.path}")
