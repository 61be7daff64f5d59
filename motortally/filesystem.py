"""File system utilities for jobs, usable on any file system that Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import SparkSession


def as_uri(path: str) -> str:
    """Convert a path to a URI for ``pyarrow.fs``. Paths without a scheme are treated as local."""
    if not re.match("[A-Za-z][A-Za-z0-9+.-]+:/", path):
        path = f"file:{os.path.abspath(path)}"
    return quote(re.sub("^s3[an]:", "s3:", path.rstrip("/")), safe=":/@")


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path as a URI for ``pyarrow.fs``, which Python tasks use for I/O."""
        return as_uri(self.qualified())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or ``[]`` if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._fs.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: str) -> None:
        """Rename the file. Fails if the target already exists."""
        destination = HadoopPath(self._spark, target)
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(f"cannot move {self.qualified()} to {target}")


class TempDirectory(HadoopPath):
    """A temporary directory, created on construction and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(
                f"{path} is not new, so it cannot be used as scratch space"
            )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class VersionedDirectories:
    """Manages the subdirectories of ``parent`` that hold successive versions of a dataset.

    Only directories created by the current run are tracked and eligible for deletion. Their names
    do not follow partition naming, so reading ``parent`` directly never mixes two versions.
    """

    _PREFIX = "version-"
    # Maps parent -> version created by this process -> its subdirectories that still exist.
    _made: dict[str, dict[str, set[str]]] = defaultdict(dict)

    def __init__(self, spark: SparkSession, parent: str):
        self._spark, self._parent = spark, parent

    def names(self) -> list[str]:
        """List all versions, including those created by other runs."""
        return HadoopPath(self._spark, self._parent).names(f"{self._PREFIX}*")

    def start(self) -> str:
        """Create an empty version directory and return its name."""
        version = self._PREFIX + uuid.uuid4().hex
        self._below(version).make_folder()
        self._made[self._parent][version] = {version}
        return version

    def note_parts(self, version: str, subdirs: Iterable[str]) -> None:
        """Record a version's newly written subdirectories so they can be deleted individually."""
        tracked = self._made[self._parent][version]
        tracked.clear()
        tracked.update(
            subdir for subdir in subdirs if subdir.partition("/")[0] == version
        )

    def retain(self, in_use: Iterable[str]) -> None:
        """Delete the versions and subdirectories created by this run that are not in ``in_use``."""
        created = self._made[self._parent]
        in_use = set(in_use)
        for version, subdirs in list(created.items()):
            for unused in subdirs - in_use if subdirs & in_use else [version]:
                directory = self._below(unused)
                directory._fs.delete(directory._path, True)
            subdirs &= in_use
            if not subdirs:
                del created[version]

    def _below(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._parent}/{relative_path}")
