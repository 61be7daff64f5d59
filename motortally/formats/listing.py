"""List the files in a directory and split them into input partitions."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql.datasource import InputPartition

from motortally.sources.drop_folder import BYTES_PER_TASK, WORKBOOK_SUFFIX

# Default for the ``minPartitions`` option, so that small inputs are still read in parallel.
MIN_PARTITIONS = 8
# Estimated cost of opening a file, as the number of bytes that could be decompressed instead.
_FILE_OPEN_COST_BYTES = 4096


class FileStatus(NamedTuple):
    """Metadata for one version of a file. ``modified_at`` is in microseconds since the Unix epoch.

    Both ``modified_at`` and ``size`` are None for a file that was removed from the directory.
    """

    file_path: str
    modified_at: int | None
    size: int | None

    @property
    def has_left(self) -> bool:
        return self.size is None


@dataclass
class FilePartition(InputPartition):
    """A group of files from one directory, read by a single task."""

    folder_uri: str
    files: list[FileStatus]

    def content(self, file: FileStatus) -> bytes:
        store, folder = fs.FileSystem.from_uri(self.folder_uri)
        with store.open_input_stream(
            f"{folder}/{file.file_path}", compression=None
        ) as stream:
            return stream.read()


def list_files(uri: str, suffix: str = WORKBOOK_SUFFIX) -> tuple[str, list[FileStatus]]:
    """Return the directory URI and its files ending in ``suffix``, sorted by name.

    The listing is not recursive, and ``uri`` may also point to a single file. Empty files and
    names starting with ``_`` or ``.`` are included.
    """
    store, path = fs.FileSystem.from_uri(uri)
    entries = [store.get_file_info(path)]
    if entries[0].is_file:
        uri = posixpath.dirname(uri)
    else:
        entries = store.get_file_info(fs.FileSelector(path))
    return uri, sorted(
        FileStatus(entry.base_name, entry.mtime_ns // 1000, entry.size)
        for entry in entries
        if entry.is_file and entry.base_name.endswith(suffix)
    )


def partition_files(
    folder_uri: str, files: Sequence[FileStatus], min_partitions: int
) -> list[FilePartition]:
    """Pack consecutive files into partitions of similar cost, or one empty partition if no files."""
    costs = [(file.size or 0) + _FILE_OPEN_COST_BYTES for file in files]
    target_cost = min(BYTES_PER_TASK, sum(costs) / min_partitions)
    groups, current_cost = [[]], 0
    for file, cost in zip(files, costs):
        if current_cost and current_cost + cost / 2 > target_cost:
            groups.append([])
            current_cost = 0
        groups[-1].append(file)
        current_cost += cost
    return [FilePartition(folder_uri, group) for group in groups]
