"""Metadata log that records the order in which a stream discovers files in a directory.

Modification times cannot be used as offsets, because a file moved into the directory keeps its old
timestamp. Instead, each listing that finds changes is persisted as a numbered log entry, and the
offset is the entry count. A batch replayed after a restart therefore gets the same files.

The known files are periodically written to a snapshot. Recovery reads only that snapshot and the
few entries after it, regardless of how long the stream has been running.
"""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyarrow import fs

from motortally.formats.listing import FileStatus

ENTRIES_PER_SNAPSHOT = 50


@dataclass(frozen=True)
class IngestOptions:
    """Options that control which files a stream ingests in each batch.

    A batch is limited to ``files_per_batch`` new files and ``bytes_per_batch`` bytes, though an
    oversized file still gets its own batch. A file is deferred while its modification time is
    within ``settle_seconds`` of now, so a partial copy does not replace the previous version. With
    ``follow_deletions``, files removed from the directory are also reported.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    settle_seconds: float = 0
    follow_deletions: bool = False

    def __post_init__(self):
        if (
            min(
                self.files_per_batch or 0,
                self.bytes_per_batch or 0,
                self.settle_seconds,
            )
            < 0
        ):
            raise ValueError(
                "a batch's limits and the time to settle must not be negative"
            )

    def admitted(self, pending: Iterable[FileStatus]) -> list[FileStatus]:
        """Select the files for the next batch, oldest first."""
        now = time.time()
        ready = [
            f for f in pending if abs(now - f.modified_at / 1e6) >= self.settle_seconds
        ]
        ready = sorted(ready, key=lambda file: file.modified_at)[
            : self.files_per_batch or None
        ]
        if not self.bytes_per_batch:
            return ready
        cumulative_bytes = list(accumulate(file.size for file in ready))
        return ready[: max(bisect_right(cumulative_bytes, self.bytes_per_batch), 1)]


class FileSourceLog:
    """Log of discovered files, stored in the directory ``uri``, which is owned by one stream."""

    def __init__(self, uri: str):
        self._store, self._folder = fs.FileSystem.from_uri(uri)
        self._store.create_dir(self._folder)
        self.length = self._count_entries()
        self._known: dict[str, FileStatus] = {}
        self._own_snapshot: str | None = None
        start = self.length - self.length % ENTRIES_PER_SNAPSHOT
        while start and not self._exists(self._snapshot(start)):
            start -= ENTRIES_PER_SNAPSHOT
        self._learn(self._read(self._snapshot(start)) if start else [])
        self._learn(self.between(start, self.length))

    def note(
        self, listing: Sequence[FileStatus], options: IngestOptions = IngestOptions()
    ) -> None:
        """Append an entry for new and modified files, subject to the limits in ``options``.

        Deleted files are evicted, so memory use scales with the directory's current contents
        rather than its history.
        """
        deleted_paths = self._known.keys() - {file.file_path for file in listing}
        tombstones = [
            FileStatus(file_path, None, None) for file_path in sorted(deleted_paths)
        ]
        new_files = options.admitted(
            f for f in listing if self._known.get(f.file_path) != f
        )
        if entry := new_files + tombstones if options.follow_deletions else new_files:
            self._write(self._entry(self.length), entry)
            self.length += 1
        self._learn(new_files + tombstones)
        if entry and self.length % ENTRIES_PER_SNAPSHOT == 0:
            self._take_snapshot()

    def between(self, start: int, end: int) -> list[FileStatus]:
        """Return the latest version of each file in the entry range ``[start, end)``."""
        latest = {}
        for offset in range(start, end):
            latest.update(
                (file.file_path, file) for file in self._read(self._entry(offset))
            )
        return sorted(latest.values())

    def _learn(self, files: Iterable[FileStatus]) -> None:
        for file in files:
            if file.has_left:
                self._known.pop(file.file_path, None)
            else:
                self._known[file.file_path] = file

    def _take_snapshot(self) -> None:
        """Write a snapshot and delete this instance's previous one, keeping earlier runs' files."""
        self._write(self._snapshot(self.length), list(self._known.values()))
        if self._own_snapshot:
            self._store.delete_file(self._own_snapshot)
        self._own_snapshot = self._snapshot(self.length)

    def _count_entries(self) -> int:
        """Count entries by exponential search. They are contiguous, so no listing is needed."""
        length, stride = 0, 1
        while stride:
            if self._exists(self._entry(length + stride - 1)):
                length, stride = length + stride, stride * 2
            else:
                stride //= 2
        return length

    def _exists(self, path: str) -> bool:
        return self._store.get_file_info(path).is_file

    def _read(self, path: str) -> list[FileStatus]:
        with self._store.open_input_stream(path) as stream:
            return [FileStatus(*record) for record in json.loads(stream.read())]

    def _write(self, path: str, files: Sequence[FileStatus]) -> None:
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        with self._store.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(files).encode())
        self._store.move(temp_path, path)

    def _entry(self, offset: int) -> str:
        return f"{self._folder}/{offset:012d}.json"

    def _snapshot(self, entries: int) -> str:
        return f"{self._folder}/{entries:012d}.snapshot"
