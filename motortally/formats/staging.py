"""A staged commit protocol that publishes only the output of task attempts accepted by Spark.

Each attempt writes to its own subdirectory of a staging directory and reports its files in a commit
message. The job commit moves the reported files to the output directory. Commit and abort both end
by deleting the staging directory, including leftovers from failed, killed and speculative attempts.

A write with an idempotency *key* takes effect exactly once. Before moving any files, its commit
saves a manifest under ``_receipts`` that lists them. A later write with the same key discards its
own files and publishes any from the manifest that are still staged. Streaming micro-batches are
written this way.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from abc import abstractmethod
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)


@dataclass
class StagedFiles(WriterCommitMessage):
    attempt: str
    names: list[str]


class _StagedCommitMessage(NamedTuple):
    write_id: str
    drafts: list[str]

    def paths(self, folder: str) -> list[str]:
        return [
            f"{_get_staging_dir(folder, self.write_id)}/{path}" for path in self.drafts
        ]


class StagedWriter(DataSourceArrowWriter):
    """Append files to the directory ``uri``. File names include the write ID to avoid overwrites."""

    def __init__(self, uri: str, suffix: str, key: str | None = None):
        self.uri, self.key = uri, key
        self._suffix = suffix
        self._write_id = uuid.uuid4().hex[:12]

    @abstractmethod
    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        """Serialize a task's rows, yielding the name prefix and content of each output file."""

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        store, folder = fs.FileSystem.from_uri(self.uri)
        staged = StagedFiles(uuid.uuid4().hex, [])
        partition_id = TaskContext.get().partitionId()
        attempt_dir = f"{_get_staging_dir(folder, self._write_id)}/{staged.attempt}"
        for file_number, (prefix, content) in enumerate(self.files(iterator), 1):
            staged.names.append(
                f"{prefix}_{self._write_id}_{partition_id:05d}-{file_number:03d}{self._suffix}"
            )
            store.create_dir(attempt_dir)
            with store.open_output_stream(
                f"{attempt_dir}/{staged.names[-1]}"
            ) as stream:
                stream.write(content)
        return staged

    def commit(self, messages: list[StagedFiles]) -> None:
        store, folder = fs.FileSystem.from_uri(self.uri)
        staging_dir = _get_staging_dir(folder, self._write_id)
        store.create_dir(staging_dir)
        if existing_manifest := self._receipt(store, folder):
            file_infos = store.get_file_info(existing_manifest.paths(folder))
            _publish(store, folder, [info.path for info in file_infos if info.is_file])
        else:
            relative_paths = [
                f"{message.attempt}/{name}"
                for message in messages
                for name in message.names
            ]
            manifest = _StagedCommitMessage(self._write_id, relative_paths)
            if self.key is not None:
                self._leave(manifest, store, folder)
            _publish(store, folder, manifest.paths(folder))
        store.delete_dir(staging_dir)

    def abort(self, messages: list[StagedFiles | None]) -> None:
        """Delete this write's staged files and roll back any published by a partial commit.

        If this write already saved its manifest, nothing is deleted, so that the next write with
        the same key can finish the commit.
        """
        store, folder = fs.FileSystem.from_uri(self.uri)
        manifest = self._receipt(store, folder)
        if manifest and manifest.write_id == self._write_id:
            return
        for name in (name for message in messages if message for name in message.names):
            with suppress(FileNotFoundError):
                store.delete_file(f"{folder}/{name}")
        with suppress(FileNotFoundError):
            store.delete_dir(_get_staging_dir(folder, self._write_id))

    def _receipt(
        self, store: fs.FileSystem, folder: str
    ) -> _StagedCommitMessage | None:
        if (
            self.key is None
            or not store.get_file_info(self._receipt_path(folder)).is_file
        ):
            return None
        with store.open_input_stream(self._receipt_path(folder)) as stream:
            return _StagedCommitMessage(*json.loads(stream.read()))

    def _leave(
        self, manifest: _StagedCommitMessage, store: fs.FileSystem, folder: str
    ) -> None:
        temp_path = f"{_get_staging_dir(folder, self._write_id)}/receipt"
        with store.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(manifest).encode())
        store.create_dir(posixpath.dirname(self._receipt_path(folder)))
        store.move(temp_path, self._receipt_path(folder))

    def _receipt_path(self, folder: str) -> str:
        return (
            f"{folder}/_receipts/{hashlib.sha256(self.key.encode()).hexdigest()}.json"
        )


@dataclass
class MicroBatchStagedFiles(WriterCommitMessage):
    writer: StagedWriter
    drafts: StagedFiles


class StagedStreamWriter(DataSourceStreamArrowWriter):
    """Write a micro-batch via ``writer``, using ``stream`` and the batch ID as the idempotency key.

    Spark commits a batch on a different instance from the one sent to its tasks, so each commit
    message carries the writer that the task used.
    """

    def __init__(self, writer: StagedWriter, stream: str):
        self.writer, self.stream = writer, stream

    def write(self, iterator: Iterator[pa.RecordBatch]) -> MicroBatchStagedFiles:
        return MicroBatchStagedFiles(self.writer, self.writer.write(iterator))

    def commit(self, messages: list[MicroBatchStagedFiles], batchId: int) -> None:
        self._writer_of(messages, batchId).commit(
            [message.drafts for message in messages]
        )

    def abort(self, messages: list[MicroBatchStagedFiles | None], batchId: int) -> None:
        received = [message for message in messages if message]
        self._writer_of(received, batchId).abort(
            [message.drafts for message in received]
        )

    def _writer_of(
        self, messages: list[MicroBatchStagedFiles], batch_id: int
    ) -> StagedWriter:
        writer = messages[0].writer if messages else self.writer
        writer.key = f"batch {batch_id} of {self.stream}"
        return writer


def _get_staging_dir(folder: str, write_id: str) -> str:
    return f"{folder}/_staging-{write_id}"


def _publish(store: fs.FileSystem, folder: str, drafts: list[str]) -> None:
    destinations = [f"{folder}/{posixpath.basename(path)}" for path in drafts]
    with ThreadPoolExecutor() as pool:
        list(pool.map(store.move, drafts, destinations))
