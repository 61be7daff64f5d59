"""Versioned snapshots of published files, replaced atomically."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motortally.filesystem import VersionedDirectories
from motortally.sinks.table import Table


class SnapshotStore:
    """Stores each snapshot in a subfolder of ``folder``; a manifest table describes the current one.

    A snapshot becomes current when its manifest is committed, so readers never see mixed or
    partial output. Snapshots that this run superseded or left incomplete are then deleted. Those
    from earlier runs are listed by ``unused_folders``, and nothing else in ``folder`` is touched.
    """

    def __init__(self, spark: SparkSession, folder: str, manifest_path: str):
        self._folder = folder
        self._manifest = Table(spark, manifest_path)
        self._versions = VersionedDirectories(spark, folder)

    def publish(self, write_snapshot: Callable[[str], DataFrame]) -> DataFrame:
        """Call ``write_snapshot`` with a new folder and commit the manifest that it returns."""
        version = self._versions.start()
        try:
            manifest_df = write_snapshot(f"{self._folder}/{version}")
            return self._manifest.replace(manifest_df, edition=version).read()
        finally:
            self._versions.retain([self._current()])

    def current_folder(self) -> str:
        if version := self._current():
            return f"{self._folder}/{version}"
        raise FileNotFoundError(f"nothing has been published under {self._folder}")

    def unused_folders(self) -> list[str]:
        current_version = self._current()
        return [
            f"{self._folder}/{name}"
            for name in self._versions.names()
            if name != current_version
        ]

    def _current(self) -> str | None:
        return self._manifest.notes().get("edition")
