"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the existing data before writing, so an interrupted job loses rows,
and a job cannot overwrite a table that it is reading. Here each write goes to a new folder and is
committed by renaming a small commit file, which lists the table's current folders, into place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.filesystem import HadoopPath, VersionedDirectories
from motortally.functions.text import named

BUCKET_COLUMN = "bucket"
# Appended folders are compacted once this many accumulate at the same compaction level.
MERGE_FAN_IN = 4

Partition = tuple[int, ...]


def hash_bucket(keys: Iterable[str], num_buckets: int) -> Column:
    """Return a hash partition column, so that updating a key rewrites only its bucket."""
    return (
        F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int").alias(BUCKET_COLUMN)
    )


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers.

    ``partition_by`` names non-null integer columns. Every write method accepts ``notes``, metadata
    that is committed with the rows; jobs use it to detect work they have already completed.

    Replaced data stays readable for one more commit and is then deleted if this run wrote it.
    Data written by earlier runs is never deleted: see ``unused_folders``.
    """

    def __init__(self, spark: SparkSession, path: str, *partition_by: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._writes = VersionedDirectories(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a commit. Folders from interrupted writes are ignored."""
        return self._latest_version() > 0

    def notes(self) -> dict:
        """Return the commit metadata accumulated since the last full overwrite, if any."""
        return self._latest()["notes"]

    def folders(self) -> list[str]:
        """Return the paths of the plain Parquet folders in the current version."""
        return [f"{self.path}/{folder}" for folder in self._latest()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted folders, safe to delete when no job is running."""
        commit = self._latest()
        all_folders = {
            name
            for write_dir in self._writes.names()
            for name in self._written(write_dir, commit["partition_by"])
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(commit["folders"]))
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to partitions given by leading values."""
        commit = self._finished()
        if partitions is None:
            return self._scan(commit, commit["folders"])
        return self._scan(
            commit, _filter_partition_folders(partitions, commit["folders"])
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions of ``rows``, using the partition columns it contains."""
        partition_cols = [name for name in self.partition_by if name in rows.columns]
        return sorted(map(tuple, rows.select(partition_cols).distinct().collect()))

    def create_if_absent(self, schema: StructType, **notes) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(1, schema, [], notes)

    def replace(self, rows: DataFrame, **notes) -> Table:
        """Overwrite the entire table with ``rows``."""
        return self._write(rows, self._latest(), [], notes)

    def append(self, rows: DataFrame, **notes) -> Table:
        """Append ``rows``, periodically merging in the most recent folders (tiered compaction).

        After n appends there are O(log n) folders, and a row has been rewritten O(log n) times.
        """
        commit = self._finished()
        merge_count, version = 0, commit["version"]
        while version % MERGE_FAN_IN == 0:
            merge_count = merge_count + MERGE_FAN_IN - 1
            version = version // MERGE_FAN_IN
        if folders_to_merge := commit["folders"][::-1][:merge_count]:
            rows = (
                self._scan(commit, folders_to_merge).unionByName(rows).hint("rebalance")
            )
        return self._amend(commit, folders_to_merge, rows, notes)

    def replace_partitions(
        self, partitions: Iterable[Partition], rows: DataFrame, **notes
    ) -> Table:
        """Drop the given partitions and add ``rows``, leaving all other files untouched."""
        commit = self._finished()
        return self._amend(
            commit,
            _filter_partition_folders(partitions, commit["folders"]),
            rows,
            notes,
        )

    def compact(self) -> Table:
        """Compact the output of many small appends into one folder of well-sized files."""
        return self.replace(
            self.read().hint("rebalance", *self.partition_by), **self.notes()
        )

    def _scan(self, commit: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not commit["partition_by"]:
            return reader.parquet(*paths)
        # Partitions span several write directories, which partition discovery rejects by default.
        reader = reader.options(basePath=self.path, ignoreInvalidPartitionPaths=True)
        return reader.parquet(*paths).select([named(name) for name in schema.names])

    def _amend(
        self, commit: dict, dropped_folders: list[str], rows: DataFrame, notes: dict
    ) -> Table:
        table_schema = StructType.fromJson(commit["schema"])
        column_types = {
            field.name: field.dataType.simpleString() for field in table_schema
        }
        if (
            dict(rows.dtypes) != column_types
            or commit["partition_by"] != self.partition_by
        ):
            raise ValueError(
                f"the rows do not have the columns or partitions of {self.path}"
            )
        dropped_set = set(dropped_folders)
        retained_folders = [
            folder for folder in commit["folders"] if folder not in dropped_set
        ]
        return self._write(
            rows.select(*map(named, column_types)),
            commit,
            retained_folders,
            commit["notes"] | notes,
        )

    def _write(
        self,
        rows: DataFrame,
        base_commit: dict,
        retained_folders: list[str],
        notes: dict,
    ) -> Table:
        write_dir = self._writes.start()
        schema = self._store(rows, f"{self.path}/{write_dir}")
        new_folders = self._written(write_dir, self.partition_by)
        self._writes.note_parts(write_dir, new_folders)
        self._commit(
            base_commit["version"] + 1, schema, retained_folders + new_folders, notes
        )
        self._writes.retain([*base_commit["folders"], *new_folders])
        return self

    def _store(self, rows: DataFrame, folder: str) -> StructType:
        """Write the Parquet files and return the schema to read them with."""
        rows.write.parquet(folder, mode="append", partitionBy=self.partition_by)
        return rows.schema

    def _written(self, write_dir: str, partition_by: list[str]) -> list[str]:
        folders = [write_dir]
        for column in partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in HadoopPath(self.spark, f"{self.path}/{folder}").names(
                    f"{column}=*"
                )
            ]
        return folders

    def _commit(
        self, version: int, schema: StructType, folders: list[str], notes: dict
    ) -> None:
        commit = {
            "version": version,
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
            "notes": notes,
        }
        temp_file = HadoopPath(
            self.spark, f"{self.path}/_commits/{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(json.dumps(commit))
        temp_file.move_to(self._commit_path(version))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list a potentially long commit log.
        """
        version, stride = 0, 1
        while stride:
            if HadoopPath(self.spark, self._commit_path(version + stride)).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _latest(self) -> dict:
        version = self._latest_version()
        if not version:
            return {
                "version": 0,
                "partition_by": self.partition_by,
                "folders": [],
                "notes": {},
            }
        return json.loads(
            HadoopPath(self.spark, self._commit_path(version)).read_text()
        )

    def _finished(self) -> dict:
        commit = self._latest()
        if not commit["version"]:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return commit


def _filter_partition_folders(
    partitions: Iterable[Partition], folders: list[str]
) -> list[str]:
    target_partitions = set(partitions)

    def matches_partition(folder: str) -> bool:
        values = tuple(
            int(segment.partition("=")[2]) for segment in folder.split("/")[1:]
        )
        return any(
            values[: depth + 1] in target_partitions for depth in range(len(values))
        )

    return list(filter(matches_partition, folders))
