"""Read the drop folder, where offices submit their returns, as one row per file.

Spark's file sources skip empty files and names that begin with ``_`` or ``.``, and treat brackets
in a path as a glob pattern. Offices may submit any of these, so executors list the folder directly
and then fetch the listed files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.filesystem import HadoopPath
from motortally.schemas import INPUT_SCHEMAS
from motortally.session import materialize

WORKBOOK_SUFFIX = ".xlsx"
# Target input size per task. Workbooks decompress to about 10x their size and are slow to parse.
BYTES_PER_TASK = 16 << 20

_LISTING_SCHEMA = (
    "file_path STRING, modified_at TIMESTAMP_NTZ, size LONG, is_folder BOOLEAN"
)
_ENTRIES_PER_BATCH = 10_000


def is_input_file(file_path: Column) -> Column:
    """Return whether a relative path is a workbook at the top level of the drop folder."""
    return file_path.endswith(WORKBOOK_SUFFIX) & ~file_path.contains("/")


def is_parquet_location(location: str) -> bool:
    """Return whether the location is a Parquet table of files rather than a regular folder."""
    return location.rstrip("/").endswith(".parquet")


def read_drop_folder(
    spark: SparkSession, location: str, all_files: bool = False
) -> DataFrame:
    """Read the relative ``file_path``, ``modified_at`` and ``file_bytes`` of each workbook.

    ``location`` is a folder, a single workbook, or a ``.parquet`` table that stores a folder's
    files in those columns, which is far cheaper to scan than millions of small files.
    ``all_files`` includes the files that jobs ignore: other extensions, and those in subfolders.
    """
    if not is_parquet_location(location):
        return with_file_bytes(
            list_drop_folder(spark, location, all_files), location
        ).drop("size")
    files_df = spark.read.schema(INPUT_SCHEMAS["workbooks"]).parquet(location)
    return files_df if all_files else files_df.where(is_input_file(F.col("file_path")))


def list_drop_folder(
    spark: SparkSession, location: str, all_files: bool = False
) -> DataFrame:
    """List each file's ``file_path``, ``modified_at`` (UTC) and ``size`` without opening it.

    The listing is materialized, so all stages of a job and their retries see the same snapshot.
    With ``all_files``, subfolders are listed breadth-first, with each level spread across tasks.
    """
    list_entries = partial(
        _entries, uri=require_existing_location(spark, location).uri()
    )
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("prefix"))
    level_dfs = [materialize(root_df.mapInArrow(list_entries, _LISTING_SCHEMA))]
    while all_files and (
        num_folders := (folders_df := level_dfs[-1].where("is_folder")).count()
    ):
        prefixes_df = folders_df.select(
            F.concat("file_path", F.lit("/")).alias("prefix")
        )
        prefixes_df = prefixes_df.repartition(
            min(num_folders, 2 * spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            materialize(prefixes_df.mapInArrow(list_entries, _LISTING_SCHEMA))
        )
    listing_df = reduce(lambda left, right: left.union(right), level_dfs)
    listing_df = listing_df.where("NOT is_folder").drop("is_folder")
    return (
        listing_df if all_files else listing_df.where(is_input_file(F.col("file_path")))
    )


def with_file_bytes(listing_df: DataFrame, location: str) -> DataFrame:
    """Add ``file_bytes`` to ``list_drop_folder`` output. No file is opened if it is pruned."""
    root = HadoopPath(listing_df.sparkSession, location)
    folder_uri = posixpath.dirname(root.uri()) if root.is_file() else root.uri()

    @F.arrow_udf("binary")
    def fetch(paths: pa.Array) -> pa.Array:
        filesystem, folder = fs.FileSystem.from_uri(folder_uri)
        contents = [_read(filesystem, f"{folder}/{path}") for path in paths.to_pylist()]
        return pa.array(contents, pa.binary())

    num_files, total_bytes = listing_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, 2 * parallelism + total_bytes // BYTES_PER_TASK)
    )
    return listing_df.repartition(num_partitions).withColumn(
        "file_bytes", fetch("file_path")
    )


def require_existing_location(spark: SparkSession, location: str) -> HadoopPath:
    root = HadoopPath(spark, location)
    if not root.exists():
        raise FileNotFoundError(f"the folder {location} does not exist")
    return root


def _entries(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``prefix`` under ``uri``, or ``uri`` itself if a file."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    root_info = filesystem.get_file_info(root)
    for prefix in (
        prefix for batch in batches for prefix in batch["prefix"].to_pylist()
    ):
        selector = fs.FileSelector(f"{root}/{prefix}")
        entries = (
            [root_info] if root_info.is_file else filesystem.get_file_info(selector)
        )
        entries = [
            entry
            for entry in entries
            if entry.is_file or entry.type == fs.FileType.Directory
        ]
        for start in range(0, len(entries), _ENTRIES_PER_BATCH):
            chunk = entries[start : start + _ENTRIES_PER_BATCH]
            mtimes_us = [
                entry.mtime_ns // 1000 if entry.is_file else None for entry in chunk
            ]
            yield pa.record_batch(
                {
                    "file_path": [prefix + entry.base_name for entry in chunk],
                    "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
                    "size": pa.array([entry.size for entry in chunk], pa.int64()),
                    "is_folder": [not entry.is_file for entry in chunk],
                }
            )


def _read(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()
