"""Query the drop folder directly as a table, without combining its workbooks first."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.filesystem import HadoopPath
from motortally.formats.arrivals import IngestOptions
from motortally.formats.drop_folder import DropFolderFormat
from motortally.formats.registry import register_formats
from motortally.functions.file_tags import extract_file_tags
from motortally.operators.stacking import tagged_rows
from motortally.sources.drop_folder import (
    require_existing_location,
    is_parquet_location,
    read_drop_folder,
)
from motortally.sources.workbooks import FIRST_SHEET, read_blocks


def read_returns(
    spark: SparkSession,
    location: str,
    *predicates: Column | str,
    sheet: str | None = None,
) -> DataFrame:
    """Read the tagged rows of a drop folder. See ``scan_returns`` for the arguments."""
    return tagged_rows(scan_returns(spark, location, *predicates, sheet=sheet))


def scan_returns(
    spark: SparkSession,
    location: str,
    *predicates: Column | str,
    sheet: str | None = None,
) -> DataFrame:
    """Scan a folder or Parquet table of files, returning rows in the ``drop_folder`` schema.

    If ``predicates`` are given, only files that match one of them are opened. Each is a
    conjunction of simple filters on ``file_path``, ``size`` and the tags, such as
    ``"vehicle_type = '2W' AND year >= 2023"``. The predicates must be mutually exclusive.
    """
    predicates = [F.expr(p) if isinstance(p, str) else p for p in predicates] or [
        F.lit(True)
    ]
    if is_parquet_location(location):
        metadata_cols = {
            "size": F.length("file_bytes").cast("long"),
            **extract_file_tags(F.col("file_path")),
        }
        files_df = read_drop_folder(spark, location).withColumns(metadata_cols)
        return read_blocks(
            files_df.where(reduce(or_, predicates)), sheet or FIRST_SHEET
        )
    options = _build_reader_options(spark, location, sheet=sheet, pushFilters=True)
    scan_dfs = [
        _observe_scan(spark.read.load(**options).where(predicate))
        for predicate in predicates
    ]
    return reduce(lambda left, right: left.union(right), scan_dfs)


def stream_returns(
    spark: SparkSession,
    folder: str,
    arrival_log: str,
    ingest_options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Stream rows in the ``drop_folder`` schema as files are added or modified in ``folder``."""
    options = _build_reader_options(
        spark,
        folder,
        arrivalLog=HadoopPath(spark, arrival_log).qualified(),
        maxFilesPerTrigger=ingest_options.files_per_batch,
        maxBytesPerTrigger=ingest_options.bytes_per_batch,
        settleSeconds=ingest_options.settle_seconds,
        followDeletions=ingest_options.follow_deletions,
    )
    return spark.readStream.load(**options)


def _observe_scan(scan_df: DataFrame) -> DataFrame:
    """Report the number of opened files to query listeners as an observed metric.

    The observation also blocks pushdown of later filters, so the scan is identical in every use.
    """
    opened_files = F.count_if(F.col("block_no") == 0).alias("opened_files")
    return scan_df.observe(f"drop_folder_{uuid.uuid4().hex}", opened_files)


def _build_reader_options(
    spark: SparkSession, location: str, **extra_options: object
) -> dict:
    return {
        "path": require_existing_location(
            register_formats(spark), location
        ).qualified(),
        "format": DropFolderFormat.name(),
        "minPartitions": spark.sparkContext.defaultParallelism,
        **{name: value for name, value in extra_options.items() if value},
    }
