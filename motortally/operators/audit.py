"""Audit the files in a drop folder before a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.text import is_missing
from motortally.operators.joins import join_lookup
from motortally.session import materialize
from motortally.sources.drop_folder import is_input_file
from motortally.sources.workbooks import read_blocks


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status (ignored, unreadable, empty or loaded) and flag duplicates.

    ``copy_of`` is the first path with identical content, whose rows a run would double-count.
    File contents are read once, and duplicates are detected by SHA-256 digest.
    """
    digest = F.sha2("file_bytes", 256).alias("digest")
    blocks = read_blocks(files.select("file_path", "file_bytes", digest))
    blocks_by_file = blocks.groupBy("file_path", "digest", "sheet_count")
    file_stats = materialize(blocks_by_file.agg(count_data_rows()))
    duplicate_groups = (
        file_stats.where("data_rows > 0")
        .groupBy("digest")
        .agg(F.min("file_path").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    audited = join_lookup(file_stats, duplicate_groups, "digest", "left").select(
        "file_path",
        file_status().alias("status"),
        "sheet_count",
        "data_rows",
        F.nullif("original", "file_path").alias("copy_of"),
    )
    ignored = files.where(~is_input_file(F.col("file_path")))
    return audited.unionByName(
        ignored.select("file_path", F.lit("ignored").alias("status")),
        allowMissingColumns=True,
    )


def count_data_rows() -> Column:
    """Aggregate a file's blocks into ``data_rows``, the number of rows with a non-missing cell."""
    return F.sum(F.array_size(F.filter("rows", _has_data))).alias("data_rows")


def file_status() -> Column:
    """Classify a file as unreadable, empty or loaded from its ``sheet_count`` and ``data_rows``."""
    return (
        F.when(F.col("sheet_count").isNull(), "unreadable")
        .when(F.col("data_rows") == 0, "empty")
        .otherwise("loaded")
    )


def _has_data(row: Column) -> Column:
    return F.exists(row["cells"], lambda cell: ~is_missing(cell))
