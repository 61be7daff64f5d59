"""Read sparse tables (one column per header) at a cost that scales with cell count, not width."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.filesystem import HadoopPath
from motortally.formats.registry import register_formats
from motortally.formats.sparse import SparseParquetFormat
from motortally.sinks.table import Table


def read_sparse_table(table: Table, columns: Sequence[str] | None = None) -> DataFrame:
    """Read rows written by ``write_sparse_table``, with parallel ``column_names`` and ``cells``.

    If ``columns`` is given, read only those columns and only rows with a value in any of them.
    """
    spark = register_formats(table.spark)
    metadata = table.notes()
    if "row_schema" not in metadata:
        raise ValueError(f"{table.path} holds no table that was stored by name")
    reader = spark.read.format(SparseParquetFormat.name())
    reader = reader.schema(StructType.fromJson(metadata["row_schema"])).options(
        renamed=metadata["renamed"], minPartitions=spark.sparkContext.defaultParallelism
    )
    if columns is not None:
        reader = reader.option("names", json.dumps(list(columns)))
    folder_dfs = [
        reader.load(HadoopPath(spark, folder).qualified()) for folder in table.folders()
    ]
    return reduce(lambda left, right: left.union(right), folder_dfs)


def read_sparse_cells(table: Table, columns: Sequence[str] | None = None) -> DataFrame:
    """Read in long format: one row per populated ``cell``, with ``column_name`` and row keys."""
    exploded_cells = F.inline(F.arrays_zip("column_names", "cells")).alias(
        "column_name", "cell"
    )
    return (
        read_sparse_table(table, columns)
        .select("*", exploded_cells)
        .drop("column_names", "cells")
    )
