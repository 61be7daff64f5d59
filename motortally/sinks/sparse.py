"""Wide, sparse tables whose schema is the union of all sheets' columns."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from motortally.filesystem import HadoopPath
from motortally.formats.registry import register_formats
from motortally.formats.sparse import SparseParquetFormat
from motortally.operators.stacking import merged_columns
from motortally.sinks.table import Table


def write_sparse_table(df: DataFrame, files_df: DataFrame, path: str) -> Table:
    """Write ``column_names`` and ``cells`` as one string column per name found in ``files_df``.

    The result can be read as a regular table. Each Parquet file contains only the columns in its
    own rows' layouts, so rare columns add no cost to other rows. The write needs no shuffle.
    ``sources.sparse`` reads all of the table's cells with the same efficiency.
    """
    spark = register_formats(df.sparkSession)
    table = _SparseTable(spark, path, merged_columns(df, files_df))
    table.replace(
        df, row_schema=df.schema.toNullable().jsonValue(), renamed=table.renamed
    )
    return Table(spark, path)


class _SparseTable(Table):
    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        super().__init__(spark, path)
        self._columns = columns
        self.renamed = json.dumps(
            {name: alias for name, alias in columns.items() if name != alias}
        )

    def _store(self, df: DataFrame, folder: str) -> StructType:
        clustered_df = df.sortWithinPartitions(F.xxhash64("column_names"))
        path = HadoopPath(self.spark, folder).qualified()
        clustered_df.write.save(
            path, SparseParquetFormat.name(), "append", renamed=self.renamed
        )
        cell_fields = [
            StructField(name, StringType()) for name in self._columns.values()
        ]
        return StructType([*df.drop("column_names", "cells").schema, *cell_fields])
