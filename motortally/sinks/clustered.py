"""Parquet tables laid out for row group skipping when filtering by manufacturer or source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from motortally.sinks.table import Table

# A row group is the unit that a scan can skip without reading it. The default is 128 MB.
ROW_GROUP_BYTES = 8 << 20
# A Bloom filter for this many distinct names takes 64 KB. It is written only for row groups whose
# cardinality is too high for dictionary encoding.
_NAMES_PER_ROW_GROUP = 50_000


class MakerTable(Table):
    """A table with small row groups, each with a dictionary or Bloom filter on ``manufacturer``.

    Unlike min/max statistics, these can prune row groups even when the data is hash-partitioned.
    Input rows should be clustered by manufacturer, as ``cluster_by_maker`` returns them.
    """

    def _store(self, df: DataFrame, folder: str) -> StructType:
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.bloom.filter.enabled#manufacturer": True,
            "parquet.bloom.filter.expected.ndv#manufacturer": _NAMES_PER_ROW_GROUP,
        }
        df.write.options(**options).parquet(folder, "append", self.partition_by)
        return df.schema


class ReturnsTable(Table):
    """A table with small row groups, each with a dictionary or Bloom filter on ``file_id``.

    A filter on ``file_id`` reads only the matching row groups, so the rows need not be sorted.
    """

    def _store(self, df: DataFrame, folder: str) -> StructType:
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.bloom.filter.enabled#file_id": True,
        }
        df.write.options(**options).parquet(folder, "append", self.partition_by)
        return df.schema


def cluster_by_maker(df: DataFrame) -> DataFrame:
    """Sort each partition by year and manufacturer, without a shuffle."""
    return df.sortWithinPartitions("year", "manufacturer")
