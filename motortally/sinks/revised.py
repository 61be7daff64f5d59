"""Merge-on-read tables whose upsert cost is proportional to the number of changed rows.

Partition overwrite is a poor fit because even one source file has manufacturers from across the
table. Instead, each upsert is appended as a *layer*, and a key's current rows are those in the
latest layer containing that key. A layer is compacted only when the later layers together reach
its size, so there are O(log n) layers and a small batch does not rewrite a large table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.filesystem import HadoopPath
from motortally.operators.joins import join_lookup, prefilter_by_keys
from motortally.sinks.table import MERGE_FAN_IN, Table

# In an upsert, true on a row that only marks its key as deleted.
TOMBSTONE_COLUMN = "removed"
_LAYER_COLUMN = "layer"


class UpsertTable:
    """A ``Table`` whose rows are upserted by key. A key may have any number of rows."""

    def __init__(self, spark: SparkSession, path: str, *partition_by: str):
        self.layers = Table(spark, path, _LAYER_COLUMN, *partition_by)
        self.path = self.layers.path

    def exists(self) -> bool:
        return "keys" in self.notes()

    def notes(self) -> dict:
        return self.layers.notes()

    def create_if_absent(self, schema: StructType, keys: Sequence[str]) -> None:
        """Create an empty table if none exists. The ``keys`` columns must never be null."""
        storage_schema = (
            StructType([*schema])
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_LAYER_COLUMN, "integer")
        )
        self.layers.create_if_absent(
            storage_schema.toNullable(), keys=list(keys), layer=0
        )

    def read(self, heads: Column | None = None) -> DataFrame:
        """Return the current rows. Filters on the keys are pushed down to every layer's files.

        If every version of a key has a row matching the predicate ``heads``, pass it so that only
        those rows are scanned to determine the latest version.
        """
        rows = self._newest(sorted(self._folders()), heads)
        return rows.where(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _LAYER_COLUMN
        )

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``wanted``, without shuffling other rows."""
        rows = self._newest(sorted(self._folders()), wanted=wanted)
        rows = rows.where(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _LAYER_COLUMN
        )
        return rows.join(wanted, self.notes()["keys"], "left_semi").select(rows.columns)

    def replace(self, rows: DataFrame, keys: Sequence[str], **notes) -> UpsertTable:
        """Overwrite the table with ``rows``, as one layer whose files are sorted by ``keys``."""
        layer_df = rows.withColumns(
            {TOMBSTONE_COLUMN: F.lit(False), _LAYER_COLUMN: F.lit(1)}
        )
        layer_df = layer_df.sortWithinPartitions(*self.layers.partition_by, *keys)
        self.layers.replace(layer_df, keys=list(keys), layer=1, **notes)
        return self

    def revise(self, rows: DataFrame, **notes) -> None:
        """Upsert ``rows``, replacing all rows of their keys, and commit ``notes`` as metadata."""
        layer_id = self.notes()["layer"] + 1
        is_deleted = (
            F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
            if TOMBSTONE_COLUMN in rows.columns
            else F.lit(False)
        )
        layer_df = rows.withColumns(
            {TOMBSTONE_COLUMN: is_deleted, _LAYER_COLUMN: F.lit(layer_id)}
        )
        self.layers.replace_partitions([], layer_df, layer=layer_id, **notes)
        folders_by_layer = self._folders()
        if len(folders_by_layer) >= MERGE_FAN_IN:
            self._merge(_select_layers_to_compact(self._sizes(folders_by_layer)))

    def compact(self) -> None:
        """Merge all layers into one, so that reads need no join."""
        self._merge(sorted(self._folders()))

    def _merge(self, layer_ids: list[int]) -> None:
        if len(layer_ids) < 2:
            return
        rows = self._newest(layer_ids)
        keys = self.notes()["keys"]
        if layer_ids[0] == min(self._folders()):
            rows = rows.where(~F.col(TOMBSTONE_COLUMN))
        rows = rows.withColumn(_LAYER_COLUMN, F.lit(layer_ids[-1])).hint(
            "rebalance", *keys
        )
        rows = rows.sortWithinPartitions(*self.layers.partition_by, *keys)
        self.layers.replace_partitions([(layer_id,) for layer_id in layer_ids], rows)

    def _newest(
        self,
        layer_ids: list[int],
        heads: Column | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's latest rows in these layers, prefiltered by the keys in ``wanted``."""
        keys = self.notes()["keys"]

        def scan_layers(ids: list[int]) -> DataFrame:
            df = self.layers.read((layer_id,) for layer_id in ids)
            return df if wanted is None else prefilter_by_keys(df, wanted, keys)

        rows = scan_layers(layer_ids)
        if len(layer_ids) < 2:
            return rows
        updates_df = scan_layers(layer_ids[1:])
        updates_df = updates_df if heads is None else updates_df.where(heads)
        latest_layer_df = updates_df.groupBy(keys).agg(
            F.max(_LAYER_COLUMN).alias("newest_layer")
        )
        is_current = F.coalesce(
            F.col(_LAYER_COLUMN) == F.col("newest_layer"), F.lit(True)
        )
        return (
            join_lookup(rows, latest_layer_df, keys, "left")
            .where(is_current)
            .select(rows.columns)
        )

    def _folders(self) -> dict[int, list[str]]:
        folders_by_layer = {}
        for folder in self.layers.folders():
            layer_id = int(re.findall(f"/{_LAYER_COLUMN}=([0-9]+)", folder)[-1])
            folders_by_layer.setdefault(layer_id, []).append(folder)
        return folders_by_layer

    def _sizes(self, folders_by_layer: dict[int, list[str]]) -> dict[int, int]:
        return {
            layer_id: sum(
                HadoopPath(self.layers.spark, folder).size() for folder in folders
            )
            for layer_id, folders in folders_by_layer.items()
        }


def _select_layers_to_compact(layer_sizes: dict[int, int]) -> list[int]:
    """Return the oldest layer that is no larger than all later layers combined, plus those layers.

    Return an empty list if no such range has at least ``MERGE_FAN_IN`` layers.
    """
    layer_ids = sorted(layer_sizes)
    for start in range(len(layer_ids) - MERGE_FAN_IN + 1):
        if layer_sizes[layer_ids[start]] <= sum(
            layer_sizes[layer_id] for layer_id in layer_ids[start + 1 :]
        ):
            return layer_ids[start:]
    return []
