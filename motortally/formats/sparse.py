"""The ``sparse_parquet`` data source, which stores sparse rows as wide Parquet files.

Input rows have the parallel arrays ``column_names`` and ``cells``. Each file contains only the
columns its rows use, and the writer starts a new file before the data becomes too sparse. The cost
of a row therefore depends on its cell count, not on the width of the table. The files are plain
Parquet: Spark can read them with the merged schema, returning nulls for columns a file lacks.

That works well for queries on a few columns. A full scan would cost rows times columns, so this
data source also reads the files back into the two arrays, using the schema that was written.

Options:

- ``renamed``: JSON object mapping original column names to stored column names.
- ``minPartitions`` (read): target minimum number of input partitions.
- ``names`` (read): JSON list of columns to read. Rows with no value in any of them are dropped,
  and only the footer is read from files that contain none of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql.datasource import DataSource, DataSourceReader
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motortally.filesystem import as_uri
from motortally.formats.listing import (
    MIN_PARTITIONS,
    FilePartition,
    list_files,
    partition_files,
)
from motortally.formats.staging import StagedWriter

# Sparsity limit per row group: rows * columns <= SPREAD * populated cells + FREE_CELLS. The
# FREE_CELLS allowance lets a few hundred rare column layouts share a file.
SPREAD, FREE_CELLS = 3, 1 << 18
# Bytes a task buffers at a time, which also bounds the uncompressed row group size.
ROW_GROUP_BYTES = 8 << 20
# Row groups with the same schema are appended to a file until it reaches this uncompressed size.
TARGET_FILE_BYTES = 128 << 20

_INITIAL_SCAN_ROWS = 1024
_ROWS_PER_BATCH = 8192
_FILE_SUFFIX = ".parquet"


class SparseParquetFormat(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sparse_parquet"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SparseReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> StagedWriter:
        if overwrite:
            raise ValueError("sparse Parquet files can only be appended")
        return _SparseWriter(self.options)


class _SparseWriter(StagedWriter):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(as_uri(options["path"]), _FILE_SUFFIX)
        self.renamed = json.loads(options.get("renamed", "{}"))

    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        row_groups = self._row_groups(batches)
        row_group = next(row_groups, None)
        while row_group is not None:
            buffer = pa.BufferOutputStream()
            schema = row_group.schema
            size = 0
            with parquet.ParquetWriter(buffer, schema, store_schema=False) as writer:
                while (
                    row_group is not None
                    and row_group.schema == schema
                    and size < TARGET_FILE_BYTES
                ):
                    writer.write_table(row_group)
                    size += row_group.nbytes
                    row_group = next(row_groups, None)
            yield "part", buffer.getvalue()

    def _row_groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in _coalesce_batches(batches):
            while len(batch):
                num_rows = _count_rows_fitting_row_group(batch["column_names"])
                yield self._widened(batch[:num_rows])
                batch = batch[num_rows:]

    def _widened(self, batch: pa.RecordBatch) -> pa.Table:
        names = batch["column_names"].flatten().dictionary_encode()
        cells = batch["cells"].flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["cells"].value_lengths())
        cell_indices = np.full((len(names.dictionary), len(batch)), -1, np.int32)
        cell_indices[names.indices, row_indices] = np.arange(len(cells))
        passthrough = batch.drop_columns(["column_names", "cells"])
        columns = dict(zip(passthrough.schema.names, passthrough.columns))
        for name, indices in zip(names.dictionary.to_pylist(), cell_indices):
            columns[self.renamed.get(name, name)] = cells.take(
                pa.array(indices, mask=indices < 0)
            )
        return pa.table(columns)


class _SparseReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.uri = as_uri(options["path"])
        self.schema = to_arrow_schema(schema)
        self.own = [
            name for name in schema.names if name not in ("column_names", "cells")
        ]
        self.original = {
            stored: name
            for name, stored in json.loads(options.get("renamed", "{}")).items()
        }
        self.wanted = set(json.loads(options["names"])) if "names" in options else None
        self.least_tasks = int(options.get("minPartitions", MIN_PARTITIONS))

    def partitions(self) -> list[FilePartition]:
        return partition_files(*list_files(self.uri, _FILE_SUFFIX), self.least_tasks)

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(partition.folder_uri)
        for file in partition.files:
            with store.open_input_file(f"{folder}/{file.file_path}") as input_file:
                yield from self._rows(parquet.ParquetFile(input_file))

    def _rows(self, file: parquet.ParquetFile) -> Iterator[pa.RecordBatch]:
        stored_names = (
            column for column in file.schema_arrow.names if column not in self.own
        )
        columns = dict(
            sorted(
                (self.original.get(column, column), column) for column in stored_names
            )
        )
        if self.wanted is not None:
            columns = {
                name: column for name, column in columns.items() if name in self.wanted
            }
            if not columns:
                return
        for wide_batch in file.iter_batches(
            _ROWS_PER_BATCH, columns=[*self.own, *columns.values()]
        ):
            arrays = {name: wide_batch[name] for name in self.own} | _wide_to_sparse(
                wide_batch, columns
            )
            sparse_batch = pa.RecordBatch.from_pydict(arrays, self.schema)
            has_cells = sparse_batch["cells"].value_lengths().cast(pa.bool_())
            yield (
                sparse_batch if self.wanted is None else sparse_batch.filter(has_cells)
            )


def _wide_to_sparse(
    batch: pa.RecordBatch, columns: Mapping[str, str]
) -> dict[str, pa.ListArray]:
    """Collect each row's non-null values into ``cells`` and their names into ``column_names``."""
    arrays = [batch[column] for column in columns.values()]
    cells = pa.chunked_array(arrays, pa.string()).combine_chunks()
    is_valid = (
        cells.is_valid()
        .to_numpy(zero_copy_only=False)
        .reshape(len(columns), len(batch))
        .T
    )
    row_indices, column_indices = np.nonzero(is_valid)
    offsets = pa.array(np.append(0, np.cumsum(is_valid.sum(axis=1))), pa.int32())
    names = pa.array(list(columns), pa.string())
    return {
        "column_names": pa.ListArray.from_arrays(offsets, names.take(column_indices)),
        "cells": pa.ListArray.from_arrays(
            offsets, cells.take(column_indices * len(batch) + row_indices)
        ),
    }


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= ROW_GROUP_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _count_rows_fitting_row_group(names: pa.ListArray) -> int:
    """Count the leading rows that stay within the sparsity limit. A single row always fits."""
    scan_rows = _INITIAL_SCAN_ROWS
    while True:
        prefix = names[:scan_rows]
        cell_counts = np.cumsum(prefix.value_lengths(), dtype=np.int64)
        # Codes are assigned in order of appearance, so their running max gives the column count.
        codes = prefix.flatten().dictionary_encode().indices.to_numpy()
        column_counts = np.maximum.accumulate(np.append(-1, codes))[cell_counts] + 1
        too_sparse = (
            column_counts * np.arange(1, len(prefix) + 1)
            > SPREAD * cell_counts + FREE_CELLS
        )
        if too_sparse.any():
            return int(too_sparse.argmax())
        if scan_rows >= len(names):
            return len(names)
        scan_rows *= 4
