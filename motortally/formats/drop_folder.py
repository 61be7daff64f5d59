"""The ``drop_folder`` data source: batch and streaming reads of a directory of returns.

Each row is a block of sheet rows (see ``sources.workbooks``) with its file's path, modification
time, size and tags. These metadata columns come from the directory listing alone, so filters on
them can prune files without opening them. An unreadable file yields a row with ``problem`` set.

Options:

- ``sheet``: name of the sheet to read. Defaults to the first sheet of each workbook.
- ``pushFilters``: enable filter pushdown for file pruning. Spark 4.1 stores pushed filters with the
  loaded DataFrame and applies them to its other uses too, so reload the source for each filter, as
  ``scan_returns`` does.
- ``minPartitions``: minimum number of partitions, provided there are enough files.
- ``arrivalLog`` (streaming): log directory dedicated to the stream, ideally next to its checkpoint.
- ``maxFilesPerTrigger``, ``maxBytesPerTrigger`` (streaming): maximum files and bytes per batch.
- ``settleSeconds`` (streaming): how long a file must remain unmodified before it is read.
- ``followDeletions`` (streaming): emit a tombstone row with a null ``size`` for each deleted file.

A stream re-emits a file whenever its size or modification time changes, so a file first seen empty
or partially copied is emitted again once it is complete.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import datasource
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from motortally.filesystem import as_uri
from motortally.formats.arrivals import FileSourceLog, IngestOptions
from motortally.formats.listing import (
    MIN_PARTITIONS,
    FileStatus,
    FilePartition,
    list_files,
    partition_files,
)
from motortally.functions.file_tags import TAG_COLUMNS, parse_file_tags
from motortally.sources.workbooks import BLOCK_SCHEMA, FIRST_SHEET, parse_workbook_batch

_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size": pa.int64(),
        "vehicle_type": pa.string(),
        "year": pa.int32(),
        "month": pa.int32(),
    }
)
_PUSHDOWN_COLUMNS = {(name,) for name in ("file_path", "size", *TAG_COLUMNS)}
_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class DropFolderFormat(DataSource):
    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> StructType:
        return from_arrow_schema(
            pa.schema([*_FILE_SCHEMA, *BLOCK_SCHEMA]), prefer_timestamp_ntz=True
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        use_pushdown = self.options.get("pushFilters") == "true"
        return (
            _DropFolderPushdownReader(self.options)
            if use_pushdown
            else _DropFolderBatchReader(self.options)
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if "arrivalLog" not in self.options:
            raise ValueError("a stream of a drop folder needs the option arrivalLog")
        return _DropFolderStreamReader(self.options)


class _WorkbookPartitionReader:
    def __init__(self, options: Mapping[str, str]):
        self.uri = as_uri(options["path"])
        self.sheet = options.get("sheet", FIRST_SHEET)
        self.least_tasks = int(options.get("minPartitions", MIN_PARTITIONS))

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        def read_bytes(file: FileStatus) -> bytes | None:
            try:
                return None if file.has_left else partition.content(file)
            except FileNotFoundError:
                return None

        metadata = pa.RecordBatch.from_pylist(
            list(map(_get_file_metadata, partition.files)), _FILE_SCHEMA
        )
        contents = pa.array(map(read_bytes, partition.files), pa.large_binary())
        return parse_workbook_batch(
            metadata.append_column("file_bytes", contents), self.sheet
        )


class _DropFolderBatchReader(_WorkbookPartitionReader, DataSourceReader):
    filters: tuple[Filter, ...] = ()

    def partitions(self) -> list[FilePartition]:
        def matches_filters(file: FileStatus) -> bool:
            metadata = _get_file_metadata(file)
            return all(
                _evaluate_filter(condition, metadata) for condition in self.filters
            )

        folder_uri, files = list_files(self.uri)
        return partition_files(
            folder_uri, list(filter(matches_filters, files)), self.least_tasks
        )


class _DropFolderPushdownReader(_DropFolderBatchReader):
    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        self.filters = tuple(filter(_can_push_down, filters))
        return [condition for condition in filters if not _can_push_down(condition)]


class _DropFolderStreamReader(_WorkbookPartitionReader, DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.log_uri = as_uri(options["arrivalLog"])
        self.intake = IngestOptions(
            int(options.get("maxFilesPerTrigger", 0)),
            int(options.get("maxBytesPerTrigger", 0)),
            float(options.get("settleSeconds", 0)),
            options.get("followDeletions") == "true",
        )

    @cached_property
    def log(self) -> FileSourceLog:
        return FileSourceLog(self.log_uri)

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        self.log.note(list_files(self.uri)[1], self.intake)
        return {"entries": self.log.length}

    def partitions(self, start: dict, end: dict) -> list[FilePartition]:
        files = self.log.between(start["entries"], end["entries"])
        return partition_files(self.uri, files, self.least_tasks)


def _get_file_metadata(file: FileStatus) -> dict:
    return {**file._asdict(), **parse_file_tags(file.file_path)}


def _can_push_down(condition: Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _can_push_down(condition.child)
    return condition.attribute in _PUSHDOWN_COLUMNS


def _evaluate_filter(condition: Filter, metadata: Mapping[str, object]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, metadata)
        return None if child_result is None else not child_result
    value = metadata[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISON_OPERATORS[type(condition)](value, condition.value)
