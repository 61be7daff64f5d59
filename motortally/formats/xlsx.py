"""The ``xlsx`` data source: a table stored as a directory of workbooks, each with a header row.

    df.write.format("xlsx").option("sheet", "Totals").mode("overwrite").save(folder)
    spark.read.format("xlsx").option("sheet", "Totals").schema(df.schema).load(folder)
    stream_df.writeStream.format("xlsx").option("checkpointLocation", checkpoint).start(folder)

``append`` mode adds workbooks. ``overwrite`` mode writes a new table version to an ``edition-*``
subdirectory, which becomes visible once it is marked complete. Old versions are kept, and readers
see only the latest. Appends with the same ``writeKey`` are idempotent: only the first takes effect.
A streaming query appends each micro-batch exactly once, even across restarts, or writes it as a new
version in ``complete`` output mode. Batches are identified by batch ID and ``checkpointLocation``,
so a query that starts from scratch needs a new checkpoint location.

The reader resolves columns by header and returns null for those missing from a workbook. A corrupt
workbook, a missing sheet or a cell that cannot be parsed as its column type raises an error naming
the file. If no schema is given, it is inferred from the largest workbook; ``read_workbook_table``
infers it from all workbooks instead.

Options:

- ``sheet``: sheet name. Defaults to ``Sheet1`` when writing and the first sheet when reading.
- ``header``: JSON list of headers to use instead of the column names. Duplicates are allowed.
- ``minPartitions`` (read): target minimum number of input partitions.
- ``maxRows`` (write): maximum number of data rows per workbook.
- ``coverNote`` (write): text for a separate cover sheet, placed first.
- ``grouped`` (write): treat the first two columns as each row's group and sheet name. Each workbook
  then contains consecutive rows from a single group.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, repeat, zip_longest
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from motortally.filesystem import as_uri
from motortally.formats.cells import (
    is_writable_type,
    infer_column_type,
    infer_cell_kind,
    rows_to_xml,
    parse_column,
)
from motortally.formats.listing import (
    MIN_PARTITIONS,
    FilePartition,
    list_files,
    partition_files,
)
from motortally.formats.staging import StagedFiles, StagedStreamWriter, StagedWriter
from motortally.functions.text import WHITE_SPACE
from motortally.sinks.xlsx import serialize_workbook, build_text_row_xml
from motortally.sources.drop_folder import WORKBOOK_SUFFIX
from motortally.sources.workbooks import FIRST_SHEET
from motortally.sources.xlsx import (
    MAX_COLUMNS,
    MAX_ROWS,
    UnreadableWorkbookError,
    read_sheets,
)

DEFAULT_SHEET = "Sheet1"
# Well below the XLSX row limit, so that workbooks open quickly and decompress in little memory.
ROWS_PER_WORKBOOK = 100_000

_SHEET_NAME_PATTERN = re.compile(r"[^\\/?*\[\]:\x00-\x1f]{1,31}")
_VERSION_DIR_PATTERN = re.compile("edition-([0-9]{8})")
_SUCCESS_MARKER = "_SUCCESS"
_MAX_LABEL_LENGTH = 100
_ROWS_PER_BATCH = 8192


class SheetColumn(NamedTuple):
    """A sheet column, identified by its trimmed, lowercased header ``key`` and occurrence ``nth``."""

    key: str
    nth: int
    position: int
    header: str
    kinds: list[str]


class XlsxFormat(DataSource):
    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> StructType:
        folder_uri, files = list_files(
            get_latest_version_uri(as_uri(self.options["path"]))
        )
        if not files:
            raise FileNotFoundError(f"{self.options['path']} holds no workbook")
        largest_file = max(files, key=lambda file: file.size)
        content = FilePartition(folder_uri, files).content(largest_file)
        columns = infer_sheet_columns(
            largest_file.file_path, content, self.options.get("sheet", FIRST_SHEET)
        )
        return StructType(
            [StructField(c.header, infer_column_type(c.kinds)) for c in columns]
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _XlsxReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> StagedWriter:
        return WorkbookWriter(self.options, schema, overwrite)

    def streamWriter(self, schema: StructType, overwrite: bool) -> StagedStreamWriter:
        if "checkpointLocation" not in self.options:
            raise ValueError(
                "a stream into workbooks needs the option checkpointLocation"
            )
        stream_id = self.options["checkpointLocation"].rstrip("/")
        return StagedStreamWriter(self.writer(schema, overwrite), stream_id)


class WorkbookWriter(StagedWriter):
    def __init__(self, options: Mapping[str, str], schema: StructType, overwrite: bool):
        uri = as_uri(options["path"])
        version_uri = (
            _get_next_version_uri(uri) if overwrite else get_latest_version_uri(uri)
        )
        super().__init__(version_uri, WORKBOOK_SUFFIX, options.get("writeKey"))
        self.is_edition = overwrite
        self.grouped = options.get("grouped") == "true"
        self.sheet = options.get("sheet", DEFAULT_SHEET)
        self.max_rows = int(options.get("maxRows", ROWS_PER_WORKBOOK))
        names = (
            json.loads(options.get("header", "[]")) or schema.names[2 * self.grouped :]
        )
        validate_sheet(self.sheet, self.max_rows, len(names))
        if unsupported := [
            field.name for field in schema if not is_writable_type(field.dataType)
        ]:
            raise ValueError(
                f"no cell can hold the columns {unsupported}; cast them to text"
            )
        self.header = build_text_row_xml(names)
        cover_note = options.get("coverNote")
        self.cover = {"About": [build_text_row_xml([cover_note])]} if cover_note else {}

    def files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        keyed_rows = chain.from_iterable(map(self._placed_rows, batches))
        for (group, sheet), group_rows in groupby(keyed_rows, key=itemgetter(0)):
            validate_sheet(sheet)
            xml_rows = map(itemgetter(1), group_rows)
            for first_row in xml_rows:
                workbook_rows = chain([first_row], islice(xml_rows, self.max_rows - 1))
                yield _sanitize_file_label(group), self._workbook(sheet, workbook_rows)

    def commit(self, messages: list[StagedFiles]) -> None:
        """Commit the write. An empty version gets a header-only workbook to preserve its columns."""
        super().commit(messages)
        if self.is_edition:
            store, folder = fs.FileSystem.from_uri(self.uri)
            if not any(message.names for message in messages):
                with store.open_output_stream(
                    f"{folder}/header{WORKBOOK_SUFFIX}"
                ) as stream:
                    stream.write(self._workbook(self.sheet, []))
            store.open_output_stream(f"{folder}/{_SUCCESS_MARKER}").close()

    def _placed_rows(
        self, batch: pa.RecordBatch
    ) -> Iterable[tuple[tuple[str, str], str]]:
        if not self.grouped:
            return zip(repeat(("", self.sheet)), rows_to_xml(batch.columns))
        groups, sheets, *columns = batch.columns
        return zip(zip(groups.to_pylist(), sheets.to_pylist()), rows_to_xml(columns))

    def _workbook(self, sheet: str, rows: Iterable[str]) -> bytes:
        return serialize_workbook({**self.cover, sheet: chain([self.header], rows)})


class _XlsxReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.uri = as_uri(options["path"])
        self.schema = to_arrow_schema(schema)
        self.names = json.loads(options.get("header", "[]")) or schema.names
        self.sheet = options.get("sheet", FIRST_SHEET)
        self.least_tasks = int(options.get("minPartitions", MIN_PARTITIONS))

    def partitions(self) -> list[FilePartition]:
        return partition_files(
            *list_files(get_latest_version_uri(self.uri)), self.least_tasks
        )

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        for file in partition.files:
            headers, rows = _open_sheet(
                file.file_path, partition.content(file), self.sheet
            )
            positions = _resolve_column_indices(self.names, headers)
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                raw_columns = dict(enumerate(zip_longest(*chunk)))
                columns = [
                    _parse_file_column(
                        raw_columns.get(position, [None] * len(chunk)),
                        name,
                        data_type,
                        file.file_path,
                    )
                    for position, name, data_type in zip(
                        positions, self.names, self.schema.types
                    )
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=self.schema)


def validate_sheet(name: str, rows: int = 1, columns: int = 1) -> None:
    """Raise ``ValueError`` if the sheet name or size is invalid. ``rows`` excludes the header."""
    if not _SHEET_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot be the name of a sheet")
    if not (1 <= rows < MAX_ROWS and 1 <= columns <= MAX_COLUMNS):
        raise ValueError(
            f"a sheet holds 1 to {MAX_ROWS - 1} rows and 1 to {MAX_COLUMNS} columns"
        )


def infer_sheet_columns(
    file_path: str, content: bytes, sheet: int | str
) -> list[SheetColumn]:
    """Return the columns of a sheet, along with the cell kinds observed in each."""
    headers, rows = _open_sheet(file_path, content, sheet, with_kinds=True)
    observed = {
        (i, infer_cell_kind(*cell))
        for row in rows
        for i, cell in enumerate(row)
        if cell
    }
    kinds = {}
    for position, kind in sorted(pair for pair in observed if pair[1]):
        kinds.setdefault(position, []).append(kind)
    headers = {
        i: cell[0] for i, cell in enumerate(headers) if cell and cell[0] is not None
    }
    columns, key_counts = [], Counter()
    for position in sorted({*headers, *kinds}):
        header = headers.get(position, f"_c{position}")
        key = _normalize_header(header)
        columns.append(
            SheetColumn(key, key_counts[key], position, header, kinds.get(position, []))
        )
        key_counts[key] += 1
    return columns


def get_latest_version_uri(uri: str) -> str:
    """Return the URI of the latest committed version under ``uri``, falling back to ``uri``."""
    store, folder = fs.FileSystem.from_uri(uri)
    for name in reversed(list_versions(uri)):
        if store.get_file_info(f"{folder}/{name}/{_SUCCESS_MARKER}").is_file:
            return f"{uri}/{name}"
    return uri


def list_versions(uri: str) -> list[str]:
    """Return the version directory names under ``uri``, committed or not, oldest first."""
    store, folder = fs.FileSystem.from_uri(uri)
    if store.get_file_info(folder).type != fs.FileType.Directory:
        return []
    names = (entry.base_name for entry in store.get_file_info(fs.FileSelector(folder)))
    return sorted(filter(_VERSION_DIR_PATTERN.fullmatch, names))


def _get_next_version_uri(uri: str) -> str:
    last_version = max(
        (int(_VERSION_DIR_PATTERN.fullmatch(name)[1]) for name in list_versions(uri)),
        default=0,
    )
    return f"{uri}/edition-{last_version + 1:08d}"


def _open_sheet(
    file_path: str, content: bytes, sheet: int | str, with_kinds: bool = False
) -> tuple[list, Iterator[list]]:
    """Return the header cells from row 1 and an iterator over the non-empty data rows."""
    try:
        sheet_rows = [
            tab.rows
            for tab in read_sheets(content, sheet, with_kinds)
            if tab.rows is not None
        ]
    except UnreadableWorkbookError as exc:
        raise ValueError(f"cannot load {file_path}: {exc}") from exc
    if not sheet_rows:
        raise ValueError(f"cannot load {file_path}: it has no sheet named {sheet!r}")
    rows = iter(sheet_rows[0])
    peeked = list(islice(rows, 1))
    headers = peeked.pop()[1] if peeked and peeked[0][0] == 1 else []
    return headers, (cells for _, cells in chain(peeked, rows) if cells)


def _resolve_column_indices(
    names: Sequence[str], headers: Sequence[str | None]
) -> list[int | None]:
    """Return the sheet position of each column name, or None if it is unmatched.

    Exact header matches take precedence over those that ignore case and surrounding whitespace.
    Columns without a header match the positional names ``_c0``, ``_c1`` and so on.
    """
    resolved = {}
    for normalize in (str, _normalize_header):
        available, assigned = {}, set(resolved.values())
        for position, header in reversed(list(enumerate(headers))):
            if header is not None and position not in assigned:
                available.setdefault(normalize(header), []).append(position)
        for index, name in enumerate(names):
            if index not in resolved and available.get(normalize(name)):
                resolved[index] = available[normalize(name)].pop()
    positional_matches = (re.fullmatch("_c([0-9]+)", name) for name in names)
    for index, match in enumerate(positional_matches):
        if match and not any(headers[int(match[1]) : int(match[1]) + 1]):
            resolved.setdefault(index, int(match[1]))
    return [resolved.get(index) for index in range(len(names))]


def _parse_file_column(
    values: Sequence[str | None], name: str, data_type: pa.DataType, file_path: str
) -> pa.Array:
    try:
        return parse_column(pa.array(values, pa.string()), data_type)
    except pa.ArrowInvalid as exc:
        raise ValueError(f"cannot load {file_path}: in column {name!r}, {exc}") from exc


def _normalize_header(header: str) -> str:
    return header.strip(WHITE_SPACE).lower()


def _sanitize_file_label(group: str) -> str:
    """Convert a group name to a safe file name prefix."""
    return "_".join(re.findall("[A-Za-z0-9]+", group))[:_MAX_LABEL_LENGTH] or "rows"
