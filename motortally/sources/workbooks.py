"""Read workbooks in Spark by parsing files into blocks of sheet rows on the executors.

A block is a chunk of consecutive rows from one sheet, together with that sheet's header. Headers
are therefore processed once per block, and no join is needed to match rows to their header.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from motortally.functions.text import is_missing
from motortally.session import ensure_parallelism
from motortally.sources.drop_folder import is_input_file
from motortally.sources.xlsx import Row, UnreadableWorkbookError, read_sheets

FIRST_SHEET = 1
ROWS_PER_BLOCK = 512

_ROWS_PER_BATCH = 8192
_STRING_LIST_TYPE = pa.list_(pa.string())
BLOCK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "sheet_count": pa.int32(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "block_no": pa.int32(),
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _STRING_LIST_TYPE})),
    }
)


def read_blocks(files: DataFrame, sheet: int | str | None = FIRST_SHEET) -> DataFrame:
    """Parse one sheet (by position or name; None for all) of each input file into blocks.

    ``files`` is a batch or streaming DataFrame with ``file_path`` and ``file_bytes``; its other
    columns are passed through to each block. Every parsed sheet has a block 0, even if it has no
    rows. A file with no matching sheet yields one block with a null ``sheet_no``. So does an
    unreadable file, with the error message in ``problem``.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from parse_workbook_batch(batch, sheet)

    input_df = ensure_parallelism(files.where(is_input_file(F.col("file_path"))))
    passthrough_fields = [field for field in files.schema if field.name != "file_bytes"]
    return input_df.mapInArrow(
        parse_batches,
        StructType([*passthrough_fields, *from_arrow_schema(BLOCK_SCHEMA)]),
    )


def unreadable_files(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.where(F.col("problem").isNotNull()).select("file_path", "problem")


def get_sheet_headers(blocks_df: DataFrame) -> DataFrame:
    """Return one row per parsed sheet, with its headers."""
    first_blocks_df = blocks_df.where(
        F.col("sheet_no").isNotNull() & (F.col("block_no") == 0)
    )
    return first_blocks_df.select("file_path", "sheet_no", "sheet_name", "headers")


def sheet_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per data row: the block's columns, ``row_no`` and ``cells``."""
    return blocks_df.select("*", F.inline("rows")).drop("rows")


def explode_sheet_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-missing cell, including headers, with its sheet and position."""
    header_row = F.array(
        F.struct(F.lit(1).alias("row_no"), F.col("headers").alias("cells"))
    )
    rows_with_header = F.when(
        F.col("block_no") == 0, F.concat(header_row, "rows")
    ).otherwise(F.col("rows"))
    return (
        sheet_rows(blocks_df.withColumn("rows", rows_with_header))
        .select("*", F.posexplode("cells").alias("offset", "cell"))
        .where(~is_missing(F.col("cell")))
        .withColumn("col_no", F.col("offset") + 1)
        .select("file_path", "sheet_no", "row_no", "col_no", "sheet_name", "cell")
    )


def parse_workbook_batch(
    files: pa.RecordBatch, sheet: int | str | None
) -> Iterator[pa.RecordBatch]:
    """Parse a batch of files into blocks on an executor, passing through their other columns."""
    passthrough = files.drop_columns("file_bytes")
    file_indices, blocks, buffered_rows = [], [], 0
    for file_index, content in enumerate(files["file_bytes"]):
        for block in _iter_file_blocks(content.as_py(), sheet):
            file_indices.append(file_index)
            blocks.append(block)
            buffered_rows += 1 + len(block.get("rows", ()))
            if buffered_rows >= _ROWS_PER_BATCH:
                yield _build_block_batch(passthrough.take(file_indices), blocks)
                file_indices, blocks, buffered_rows = [], [], 0
    if blocks:
        yield _build_block_batch(passthrough.take(file_indices), blocks)


def _build_block_batch(
    passthrough: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    block_batch = pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
    return pa.record_batch(
        passthrough.columns + block_batch.columns,
        names=passthrough.schema.names + BLOCK_SCHEMA.names,
    )


def _iter_file_blocks(
    content: bytes | None, sheet_selector: int | str | None
) -> Iterator[dict]:
    if content is None:
        yield {"problem": "the file was gone before it could be read", "block_no": 0}
        return
    try:
        sheets = read_sheets(content, sheet_selector)
    except UnreadableWorkbookError as error:
        yield {"problem": str(error), "block_no": 0}
        return
    parsed_sheets = [
        (sheet_no, sheet)
        for sheet_no, sheet in enumerate(sheets, 1)
        if sheet.rows is not None
    ]
    if not parsed_sheets:
        yield {"sheet_count": len(sheets), "block_no": 0}
    for sheet_no, sheet in parsed_sheets:
        for block_no, (headers, rows) in enumerate(_chunk_rows(sheet.rows)):
            yield {
                "sheet_count": len(sheets),
                "sheet_no": sheet_no,
                "sheet_name": sheet.name,
                "block_no": block_no,
                "headers": headers,
                "rows": rows,
            }


def _chunk_rows(rows: Iterable[Row]) -> Iterator[tuple[list, list[Row]]]:
    """Yield the headers with each chunk of data rows. Always yields at least one chunk."""
    headers, chunk = [], []
    for row_no, cells in rows:
        if len(chunk) == ROWS_PER_BLOCK:
            yield headers, chunk
            chunk = []
        if row_no == 1:
            headers = cells
        else:
            chunk.append((row_no, cells))
    yield headers, chunk
