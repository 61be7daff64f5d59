"""Write DataFrames as workbooks using the ``xlsx`` data source."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from motortally.filesystem import HadoopPath
from motortally.formats.cells import FALLBACK_FIELDS, is_writable_type
from motortally.formats.registry import register_formats
from motortally.formats.xlsx import (
    DEFAULT_SHEET,
    ROWS_PER_WORKBOOK,
    XlsxFormat,
    validate_sheet,
    get_latest_version_uri,
    list_versions,
)
from motortally.functions.text import named
from motortally.session import ensure_parallelism
from motortally.sources.xlsx import MAX_ROWS


def save_workbook_table(
    rows: DataFrame,
    folder: str,
    sheet: str = DEFAULT_SHEET,
    max_rows: int = ROWS_PER_WORKBOOK,
) -> None:
    """Atomically overwrite the table in ``folder``; read it back with ``read_workbook_table``.

    Any column names are allowed, including duplicates. Numbers, booleans, dates and times are
    written as typed cells, nulls as empty cells, and everything else as text. Each task serializes
    its own partition. A failed write leaves the previous version intact.
    """
    validate_sheet(sheet, max_rows, len(rows.columns))
    positional_df = ensure_parallelism(
        rows.toDF(*[f"column_{i}" for i in range(len(rows.columns))])
    )
    cells = [
        _cast_to_writable_type(F.col(field.name), field.dataType)
        for field in positional_df.schema
    ]
    _write_xlsx(
        positional_df.select(cells),
        folder,
        "overwrite",
        rows.columns,
        sheet=sheet,
        maxRows=max_rows,
    )


def list_unused_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """List superseded and uncommitted snapshots, safe to delete when no job is running."""
    uri = HadoopPath(spark, folder).uri()
    latest_uri = get_latest_version_uri(uri)
    return [
        f"{folder}/{name}"
        for name in list_versions(uri)
        if f"{uri}/{name}" != latest_uri
    ]


def write_workbooks(
    rows: DataFrame,
    folder: str,
    sheet_name: str | Column,
    split_by: Sequence[str] = (),
    max_rows: int = MAX_ROWS - 1,
    null_text: Mapping[str, Column] | None = None,
    cover_note: str | None = None,
) -> int:
    """Export ``rows`` as report workbooks to a new shared ``folder`` and return the file count.

    Each workbook holds a header row and at most ``max_rows`` rows of one ``split_by`` group, sorted
    by all columns from left to right. Large groups are split across tasks. Nulls are written as
    empty cells unless ``null_text`` provides a placeholder for the column. A ``cover_note`` is
    written to a separate first sheet. Dates become date cells, or text if outside the range that
    spreadsheets support. If ``sheet_name`` is a column, it must have one value per group.

    Files are committed only after all tasks succeed, and task retries do not create duplicates.
    """
    is_literal = isinstance(sheet_name, str)
    validate_sheet(
        sheet_name if is_literal else DEFAULT_SHEET, max_rows, len(rows.columns)
    )
    output_dir = HadoopPath(rows.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} already holds files")
    output_df = _assign_rows_to_sheets(
        rows, F.lit(sheet_name) if is_literal else sheet_name, split_by, null_text or {}
    )
    options = {"grouped": True, "maxRows": max_rows, "coverNote": cover_note or ""}
    _write_xlsx(output_df, folder, "append", rows.columns, **options)
    return len(output_dir.names())


def append_workbooks(
    rows: DataFrame, folder: str, sheet: str, key: str, split_by: Sequence[str] = ()
) -> None:
    """Append sorted workbooks for each ``split_by`` group to ``folder``, idempotently per ``key``.

    Calling again with the same key only completes the earlier commit, if it was interrupted.
    Workbooks that have since been removed from the folder are not recreated.
    """
    validate_sheet(sheet, columns=len(rows.columns))
    output_df = _assign_rows_to_sheets(rows, F.lit(sheet), split_by, {})
    _write_xlsx(output_df, folder, "append", rows.columns, grouped=True, writeKey=key)


def _assign_rows_to_sheets(
    rows: DataFrame,
    sheet: Column,
    split_by: Sequence[str],
    null_text: Mapping[str, Column],
) -> DataFrame:
    """Sort rows and prepend the group and sheet columns that the ``grouped`` option expects."""

    def build_cell(name: str, data_type: DataType) -> Column:
        value = _cast_to_writable_type(named(name), data_type)
        if name not in null_text:
            return value
        return F.struct(
            *[
                c.alias(alias)
                for c, alias in zip((value, null_text[name]), FALLBACK_FIELDS)
            ]
        )

    return _rebalance_and_sort(rows, split_by).select(
        F.to_json(F.struct(*split_by)).alias("group"),
        sheet.alias("sheet"),
        *[
            build_cell(f.name, f.dataType).alias(f"column_{i}")
            for i, f in enumerate(rows.schema)
        ],
    )


def _write_xlsx(
    cells: DataFrame, folder: str, mode: str, header: list[str], **options
) -> None:
    path = HadoopPath(register_formats(cells.sparkSession), folder).qualified()
    cells.write.save(
        path, XlsxFormat.name(), mode, header=json.dumps(header), **options
    )


def _cast_to_writable_type(column: Column, data_type: DataType) -> Column:
    return (
        column
        if is_writable_type(data_type)
        else F.make_valid_utf8(column.cast("string"))
    )


def _rebalance_and_sort(rows: DataFrame, split_by: Sequence[str]) -> DataFrame:
    sort_cols = [
        named(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, MapType)
    ]
    if not split_by:
        return rows.orderBy(*sort_cols)
    return rows.hint("rebalance", *split_by).sortWithinPartitions(*split_by, *sort_cols)
