"""Combine job: union the workbooks in a drop folder into one numbered, tagged table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.functions.file_tags import TAG_COLUMNS
from motortally.operators.stacking import (
    block_serials,
    numbered_rows,
    sheet_table,
    tag_blocks,
    union_by_name,
    with_names,
)
from motortally.plans.guards import Delivery, NoInputFilesError
from motortally.plans.reporting import (
    observe_counts,
    log_stage_metrics,
    collect_and_log_rows,
)
from motortally.session import materialize, run_concurrently
from motortally.sinks.sparse import write_sparse_table
from motortally.sinks.table import Table
from motortally.sources.workbooks import FIRST_SHEET, get_sheet_headers

PREVIEW_ROWS = 15


@dataclass(frozen=True)
class CombineRun:
    """Combine job result. ``rows`` holds cells in arrays; ``table`` has one column per header."""

    rows: DataFrame
    table: Table
    counts: dict[str, int]
    preview: list[dict]


def unpack_workbooks(
    files: DataFrame, output: str, sheet: int | str | None
) -> DataFrame:
    """Return the blocks of ``sheet`` (all if None) and write ``unreadable_files`` to ``output``."""
    delivery = Delivery.of_files(files, sheet)
    delivery.store_unreadable(output)
    return delivery.blocks


def combine_delivery(delivery: Delivery, output: str) -> CombineRun:
    """Write ``unreadable_files`` and ``combined``, numbering rows by file path and row position."""
    sheet_headers = tag_blocks(get_sheet_headers(delivery.blocks))
    total_rows = F.zeroifnull(F.sum("size"))
    serials, get_counts = observe_counts(
        block_serials(delivery.blocks), combined_rows=total_rows
    )
    serials = materialize(serials)
    combined_df = numbered_rows(delivery.blocks, serials)
    preview_df = numbered_rows(
        delivery.blocks, serials.where(F.col("first_serial") <= PREVIEW_ROWS)
    )
    preview_df = (
        preview_df.select("s_no", *TAG_COLUMNS).orderBy("s_no").limit(PREVIEW_ROWS)
    )
    steps = [
        lambda: write_sparse_table(combined_df, sheet_headers, f"{output}/combined"),
        lambda: collect_and_log_rows("preview", preview_df),
        lambda: delivery.store_unreadable(output),
    ]
    table, preview, _ = run_concurrently(combined_df.sparkSession, steps)
    unreadable_count = delivery.unreadable_count
    counts = {
        "files": delivery.file_count - unreadable_count,
        "unreadable_files": unreadable_count,
    }
    return CombineRun(
        combined_df,
        table,
        log_stage_metrics("combined", counts | get_counts()),
        preview,
    )


def run_combine(files: DataFrame, output: str, strict: bool = False) -> CombineRun:
    """Combine the workbooks in ``files`` (see ``read_drop_folder``) and write to ``output``.

    Fails before writing if there are no workbooks or, in ``strict`` mode, if any is unreadable.
    """
    return combine_delivery(Delivery.of_files(files).require_files(strict), output)


def read_sheet_table(files: DataFrame, sheet: int | str = FIRST_SHEET) -> DataFrame:
    """Read a sheet as string columns with lower-case names. Every workbook must be readable."""
    delivery = Delivery.of_files(files, sheet)
    if delivery.unreadable_count:
        raise ValueError("cannot load {}: {}".format(*delivery.unreadable.first()))
    if get_sheet_headers(delivery.blocks).isEmpty():
        raise NoInputFilesError(f"no workbook has the sheet {sheet!r}")
    return sheet_table(delivery.blocks)


def run_sheet_union(
    sheet_files: DataFrame, sheet_rows: DataFrame, output: str
) -> Table:
    """Union already parsed sheets by column name and write the result to ``sheet_union``."""
    sheet_headers = with_names(sheet_files)
    union_df = union_by_name(sheet_headers, sheet_rows).selectExpr(
        "*", "size(cells) AS filled_cells"
    )
    return write_sparse_table(union_df, sheet_headers, f"{output}/sheet_union")
