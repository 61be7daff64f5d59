"""Load the growth tables from the named sheets of published workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.functions.numbers import finite_or_null, parse_number
from motortally.functions.periods import format_month
from motortally.functions.text import trimmed
from motortally.schemas import MONTHLY_COLUMNS, QUARTERLY_COLUMNS, SERIES_KEY
from motortally.sources.workbooks import read_blocks, sheet_rows
from motortally.sources.xlsx import EXCEL_EPOCH

MONTHLY_SHEET = "Monthly_with_Growth"
QUARTERLY_SHEET = "Quarterly_Growth"

# Maps headers common in hand-made or pandas-generated workbooks to the canonical column names.
HEADER_ALIASES = {
    "maker": "manufacturer",
    "date": "month_start",
    "yoy_growth_%": "yoy_growth_pct",
    "qoq_growth_%": "qoq_growth_pct",
}
# The key and measure columns needed to identify and aggregate each sheet's rows.
REQUIRED_COLUMNS = {
    MONTHLY_SHEET: ("vehicle_type", "manufacturer", "month_start", "registrations"),
    QUARTERLY_SHEET: (
        "vehicle_type",
        "manufacturer",
        "year",
        "year_quarter",
        "registrations",
    ),
}

_SHEET_COLUMNS = {MONTHLY_SHEET: MONTHLY_COLUMNS, QUARTERLY_SHEET: QUARTERLY_COLUMNS}


def load_growth_sheet(files_df: DataFrame, sheet_name: str) -> DataFrame:
    """Load typed rows from the monthly or quarterly sheet of every workbook in ``files_df``.

    Names are preserved exactly as written, while non-numeric growth values such as ``N/A`` become
    null. See ``read_cells_by_header`` for column resolution and failure conditions.
    """
    columns = [*SERIES_KEY, *_SHEET_COLUMNS[sheet_name]]
    raw_df = read_cells_by_header(
        files_df, sheet_name, columns, REQUIRED_COLUMNS[sheet_name]
    )
    typed_df = raw_df.select(
        "file_path", *[_cast_cell(F.col(name), name).alias(name) for name in columns]
    )
    if sheet_name == MONTHLY_SHEET:
        typed_df = typed_df.withColumn(
            "year", F.coalesce("year", F.year("month_start"))
        )
    return typed_df


def read_cells_by_header(
    files_df: DataFrame,
    sheet: int | str,
    columns: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Return ``file_path``, ``sheet_name`` and ``columns`` as strings for each row of one sheet.

    Headers are trimmed and lowercased. The read fails with the file name if a workbook is corrupt
    or lacks the sheet or a ``required`` column, since continuing would silently drop data.
    """
    alias_map = F.create_map(
        [F.lit(text) for pair in HEADER_ALIASES.items() for text in pair]
    )
    names = F.transform("headers", lambda header: F.lower(trimmed(header)))
    names = F.transform(names, lambda name: F.coalesce(alias_map[name], name))
    missing_cols = F.nullif(
        F.array_join(F.array_except(F.lit(list(required)), "names"), ", "), F.lit("")
    )
    error_message = F.coalesce(
        "problem",
        F.when(F.col("sheet_no").isNull(), f"it has no sheet named '{sheet}'"),
        F.concat(F.lit("it has no column for "), missing_cols),
    )
    load_error = F.raise_error(
        F.format_string("cannot load %s: %s", "file_path", error_message)
    )
    offsets = F.transform(
        F.lit(list(columns)), lambda name: F.array_position("names", name) - 1
    )
    blocks_df = read_blocks(files_df.select("file_path", "file_bytes"), sheet)
    blocks_df = blocks_df.select("*", with_optimizer_barrier(names=names)).select(
        "file_path",
        "sheet_name",
        offsets.cast("array<int>").alias("offsets"),
        F.when(error_message.isNull(), F.col("rows"))
        .otherwise(load_error)
        .alias("rows"),
    )
    cell_cols = [
        F.expr(f"get(cells, offsets[{i}])").alias(name)
        for i, name in enumerate(columns)
    ]
    return sheet_rows(blocks_df).select("file_path", "sheet_name", *cell_cols)


def parse_date_cell(cell: Column) -> Column:
    """Parse an Excel serial date or a date string such as ``2023-01-01``."""
    days = cell.try_cast("double").try_cast("int")
    return F.when(cell.contains("-"), cell.try_cast("date")).otherwise(
        F.lit(EXCEL_EPOCH) + days
    )


def load_growth_periods(
    monthly_files_df: DataFrame, quarterly_files_df: DataFrame
) -> DataFrame:
    """Union the monthly and quarterly metrics, tagged with ``sheet_name`` and ``period_label``."""

    def load_metrics(
        files_df: DataFrame, sheet_name: str, period: Column, *growth_cols: str
    ) -> DataFrame:
        return load_growth_sheet(files_df, sheet_name).select(
            F.lit(sheet_name).alias("sheet_name"),
            *SERIES_KEY,
            period.alias("period_label"),
            "registrations",
            *growth_cols,
        )

    month_label = format_month(F.col("month_start"))
    monthly_df = load_metrics(
        monthly_files_df, MONTHLY_SHEET, month_label, "yoy_growth_pct", "qoq_growth_pct"
    )
    quarterly_df = load_metrics(
        quarterly_files_df, QUARTERLY_SHEET, F.col("year_quarter"), "qoq_growth_pct"
    )
    return monthly_df.unionByName(quarterly_df, allowMissingColumns=True)


def _cast_cell(cell: Column, name: str) -> Column:
    if name.endswith("_growth_pct"):
        return parse_number(cell)
    if name.startswith("registrations"):
        return finite_or_null(cell.try_cast("double"))
    if name == "month_start":
        return parse_date_cell(cell)
    return cell if name in (*SERIES_KEY, "year_quarter") else cell.try_cast("int")
