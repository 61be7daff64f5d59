"""Queries on ``workbooks`` (the drop folder as a table of binary files) and on exported workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.formats.xlsx import DEFAULT_SHEET
from motortally.operators.audit import audit_files
from motortally.operators.selections import MONTHLY, QUARTERLY
from motortally.operators.stacking import named_cells
from motortally.plans.combine import run_combine, unpack_workbooks
from motortally.plans.project import run_project
from motortally.plans.publish import build_growth_sheets, publish_growth
from motortally.plans.returns import (
    ProcessingOptions,
    run_monthly_returns,
    run_yearly_returns,
)
from motortally.plans.trace import trace_selections
from motortally.schemas import (
    CATEGORY_COLUMN,
    MONTHLY_COLUMNS,
    QUARTERLY_COLUMNS,
    SERIES_KEY,
)
from motortally.session import create_temp_folder
from motortally.sinks.workbooks import save_workbook_table
from motortally.sources.inputs import input_path, read_input
from motortally.sources.workbook_tables import read_workbook_table
from motortally.sources.workbooks import explode_sheet_cells


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell of every sheet, with its position."""
    files_df = read_input(spark, data_dir, "workbooks")
    return explode_sheet_cells(
        unpack_workbooks(files_df, create_temp_folder(spark, "cells"), sheet=None)
    )


def read_named_sheet(
    spark: SparkSession, data_dir: str, sheet_name: str = "Revised"
) -> DataFrame:
    """Return the cells and column names of ``sheet_name`` from each workbook that contains it."""
    files_df = read_input(spark, data_dir, "workbooks")
    return named_cells(
        unpack_workbooks(files_df, create_temp_folder(spark, "sheet"), sheet_name)
    )


def audit_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are loadable, ignored, unreadable or would be double-counted."""
    return audit_files(read_input(spark, data_dir, "workbooks"))


def combine_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the first sheet of every workbook, adding file name metadata and row numbers."""
    return run_combine(
        read_input(spark, data_dir, "workbooks"), create_temp_folder(spark, "combine")
    ).rows


def monthly_workbooks_to_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth table of the monthly returns; the category is null if none has one."""
    input_dir = input_path(data_dir, "workbooks")
    output_dir = create_temp_folder(spark, "monthly")
    result = run_monthly_returns(
        spark, input_dir, output_dir, ProcessingOptions(allow_empty=True)
    )
    return _ensure_category_column(result.tables[MONTHLY]).select(
        *SERIES_KEY, *MONTHLY_COLUMNS
    )


def yearly_workbooks_to_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly growth from the yearly workbooks; the category is null if none has one."""
    input_dir = input_path(data_dir, "workbooks")
    output_dir = create_temp_folder(spark, "yearly")
    result = run_yearly_returns(
        spark, input_dir, output_dir, ProcessingOptions(allow_empty=True)
    )
    return _ensure_category_column(result.tables[QUARTERLY]).select(
        *SERIES_KEY, *QUARTERLY_COLUMNS
    )


def drop_folder_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each selection's dashboard panels from the summed monthly and yearly workbooks."""
    input_dir = input_path(data_dir, "workbooks")
    output_dir = create_temp_folder(spark, "project")
    selections_df = read_input(spark, data_dir, "view_selections")
    return run_project(spark, input_dir, selections_df, output_dir).panels


def export_growth_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``maker_years`` growth as workbooks and return a manifest read back from them."""
    sheets = build_growth_sheets(read_input(spark, data_dir, "maker_years"))
    return publish_growth(sheets, create_temp_folder(spark, "export"))


def trace_figures_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source cells of each selection's total, read directly from the drop folder."""
    selections_df = read_input(spark, data_dir, "view_selections")
    return trace_selections(selections_df, input_path(data_dir, "workbooks")).cells


def workbook_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``combined_rows`` as workbooks and read them back with the original schema."""
    df = read_input(spark, data_dir, "combined_rows")
    output_dir = create_temp_folder(spark, "sheets")
    save_workbook_table(df, output_dir)
    return read_workbook_table(spark, output_dir, DEFAULT_SHEET, df.schema)


def _ensure_category_column(growth: DataFrame) -> DataFrame:
    missing_columns = (
        {}
        if CATEGORY_COLUMN in growth.columns
        else {CATEGORY_COLUMN: F.lit(None).cast("string")}
    )
    return growth.withColumns(missing_columns)
