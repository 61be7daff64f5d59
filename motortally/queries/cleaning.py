"""Queries on the unioned monthly sheets in ``combined_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motortally.operators import cleaning
from motortally.operators.columns import infer_column_roles
from motortally.operators.numbering import with_row_number
from motortally.operators.reshape import PIVOT_COLUMNS, pivot_months, with_all_months
from motortally.operators.selections import MONTHLY
from motortally.plans.clean import run_cleaning, run_quarantine
from motortally.plans.growth import growth_table
from motortally.plans.resumable import CLEANING_STAGE, run_stages
from motortally.schemas import SERIES_KEY
from motortally.session import create_temp_folder
from motortally.sources.inputs import read_input


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return its output table with all twelve month columns."""
    combined_df = _read_combined_rows(spark, data_dir)
    cleaned_df = run_cleaning(
        combined_df, create_temp_folder(spark, "clean")
    ).table.read()
    return with_all_months(cleaned_df).select(
        *cleaning.pivot_key(combined_df), *PIVOT_COLUMNS, "s_no"
    )


def clean_rows_without_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job without pivoting by month and return the valid rows, unaggregated."""
    run = run_cleaning(
        _read_combined_rows(spark, data_dir),
        create_temp_folder(spark, "clean"),
        by_month=False,
    )
    return run.table.read()


def pivot_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly counts to a numbered row per manufacturer, year and type, across categories."""
    combined_df = _read_combined_rows(spark, data_dir)
    keys = ["manufacturer", "year", "vehicle_type"]
    cleaned_df = cleaning.clean_rows(combined_df, infer_column_roles(combined_df))
    return with_row_number(pivot_months(cleaned_df, keys), keys)


def merge_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned total per series and month, with its contributing rows and files."""
    combined_df = _read_combined_rows(spark, data_dir)
    return cleaning.merge_duplicates(
        cleaning.clean_rows(combined_df, infer_column_roles(combined_df))
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning rejects and return their reasons and checked columns."""
    rejected_df = run_quarantine(
        _read_combined_rows(spark, data_dir), create_temp_folder(spark, "quarantine")
    ).read()
    return rejected_df.select(
        "file_id", "row_no", "reason", "s_no", "maker_name", "total_reg"
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input files and rows, and the rows remaining after each cleaning stage."""
    combined_df = _read_combined_rows(spark, data_dir)
    return cleaning.count_rows_by_stage(combined_df, infer_column_roles(combined_df))


def thousands_separator_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations lost per manufacturer and year when counts like ``1,234`` parse as 0."""
    combined_df = _read_combined_rows(spark, data_dir)
    return cleaning.thousands_separator_loss(
        combined_df, infer_column_roles(combined_df)
    )


def reconcile_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's total row with the sum of its cleaned counts."""
    combined_df = _read_combined_rows(spark, data_dir)
    return cleaning.reconcile_totals(combined_df, infer_column_roles(combined_df))


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth table of a run that stops once cleaning is saved, and is resumed."""
    combined_df = _read_combined_rows(spark, data_dir)
    output = create_temp_folder(spark, "stages")
    run_stages(combined_df, output, run_id="first", until=CLEANING_STAGE)
    run_stages(combined_df, output, run_id="first")
    monthly_df = growth_table(spark, output, MONTHLY).read()
    return monthly_df.select(
        *SERIES_KEY, "month_start", "registrations", "yoy_growth_pct", "qoq_growth_pct"
    )


def _read_combined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "combined_rows")
