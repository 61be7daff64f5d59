"""Growth and summary queries on ``maker_years``, the union of the yearly sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motortally.operators import growth, reshape, summaries
from motortally.operators.rollups import build_year_rows_from_wide
from motortally.operators.selections import MONTHLY, QUARTERLY
from motortally.plans.growth import run_growth, standardize_wide_table
from motortally.schemas import SERIES_KEY
from motortally.session import create_temp_folder
from motortally.sources.inputs import read_input


def calculate_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly table with YoY and QoQ growth."""
    result = run_growth(
        _read_wide_table(spark, data_dir),
        create_temp_folder(spark, "growth"),
        views=[MONTHLY],
    )
    return result.tables[MONTHLY]


def calculate_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarterly table with QoQ growth."""
    result = run_growth(
        _read_wide_table(spark, data_dir),
        create_temp_folder(spark, "growth"),
        views=[QUARTERLY],
    )
    return result.tables[QUARTERLY]


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the yearly sheets to long format, with parsed counts and calendar columns."""
    calendar_columns = ["year", "month_start", "quarter", "year_quarter"]
    long_df = reshape.unpivot_months(_read_wide_table(spark, data_dir))
    return long_df.select(
        "row_id", "month", *SERIES_KEY, *calendar_columns, "registrations"
    )


def growth_of_reported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY growth, treating blank months as unreported rather than zero."""
    return growth.compute_reported_month_growth(_read_wide_table(spark, data_dir))


def growth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the growth job: row counts per stage, date range, and type and maker counts."""
    return summaries.profile_growth_run(_read_wide_table(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration volume and mean growth per vehicle type."""
    return summaries.type_summary(_compute_monthly_growth(spark, data_dir))


def top_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten manufacturers with the highest mean YoY growth."""
    return summaries.top_makers(_compute_monthly_growth(spark, data_dir))


def yoy_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten monthly rows with non-null YoY growth."""
    return summaries.yoy_sample(_compute_monthly_growth(spark, data_dir))


def qoq_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten monthly rows with non-null QoQ growth."""
    return summaries.qoq_sample(_compute_monthly_growth(spark, data_dir))


def _read_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_wide_table(read_input(spark, data_dir, "maker_years"))


def _compute_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_growth(
        build_year_rows_from_wide(_read_wide_table(spark, data_dir))
    )
