"""Rollup, growth and market comparison queries over the office-level ``monthly_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.operators import growth, market, offices, rollups, sketches
from motortally.schemas import QOQ_COLUMNS, SERIES_KEY, YOY_COLUMNS
from motortally.sources.inputs import read_input


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum registrations by series and month."""
    return rollups.monthly_rollup(_counts(spark, data_dir))


def quarterly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum registrations by series and calendar quarter."""
    return rollups.quarterly_rollup(_counts(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per series and month."""
    monthly_df = growth.monthly_growth(_load_year_rows(spark, data_dir))
    return monthly_df.select(*SERIES_KEY, "month_start", "registrations", *YOY_COLUMNS)


def qoq_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter growth per series and calendar quarter."""
    return growth.quarterly_growth(_load_year_rows(spark, data_dir))


def growth_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth per vehicle type and manufacturer over all categories, including null."""
    keys = market.MARKET_MAKER_KEY
    return growth.monthly_growth(
        rollups.build_year_rows(_counts(spark, data_dir), keys)
    ).select(
        *keys,
        "month_start",
        "year_quarter",
        "registrations",
        *YOY_COLUMNS,
        *QOQ_COLUMNS,
    )


def signed_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed monthly growth, which distinguishes decreases from increases."""
    return growth.monthly_growth(_load_year_rows(spark, data_dir), signed=True).select(
        *SERIES_KEY,
        "month_start",
        "registrations",
        F.col("yoy_growth_pct").alias("yoy_change_pct"),
        F.col("qoq_growth_pct").alias("qoq_change_pct"),
    )


def year_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' year-to-date total with the same period of the previous year."""
    return growth.compute_ytd_growth(_load_year_rows(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing months, which leave growth undefined."""
    return growth.find_series_gaps(_counts(spark, data_dir))


def market_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's share, rank and previous share per vehicle type and quarter."""
    return market.compute_quarterly_share(_counts(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration (HHI and leader share) per vehicle type and quarter."""
    return market.compute_market_concentration(_counts(spark, data_dir))


def market_growth_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total market growth and mean series growth per vehicle type and month."""
    return market.compute_growth_by_type(
        growth.monthly_growth(_load_year_rows(spark, data_dir))
    )


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's percentage-point contribution to its type's quarterly YoY change."""
    return market.compute_growth_contributions(_counts(spark, data_dir))


def office_growth_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each office's growth in a series with that series' growth across all offices."""
    return offices.compare_office_to_market(_counts(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly YoY change per vehicle type, using only offices that reported in both years."""
    return offices.compute_like_for_like_growth(_counts(spark, data_dir))


def missing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which an office has not submitted its return for a vehicle type."""
    return offices.find_missing_returns(_counts(spark, data_dir))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative percentage of registrations received, by reporting lag in months."""
    return offices.compute_arrival_completeness(_counts(spark, data_dir))


def approx_distinct_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active manufacturers and their offices per type and quarter."""
    return sketches.estimate_distinct_makers(_counts(spark, data_dir))


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of YoY growth per vehicle type and year."""
    return sketches.estimate_growth_quantiles(
        growth.monthly_growth(_load_year_rows(spark, data_dir))
    )


def approx_leading_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the manufacturers with at least 1% market share in a vehicle type."""
    return sketches.find_leading_makers(_counts(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monthly_counts")


def _load_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.build_year_rows(_counts(spark, data_dir))
