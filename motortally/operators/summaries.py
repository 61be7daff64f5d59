"""Summary reports for a growth run: profile, vehicle type summary, top makers and sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.functions.numbers import rounded_ratio
from motortally.functions.periods import month_start
from motortally.operators.numbering import top_n_rows
from motortally.operators.reshape import find_month_columns, with_calendar_year
from motortally.operators.tallies import (
    mean_growth,
    rounded_mean_growth,
    aggregate_growth,
)
from motortally.schemas import QOQ_COLUMNS, YOY_COLUMNS, get_series_key

TOP_MAKERS = 10
SAMPLE_ROWS = 10


def profile_growth_run(wide_df: DataFrame) -> DataFrame:
    """Return one row with a run's row counts per stage, date range, and type and maker counts.

    Each series and year produces one row per month column, so the profile is derived from the key
    columns alone, without reading the monthly values.
    """
    keys = get_series_key(wide_df)
    months = list(find_month_columns(wide_df))
    quarters = {(month - 1) // 3 for month in months}
    has_year = F.col("year").isNotNull()
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in [*keys, "year"])
    )
    valid_year = F.when(is_complete, F.col("year"))
    series_years = with_calendar_year(wide_df).groupBy(*keys, "year").count()
    return series_years.agg(
        F.zeroifnull(F.sum("count")).alias("loaded_rows"),
        F.zeroifnull(F.sum(F.when(has_year, F.col("count"))) * len(months)).alias(
            "long_rows"
        ),
        (F.count(valid_year) * len(months)).alias("monthly_rows"),
        (F.count(valid_year) * len(quarters)).alias("quarterly_rows"),
        month_start(F.min(valid_year), F.lit(months[0])).alias("first_month"),
        month_start(F.max(valid_year), F.lit(months[-1])).alias("last_month"),
        F.count_distinct(F.when(is_complete, F.col("vehicle_type"))).alias(
            "type_count"
        ),
        F.count_distinct(F.when(is_complete, F.col("manufacturer"))).alias(
            "maker_count"
        ),
    )


def type_summary(monthly_df: DataFrame) -> DataFrame:
    """Return registrations and mean growth per vehicle type, rounded to two decimal places."""
    total = F.col("registrations")
    return aggregate_growth(monthly_df, "vehicle_type").select(
        "vehicle_type",
        rounded_ratio(total, F.lit(1)).alias("registrations_sum"),
        rounded_ratio(total, F.col("row_count")).alias("registrations_mean"),
        rounded_mean_growth("yoy").alias("yoy_mean"),
        rounded_mean_growth("qoq").alias("qoq_mean"),
    )


def top_makers(monthly_df: DataFrame, limit: int = TOP_MAKERS) -> DataFrame:
    """Return the manufacturers with the highest mean YoY growth, breaking ties by name.

    Registrations cover only months with a non-null YoY. Values are rounded after ranking.
    """
    maker_aggregates = aggregate_growth(
        monthly_df.where("yoy_growth_pct IS NOT NULL"), "manufacturer"
    )
    return top_n_rows(
        maker_aggregates, [mean_growth("yoy").desc(), "manufacturer"], limit
    ).select(
        "manufacturer",
        "place",
        rounded_mean_growth("yoy").alias("yoy_mean"),
        rounded_ratio(F.col("registrations"), F.lit(1)).alias("registrations"),
    )


def yoy_sample(monthly_df: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return the earliest rows with a non-null YoY and their underlying totals, for spot checks."""
    return _get_earliest_non_null(monthly_df, "yoy_growth_pct", limit).select(
        "place",
        *get_series_key(monthly_df),
        "month_start",
        "registrations",
        *YOY_COLUMNS,
    )


def qoq_sample(monthly_df: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return the earliest rows with a non-null QoQ, with monthly and full prior-quarter totals."""
    return _get_earliest_non_null(monthly_df, "qoq_growth_pct", limit).select(
        "place",
        *get_series_key(monthly_df),
        "year_quarter",
        "registrations",
        *QOQ_COLUMNS,
    )


def _get_earliest_non_null(
    monthly_df: DataFrame, growth_col: str, limit: int
) -> DataFrame:
    non_null_df = monthly_df.where(F.col(growth_col).isNotNull())
    return top_n_rows(non_null_df, ["month_start", *get_series_key(monthly_df)], limit)
