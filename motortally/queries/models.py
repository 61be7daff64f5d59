"""Model queries over ``monthly_counts``: trends, seasonality, forecasts and data quality fixes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from motortally.models import file_types, forecast, seasons, trends, typos, unreported
from motortally.operators.spellings import (
    group_spellings,
    compute_share_by_standard_name,
)
from motortally.plans.reporting import collect_and_log_rows
from motortally.schemas import SERIES_KEY
from motortally.session import materialize
from motortally.sources.inputs import read_input

# Training cutoffs. Later data is held out for model evaluation.
LAST_TRAINING_MONTH = datetime.date(2024, 2, 1)
FIRST_HELD_OUT_ARRIVAL = datetime.date(2024, 1, 1)


def group_maker_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a manufacturer to the standard name of its group."""
    return group_spellings(_counts(spark, data_dir))


def market_share_by_standard_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly market share per vehicle type, merging manufacturer spelling variants."""
    counts_df = _counts(spark, data_dir)
    return compute_share_by_standard_name(counts_df, group_spellings(counts_df))


def estimate_unreported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing months from the series' level and its market's monthly factor."""
    return unreported.estimate_unreported_months(_counts(spark, data_dir))


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series."""
    return trends.fit_trends(_counts(spark, data_dir))


def forecast_registrations(
    spark: SparkSession, data_dir: str, last_month: datetime.date = LAST_TRAINING_MONTH
) -> DataFrame:
    """Forecast six months per series with enough history; log the error against two baselines."""
    forecasts_df = materialize(
        forecast.forecast_series(_counts(spark, data_dir), last_month)
    )
    collect_and_log_rows("forecast", forecast.compute_forecast_errors(forecasts_df))
    return forecasts_df.select(*SERIES_KEY, "month_start", "forecast", "actual")


def classify_unknown_files(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime.date = FIRST_HELD_OUT_ARRIVAL,
) -> DataFrame:
    """Predict the vehicle type of each unknown or held-out file; log the holdout accuracy."""
    predictions_df = materialize(
        file_types.classify_files(_counts(spark, data_dir), train_before)
    )
    collect_and_log_rows(
        "file types", file_types.compute_holdout_accuracy(predictions_df)
    )
    return predictions_df


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series' seasonal profile to one of four clusters."""
    return seasons.cluster_profiles(
        seasons.build_seasonal_profiles(_counts(spark, data_dir))
    )


def flag_mistyped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts that are likely data entry errors, along with their office's typical count."""
    return typos.flag_mistyped_counts(_counts(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monthly_counts")
