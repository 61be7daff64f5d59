"""Forecast established series and evaluate the error on held-out months.

On the ln(1 + total) scale, a forecast is the series' level over the last twelve months, plus its
manufacturer's yearly drift and seasonal effect for that month. A single series is too noisy to
estimate seasonality, so seasonal effects and drift are pooled over a manufacturer's series and
years. Each year is weighted by the fraction of its months that have a positive total.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.operators.growth import previous_period_value
from motortally.operators.joins import join_lookup
from motortally.operators.rollups import build_year_rows
from motortally.schemas import get_series_key
from motortally.session import materialize

HORIZON = 6
# Seasonal effects and drift are shrunk toward zero by a prior equivalent to this many flat years.
PRIOR_YEARS = 3

PREDICTION_COLUMNS = ("forecast", "same_month_last_year", "mean_of_last_year")


def forecast_series(
    facts: DataFrame, last_month: datetime.date, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the ``horizon`` months after ``last_month``, training only on data through that month.

    Only established series, whose last twelve totals are all positive, are forecast. The output
    has ``forecast``, two naive baselines, and ``actual`` for months already present in ``facts``.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be from 1 to 12 months")
    keys = get_series_key(facts)
    year = F.col("year")
    # Shift the calendar so that every year ends in the same month as the training history.
    shifted = facts.withColumn(
        "month_start", F.add_months("month_start", 12 - last_month.month)
    )
    yearly_df = build_year_rows(shifted).withColumn(
        "actuals", previous_period_value("totals", keys, -year)
    )
    level_change = F.col("level") - previous_period_value("level", keys, year)
    change_weight = F.col("weight") * previous_period_value("weight", keys, year)
    levels = _with_log_levels(yearly_df.where(year <= last_month.year))
    history = materialize(
        levels.withColumns({"step": level_change, "step_weight": change_weight})
    )
    deviations = [
        F.col("logs")[month_offset] - F.col("level") for month_offset in range(horizon)
    ]
    seasonal_effects = [
        _shrinkage_mean(deviation, F.col("weight")) for deviation in deviations
    ]
    drift = _shrinkage_mean(F.col("step"), F.col("step_weight"))
    manufacturer_effects = history.groupBy("manufacturer").agg(
        drift.alias("drift"), F.array(*seasonal_effects).alias("seasons")
    )

    established = history.where(
        (year == last_month.year) & (F.col("known_months") == 12)
    )
    month_offset = F.col("ahead")
    return (
        join_lookup(established, manufacturer_effects, "manufacturer")
        .select("*", F.posexplode_outer("seasons").alias("ahead", "season"))
        .select(
            *keys,
            F.add_months(F.lit(last_month.replace(day=1)), month_offset + 1).alias(
                "month_start"
            ),
            F.expr("greatest(expm1(level + drift + season), 0)").alias("forecast"),
            F.col("actuals")[month_offset].alias("actual"),
            F.col("totals")[month_offset].alias("same_month_last_year"),
            (F.aggregate("totals", F.lit(0.0), lambda acc, x: acc + x) / 12).alias(
                "mean_of_last_year"
            ),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the forecast and both baselines."""
    errors = [
        F.avg(F.abs(F.log1p(name) - F.log1p("actual"))).alias(f"{name}_error")
        for name in PREDICTION_COLUMNS
    ]
    return forecasts.where("actual > 0").agg(F.count("*").alias("scored_rows"), *errors)


def _shrinkage_mean(value: Column, weight: Column) -> Column:
    total_weight = F.zeroifnull(F.sum(F.when(value.isNotNull(), weight)))
    return F.zeroifnull(F.sum(value * weight)) / (total_weight + PRIOR_YEARS)


def _with_log_levels(yearly_df: DataFrame) -> DataFrame:
    """Add the logs of each year's positive totals, their count and mean, and the year's weight."""
    logs = F.transform("totals", lambda total: F.when(total > 0, F.log1p(total)))
    non_null_logs = F.array_compact("logs")
    level = F.try_divide(
        F.aggregate(non_null_logs, F.lit(0.0), lambda acc, x: acc + x),
        F.size(non_null_logs),
    )
    return (
        yearly_df.select("*", with_optimizer_barrier(logs=logs))
        .withColumns({"known_months": F.size(non_null_logs), "level": level})
        .withColumn("weight", F.col("known_months") / 12)
    )
