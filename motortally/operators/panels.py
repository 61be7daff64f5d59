"""Metrics for the dashboard's KPI tiles and charts, computed for many selections at once.

KPIs, rankings and shares derive from ``aggregate_by_maker``; trends derive from the growth table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.numbers import count_text, percent_text
from motortally.functions.periods import format_month
from motortally.operators.market import with_share
from motortally.operators.numbering import top_n_rows_per_group
from motortally.operators.running import build_prefix_sums, aggregate_selections
from motortally.operators.selections import MONTHLY, join_selections
from motortally.operators.tallies import (
    mean_growth,
    merge_aggregate_exprs,
    get_available_metrics,
    rounded_mean_growth,
    aggregate_growth,
)

RANKING_SIZE = 15


def aggregate_by_maker(growth_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Aggregate volume and growth per selection and manufacturer, using prefix sums."""
    partials_df = aggregate_selections(build_prefix_sums(growth_df), selections_df)
    return partials_df.groupBy("selection_id", "manufacturer").agg(
        *merge_aggregate_exprs(partials_df)
    )


def compute_kpis(aggregates_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Compute each selection's total and mean growth, as numbers and as display text.

    ``aggregates_df`` must be at selection grain or finer. A selection with no aggregates gets a
    total of 0 and null means.
    """
    padded_df = aggregates_df.unionByName(
        selections_df.select("selection_id"), allowMissingColumns=True
    )
    merged_df = padded_df.groupBy("selection_id").agg(
        *merge_aggregate_exprs(aggregates_df)
    )
    return merged_df.select(
        "selection_id", *kpi_columns(get_available_metrics(aggregates_df))
    )


def kpi_columns(metrics: list[str]) -> list[Column]:
    """Return the KPI column expressions for a row of merged aggregates."""
    total = F.coalesce("registrations", F.lit(0))
    return [
        total.alias("total_registrations"),
        *[mean_growth(metric).alias(f"{metric}_mean") for metric in metrics],
        count_text(total).alias("total_text"),
        *[
            percent_text(rounded_mean_growth(metric)).alias(f"{metric}_text")
            for metric in metrics
        ],
    ]


def trend_axis(view: str) -> tuple[str, Column]:
    """Return a view's period column name and its data point label, such as ``2W 2023-01``."""
    period_col = "year_quarter"
    label = F.col("year_quarter")
    if view == MONTHLY:
        period_col = "month_start"
        label = format_month(F.col("month_start"))
    return period_col, F.concat_ws(" ", "vehicle_type", label)


def trend(growth_df: DataFrame, selections_df: DataFrame, period_col: str) -> DataFrame:
    """Sum registrations across manufacturers per selection, vehicle type and ``period_col``.

    Selections with no manufacturer filter join to pre-aggregated market totals, so a growth row is
    duplicated only for the selections that list its manufacturer.
    """
    total = F.sum("registrations").alias("registrations")
    market_df = growth_df.groupBy("vehicle_type", "year", period_col).agg(total)
    # Unfiltered selections match any manufacturer, so use the period to spread the join keys.
    market_df = market_df.withColumn("manufacturer", F.col(period_col).cast("string"))
    selects_all_makers = F.col("manufacturers").isNull()
    maker_matches_df = join_selections(
        growth_df.select(market_df.columns), selections_df.where(~selects_all_makers)
    )
    matched_df = maker_matches_df.union(
        join_selections(market_df, selections_df.where(selects_all_makers))
    )
    return matched_df.groupBy("selection_id", "vehicle_type", period_col).agg(total)


def rank_makers(makers_df: DataFrame, metric: str, n: int = RANKING_SIZE) -> DataFrame:
    """Return each selection's top ``n`` manufacturers by mean growth, breaking ties by name.

    ``makers_df`` is the output of ``aggregate_by_maker``.
    """
    mean_col = f"{metric}_mean"
    means_df = makers_df.select(
        "selection_id", "manufacturer", mean_growth(metric).alias(mean_col)
    )
    non_null_df = means_df.where(F.col(mean_col).isNotNull())
    top_df = top_n_rows_per_group(
        non_null_df, ["selection_id"], [F.desc(mean_col), "manufacturer"], n
    )
    return top_df.select("selection_id", "manufacturer", "place", mean_col)


def market_share(makers_df: DataFrame) -> DataFrame:
    """Compute each manufacturer's percentage share per selection from ``aggregate_by_maker``."""
    volumes_df = makers_df.select("selection_id", "manufacturer", "registrations")
    return with_share(volumes_df, ["selection_id"])


def kpi_cube(monthly_df: DataFrame) -> DataFrame:
    """Build a KPI cube over vehicle type, manufacturer and year, where null means all values.

    The cube expands each input row eightfold, so the input is pre-aggregated to its finest grain.
    """
    dimensions = ["vehicle_type", "manufacturer", "year"]
    aggregates_df = aggregate_growth(monthly_df, *dimensions)
    return (
        aggregates_df.cube(*dimensions)
        .agg(*merge_aggregate_exprs(aggregates_df))
        .select(
            *dimensions,
            F.col("row_count").alias("monthly_rows"),
            "registrations",
            mean_growth("yoy").alias("yoy_mean"),
            mean_growth("qoq").alias("qoq_mean"),
        )
    )
