"""Exact, mergeable aggregates for computing mean growth.

Averaging doubles depends on summation order, which could change a rank or a rounded digit between
runs. Growth values have two decimal places, so each aggregate stores their sum in whole hundredths
and their count. These aggregates merge exactly, in any order and across any number of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.numbers import round_to_hundredths, to_numeric_column

METRICS = ("yoy", "qoq")


def get_available_metrics(df: DataFrame) -> list[str]:
    """Return the metrics present in growth rows or their aggregates; quarterly rows have no YoY."""
    columns = set(df.columns)
    return [
        metric
        for metric in METRICS
        if {f"{metric}_growth_pct", f"{metric}_figures"} & columns
    ]


def aggregate_growth(growth_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``row_count``, ``registrations`` and each metric's sum and count per group.

    Growth values that are not finite numbers, such as the string ``N/A``, are treated as null.
    """
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.sum("registrations").alias("registrations"),
    ]
    for metric in get_available_metrics(growth_df):
        growth_pct = to_numeric_column(growth_df, f"{metric}_growth_pct").cast("double")
        agg_exprs.append(
            F.sum(round_to_hundredths(growth_pct)).alias(f"{metric}_hundredths")
        )
        agg_exprs.append(F.count(growth_pct).alias(f"{metric}_figures"))
    return growth_df.groupBy(*group_cols).agg(*agg_exprs)


def merge_aggregate_exprs(aggregates: DataFrame) -> list[Column]:
    """Return the expressions that roll up ``aggregate_growth`` output to a coarser grain."""
    sum_cols = ["row_count", "registrations"]
    for metric in get_available_metrics(aggregates):
        sum_cols += [f"{metric}_hundredths", f"{metric}_figures"]
    return [F.sum(name).alias(name) for name in sum_cols]


def mean_growth(metric: str) -> Column:
    """Return an aggregated metric's unweighted, unrounded mean, or null if it has no values."""
    return F.try_divide(f"{metric}_hundredths", F.col(f"{metric}_figures") * 100)


def rounded_mean_growth(metric: str) -> Column:
    """Return an aggregated metric's exact mean, rounded half to even to two decimal places."""
    return F.rint(F.try_divide(f"{metric}_hundredths", f"{metric}_figures")) / 100
