"""Prefix sums that answer any period range query with two lookups per manufacturer and type.

Each row holds, for one vehicle type and manufacturer, the cumulative aggregates (see ``tallies``)
preceding each period, starting from its first. A range aggregate is the difference of two entries,
so selections join to one row per manufacturer and type, regardless of their ranges, and never to
the growth rows themselves.

A difference is exact only while the sums are integers that a double can represent exactly. A period
with a fractional or very large value is therefore isolated in its own row, so it cannot introduce
rounding errors into other periods.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motortally.functions.periods import month_index
from motortally.operators.selections import (
    QUARTERLY,
    VIEWS,
    Selection,
    apply_list_filters,
    join_on_list_filters,
    month_range,
    filter_by_views,
)
from motortally.operators.tallies import aggregate_growth

_MAKER_KEY = ["manufacturer", "vehicle_type"]
# The calendar has fewer than 2^17 months, so sums of integers up to this limit stay below 2^53.
_MAX_INCREMENT = 2**36


def build_prefix_sums(growth_df: DataFrame) -> DataFrame:
    """Build the prefix-sum array ``sums`` per vehicle type and manufacturer.

    Monthly input is indexed by month from ``first_month`` and supports both views. Quarterly input
    is indexed by year from ``first_year``.
    """
    is_monthly = "month_start" in growth_df.columns
    period = month_index(F.col("month_start")) if is_monthly else F.col("year")
    increments_df = aggregate_growth(
        growth_df.withColumn("period", period), *_MAKER_KEY, "period"
    )
    measures = increments_df.columns[len(_MAKER_KEY) + 1 :]
    double_cols = [
        F.col(name) for name, dtype in increments_df.dtypes if dtype == "double"
    ]
    exactness_checks = [
        (value == F.rint(value)) & (F.abs(value) <= _MAX_INCREMENT)
        for value in double_cols
    ]
    isolated_period = F.when(
        ~reduce(and_, exactness_checks, F.lit(True)), F.col("period")
    )

    period_window = Window.partitionBy(*_MAKER_KEY, "own_row").orderBy("period")
    cumulative_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = F.struct(
        *[
            F.sum(F.zeroifnull(name)).over(cumulative_window).alias(name)
            for name in measures
        ]
    )
    run_length = F.coalesce(
        F.lead("period").over(period_window) - F.col("period"), F.lit(1)
    )
    zero_fields_sql = ", ".join(
        f"0 * entries[0].sums.{name} AS {name}" for name in measures
    )
    forward_fill_sql = (
        "flatten(transform(entries, entry -> array_repeat(entry.sums, entry.lasts)))"
    )
    return (
        increments_df.withColumn("own_row", isolated_period)
        .select(
            *_MAKER_KEY,
            "own_row",
            "period",
            run_length.alias("lasts"),
            sums.alias("sums"),
        )
        .groupBy(*_MAKER_KEY, "own_row")
        .agg(
            F.sort_array(F.collect_list(F.struct("period", "lasts", "sums"))).alias(
                "entries"
            )
        )
        .selectExpr(
            *_MAKER_KEY,
            f"entries[0].period AS first_{'month' if is_monthly else 'year'}",
            f"concat(array(struct({zero_fields_sql})), {forward_fill_sql}) AS sums",
        )
    )


def aggregate_selections(
    prefix_sums_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    """Return partial aggregates that can be merged by ``selection_id`` and ``manufacturer``."""
    is_monthly = "first_month" in prefix_sums_df.columns
    matched_df = join_on_list_filters(
        prefix_sums_df,
        filter_by_views(selections_df, *(VIEWS if is_monthly else [QUARTERLY])),
    )
    bounds = month_range() if is_monthly else (F.col("start_year"), F.col("end_year"))
    return _compute_range_sums(matched_df, *bounds, "selection_id")


def aggregate_selection(prefix_sums_df: DataFrame, selection: Selection) -> DataFrame:
    """Return partial aggregates for one selection, using literal predicates instead of a join."""
    is_monthly = "first_month" in prefix_sums_df.columns
    bounds = (
        selection.months if is_monthly else (selection.start_year, selection.end_year)
    )
    return _compute_range_sums(
        apply_list_filters(prefix_sums_df, selection), *map(F.lit, bounds)
    )


def _compute_range_sums(
    df: DataFrame, lower: Column, upper: Column, *passthrough_cols: str
) -> DataFrame:
    """Compute each row's aggregates for the periods from ``lower`` to ``upper``, inclusive.

    A null bound is unbounded. Rows with no data in the range are dropped.
    """
    first_period = F.col(
        "first_month" if "first_month" in df.columns else "first_year"
    ).cast("long")
    period_count = F.array_size("sums") - 1
    start_index = F.least(
        F.greatest(lower - first_period, F.lit(0)), period_count
    ).cast("int")
    end_index = F.greatest(
        F.least(upper - first_period + 1, period_count), start_index
    ).cast("int")
    measures = df.schema["sums"].dataType.elementType.names
    diff_exprs = [f"after.{name} - before.{name} AS {name}" for name in measures]
    endpoints_df = df.withColumns(
        {"before": F.col("sums")[start_index], "after": F.col("sums")[end_index]}
    )
    return endpoints_df.selectExpr(*passthrough_cols, *_MAKER_KEY, *diff_exprs).where(
        "row_count > 0"
    )
