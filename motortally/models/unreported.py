"""Impute the months in which a series has no rows instead of treating them as zero.

A total is modelled as the series' level times a factor for its vehicle type and month. Levels
and factors are fitted to the known (positive) totals by iterative proportional fitting. Months
are represented as integers (see ``periods.month_index``) so that they can index arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.periods import month_at, month_index
from motortally.operators.joins import join_lookup
from motortally.operators.rollups import explode_months, build_year_rows
from motortally.schemas import get_series_key
from motortally.session import materialize

NUM_ITERATIONS = 10
CHECKPOINT_INTERVAL = 3

# Broadcast the factors if all vehicle types together span at most this many months (16 bytes each).
MAX_BROADCAST_MONTHS = 200_000

_MARKET_MONTH_KEY = ["vehicle_type", "month"]


def estimate_unreported_months(
    facts: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    max_broadcast_months: int = MAX_BROADCAST_MONTHS,
) -> DataFrame:
    """Estimate each missing month between a series' first and last known month as level * factor.

    Each series is one row with arrays of its months, so an iteration is a single pass that
    shuffles only sums per vehicle type and month.
    """
    keys = get_series_key(facts)
    series = materialize(_collect_series_months(facts))
    # Series with the same known months share a denominator, so their volumes are fitted together.
    patterns = materialize(
        series.groupBy("vehicle_type", "known").agg(F.sum("volume").alias("volume"))
    )
    factors = materialize(
        series.select("vehicle_type", F.inline(F.arrays_zip("known", "totals")))
        .groupBy("vehicle_type", F.col("known").alias("month"))
        .agg(F.sum("totals").alias("month_total"), F.lit(1.0).alias("factor"))
    )
    spans = factors.groupBy("vehicle_type").agg(
        (F.max("month") - F.min("month") + 1).alias("span")
    )
    use_broadcast = (
        spans.agg(F.zeroifnull(F.sum("span"))).first()[0] <= max_broadcast_months
    )

    for iteration in range(1, num_iterations):
        factors = _refit_factors(_with_levels(patterns, factors, use_broadcast))
        if iteration % CHECKPOINT_INTERVAL == 0:
            factors = materialize(factors)

    # The final iteration keeps both the levels and the factors derived from them.
    levels = _with_levels(series.where(F.size("absent") > 0), factors, use_broadcast)
    gaps = levels.select(*keys, "level", F.explode("absent").alias("month"))
    final_factors = _refit_factors(_with_levels(patterns, factors, use_broadcast))
    return join_lookup(
        gaps, final_factors, _MARKET_MONTH_KEY, small=use_broadcast
    ).select(
        *keys,
        month_at(F.col("month")).alias("month_start"),
        (F.col("level") * F.col("factor")).alias("estimated_registrations"),
    )


def _collect_series_months(facts: DataFrame) -> DataFrame:
    """Collect each series' known months, their totals and sum, and the missing months in between.

    Series without any known month are dropped.
    """
    keys = get_series_key(facts)
    month = month_index(F.col("month_start")).alias("month")
    total = F.col("registrations")
    observation = F.when(total > 0, F.struct(month, total))
    month_range = F.sequence(F.array_min("cells.month"), F.array_max("cells.month"))
    return (
        explode_months(build_year_rows(facts).repartition(*keys))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(observation)).alias("cells"),
            F.collect_list(month).alias("present"),
            F.sum(F.when(total > 0, total)).alias("volume"),
        )
        .where("volume > 0")
        .select(
            *keys,
            "volume",
            F.col("cells.month").alias("known"),
            F.col("cells.registrations").alias("totals"),
            F.array_except(month_range, "present").alias("absent"),
        )
    )


def _with_levels(
    series: DataFrame, factors: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Add ``level``: the series' volume divided by the sum of the factors of its known months."""
    factors_by_type = (
        (factors.coalesce(1) if use_broadcast else factors)
        .groupBy("vehicle_type")
        .agg(
            F.min("month").alias("first_month"),
            _dense_month_array("month_total").alias("month_totals"),
            _dense_month_array("factor").alias("factors"),
        )
    )
    factor_sum = F.expr(
        "aggregate(known, 0D, (sum, month) -> sum + factors[month - first_month])"
    )
    joined = join_lookup(series, factors_by_type, "vehicle_type", small=use_broadcast)
    return joined.withColumn("level", F.col("volume") / factor_sum)


def _refit_factors(levels: DataFrame) -> DataFrame:
    """Refit each factor as the month's total divided by the summed levels of its known series."""
    month_total = F.expr("first(month_totals[month - first_month])")
    return (
        levels.withColumn("month", F.explode("known"))
        .groupBy(*_MARKET_MONTH_KEY)
        .agg(
            month_total.alias("month_total"),
            (month_total / F.sum("level")).alias("factor"),
        )
    )


def _dense_month_array(value_col: str) -> Column:
    """Aggregate values into an array starting at the group's first month, with nulls for gaps."""
    month_map = f"map_from_entries(collect_list(struct(month, {value_col})))"
    return F.expr(
        f"transform(sequence(min(month), max(month)), each -> {month_map}[each])"
    )
