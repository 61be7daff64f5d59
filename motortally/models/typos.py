"""Detect counts with an extra or missing digit before they distort the growth rankings.

On a log scale, a count is modelled as the office's baseline for the series plus the manufacturer's
monthly effect across all offices. Both are leave-one-out estimates, so an outlier cannot mask
itself by shifting its own expected value. One model covers all manufacturers and history lengths:
the monthly effect shrinks when few offices report, and short histories get extra variance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motortally.operators.joins import join_lookup, prefilter_by_keys
from motortally.operators.rollups import filter_complete_facts, monthly_sums
from motortally.plans.reporting import log_stage_metrics
from motortally.schemas import order_keys_finest_first, get_series_key
from motortally.session import materialize

# An extra or missing digit changes a count tenfold; half of that allows for ordinary noise.
MIN_RATIO = 5.0
MIN_SCORE = 4.0
# A baseline estimated from n other counts gets this value / n^2 as extra variance. With only two
# counts, either could be the wrong one.
SHORT_HISTORY_VARIANCE = 4.0
# Monthly effects are shrunk toward zero as if this many more offices had reported no change.
PRIOR_OFFICES = 5
# Broadcast threshold for the monthly deviations, in rows (one per series and year, ~300 bytes).
MAX_BROADCAST_MOVEMENTS = 100_000

# Series are keyed by hash, so name columns are shuffled only for offices with suspected outliers.
_SERIES_YEAR = ["series_hash", "year"]
_OFFICE_SERIES = ["series_hash", "office_id"]


def flag_mistyped_counts(
    facts: DataFrame, min_ratio: float = MIN_RATIO, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return positive counts that are outliers by both ratio and z-score, with expected values.

    ``ratio`` is the count divided by ``expected_registrations``, and ``score`` is the signed
    z-score. Individual counts are rechecked only for offices whose minimum or maximum is an
    outlier. An office's only count for a series cannot be scored; the number of these is logged.
    """
    keys = order_keys_finest_first(get_series_key(facts))
    counts = (
        filter_complete_facts(facts)
        .where("registrations > 0")
        .withColumns(
            {
                "series_hash": F.xxhash64(*keys),
                "maker_hash": F.xxhash64("manufacturer"),
                "year": F.year("month_start"),
                "month": F.month("month_start"),
            }
        )
    )
    deviations = materialize(_compute_monthly_deviations(counts))
    use_broadcast = deviations.count() <= MAX_BROADCAST_MOVEMENTS
    leave_one_out_excess = F.expr("excess[month - 1] - (log(registrations) - mean)")
    month_effect = leave_one_out_excess / (
        F.expr("reports[month - 1]") - 1 + PRIOR_OFFICES
    )
    adjusted = F.col("adjusted")

    def with_adjusted_log_count(df: DataFrame, lookup: DataFrame) -> DataFrame:
        joined = join_lookup(df, lookup, _SERIES_YEAR, "left", use_broadcast)
        return joined.withColumn("adjusted", F.log("registrations") - month_effect)

    def is_outlier(log_count: Column) -> Column:
        residual, z_score = _residual_and_z_score(log_count)
        return (F.abs(residual) >= math.log(min_ratio)) & (F.abs(z_score) >= min_score)

    has_no_history = F.col("other_counts") == 0
    office_stats = materialize(
        with_adjusted_log_count(counts, deviations)
        .groupBy(*_OFFICE_SERIES)
        .agg(
            (F.count("*") - 1).alias("other_counts"),
            F.avg(adjusted).alias("level"),
            F.var_pop(adjusted).alias("variance"),
            F.min(adjusted).alias("lowest"),
            F.max(adjusted).alias("highest"),
        )
        .where(
            has_no_history | is_outlier(F.col("lowest")) | is_outlier(F.col("highest"))
        )
    )
    log_stage_metrics(
        "typing errors",
        {"counts_without_history": office_stats.where(has_no_history).count()},
    )
    residual, z_score = _residual_and_z_score(adjusted)
    suspects = office_stats.where(~has_no_history)
    candidates = prefilter_by_keys(counts, suspects, _OFFICE_SERIES).join(
        suspects, _OFFICE_SERIES
    )
    return (
        with_adjusted_log_count(
            candidates, prefilter_by_keys(deviations, suspects, "series_hash")
        )
        .where(is_outlier(adjusted))
        .select(
            "file_id",
            "office_id",
            *get_series_key(facts),
            "month_start",
            "registrations",
            (F.col("registrations") / F.exp(residual)).alias("expected_registrations"),
            F.exp(residual).alias("ratio"),
            z_score.alias("score"),
            "other_counts",
        )
    )


def _compute_monthly_deviations(counts: DataFrame) -> DataFrame:
    """Return the series' ``mean`` log count and manufacturer's deviations, per series and year.

    For each month, ``excess`` sums the deviations of the manufacturer's log counts from their
    series means, and ``reports`` is the number of counts in that sum.
    """

    def sum_over_months(array_col: str) -> Column:
        return F.expr(" + ".join(f"coalesce({array_col}[{i}], 0)" for i in range(12)))

    def sum_by_month(expr_template: str) -> Column:
        return F.array(*[F.expr(f"sum({expr_template.format(i)})") for i in range(12)])

    years = (
        counts.withColumn("log", F.log("registrations"))
        .groupBy(*_SERIES_YEAR, "maker_hash")
        .agg(monthly_sums("log").alias("logs"), monthly_sums("1").alias("counts"))
    )
    window = Window.partitionBy("series_hash")
    mean = F.sum(sum_over_months("logs")).over(window) / F.sum(
        sum_over_months("counts")
    ).over(window)
    years = materialize(years.withColumn("mean", mean))
    maker_deviations = years.groupBy("maker_hash", "year").agg(
        sum_by_month("logs[{0}] - counts[{0}] * mean").alias("excess"),
        sum_by_month("counts[{0}]").alias("reports"),
    )
    joined = join_lookup(years, maker_deviations, ["maker_hash", "year"])
    return joined.select(*_SERIES_YEAR, "mean", "excess", "reports")


def _residual_and_z_score(log_count: Column) -> tuple[Column, Column]:
    """Return a log count's residual and z-score relative to the office's other counts."""
    num_others = F.col("other_counts")
    deviation = log_count - F.col("level")
    correction = F.try_divide(num_others + 1, num_others)
    residual = deviation * correction
    variance = (
        F.col("variance") - F.try_divide(deviation * deviation, num_others)
    ) * correction
    # Even at a stable office, the log of a count n has a variance of about 1 / n. Using the
    # smaller of the observed and expected count avoids flagging a 1 that occurs by chance.
    poisson_variance = F.exp(-F.least(log_count, log_count - residual))
    baseline_variance = F.try_divide(
        F.lit(SHORT_HISTORY_VARIANCE), F.pow(num_others, 2)
    )
    return residual, residual / F.sqrt(
        F.greatest(variance, poisson_variance) + baseline_variance
    )
