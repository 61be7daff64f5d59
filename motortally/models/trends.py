"""Linear trends, a more stable measure of growth than comparing individual months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.operators.rollups import explode_months, build_year_rows
from motortally.schemas import get_series_key


def fit_trends(facts: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series with two or more months, skipping missing months.

    ``slope`` is the change per month, ``intercept`` is the fitted value in the series' first month
    and ``r_squared`` is the fraction of variance explained (null if the totals are constant).
    """
    month_index = F.col("year") * 12 + F.col("month")
    total = F.col("registrations")
    slope = F.regr_slope(total, month_index)
    r_squared = F.try_divide(slope * F.covar_pop(total, month_index), F.var_pop(total))
    return (
        explode_months(build_year_rows(facts))
        .groupBy(*get_series_key(facts))
        .agg(
            F.count("*").cast("int").alias("months_present"),
            slope.alias("slope"),
            (F.avg(total) - slope * (F.avg(month_index) - F.min(month_index))).alias(
                "intercept"
            ),
            F.when(F.min(total) < F.max(total), r_squared).alias("r_squared"),
        )
        .where("months_present >= 2")
    )
