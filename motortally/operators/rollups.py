"""Aggregate totals per series and calendar period.

Rollups and growth are built from *year rows*: one row per series and ``year``, with a ``totals``
array of the twelve monthly sums (null for months without data). Compared with one row per month,
up to twelve times fewer keys are hashed, shuffled and sorted. Sums are partially aggregated before
the shuffle, so a dominant series does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.numbers import to_numeric_column
from motortally.functions.periods import MONTHS, format_quarter
from motortally.operators.reshape import (
    find_month_columns,
    with_calendar_columns,
    with_calendar_year,
)
from motortally.schemas import get_series_key

# Source row count per total. Distinguishes a month with no remaining rows from a total of 0.
SOURCE_ROWS = "source_rows"


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using predicates that push down to Parquet."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_complete_facts(facts_df: DataFrame) -> DataFrame:
    """Keep the rows whose series key columns and ``month_start`` are all non-null."""
    return drop_null_rows(facts_df, [*get_series_key(facts_df), "month_start"])


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the sorted distinct values of ``year``, which are few enough to collect safely."""
    return sorted(df.agg(F.collect_set("year")).first()[0])


def build_year_rows(
    facts_df: DataFrame,
    keys: Sequence[str] | None = None,
    measure_col: str = "registrations",
) -> DataFrame:
    """Build year rows from a long table with ``month_start``.

    Rows with a null key are dropped, and a null measure counts as 0.
    """
    keys = keys or get_series_key(facts_df)
    dated_df = drop_null_rows(facts_df, [*keys, "month_start"]).select(
        *keys,
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.coalesce(measure_col, F.lit(0)).alias("amount"),
    )
    return dated_df.groupBy(*keys, "year").agg(monthly_sums("amount").alias("totals"))


def build_year_rows_with_counts(facts_df: DataFrame) -> DataFrame:
    """Build year rows that also sum the ``source_rows`` column by month."""
    dated_df = filter_complete_facts(facts_df).withColumns(
        {"year": F.year("month_start"), "month": F.month("month_start")}
    )
    return dated_df.groupBy(*get_series_key(facts_df), "year").agg(
        monthly_sums("coalesce(registrations, 0)").alias("totals"),
        monthly_sums(SOURCE_ROWS).alias(SOURCE_ROWS),
    )


def monthly_sums(value_expr: str) -> Column:
    """Aggregate ``value_expr`` into an array of twelve sums by ``month``, null for empty months."""
    sums_sql = ", ".join(
        f"sum(if(month = {month}, {value_expr}, NULL))" for month in MONTHS
    )
    return F.expr(f"array({sums_sql})")


def build_year_rows_from_wide(
    wide_df: DataFrame, keys: Sequence[str] | None = None, thousands: str | None = None
) -> DataFrame:
    """Build year rows from a table with month columns. Null or non-numeric cells count as 0.

    Rows with a null key are dropped, and months without a column are null.
    """
    zero = F.lit(0)
    sum_exprs = {
        month: F.coalesce(F.sum(to_numeric_column(wide_df, name, thousands)), zero)
        for month, name in find_month_columns(wide_df).items()
    }
    return _aggregate_by_series_year(
        wide_df, keys, _to_month_array(sum_exprs).alias("totals")
    )


def build_year_rows_from_reported_cells(
    wide_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Build year rows in which a month is null unless at least one of its cells is numeric.

    The ``reported_cells`` array counts the numeric cells per month.
    """
    cells = {
        month: to_numeric_column(wide_df, name)
        for month, name in find_month_columns(wide_df).items()
    }
    return _aggregate_by_series_year(
        wide_df,
        keys,
        _to_month_array({month: F.sum(cell) for month, cell in cells.items()}).alias(
            "totals"
        ),
        _to_month_array({month: F.count(cell) for month, cell in cells.items()}).alias(
            "reported_cells"
        ),
    )


def merge_year_rows(year_rows_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll year rows up to a coarser key by summing their totals element-wise."""
    sums_sql = ", ".join(f"sum(totals[{month - 1}])" for month in MONTHS)
    return year_rows_df.groupBy(*keys, "year").agg(
        F.expr(f"array({sums_sql})").alias("totals")
    )


def quarter_totals(totals_col: str) -> Column:
    """Sum an array of monthly totals into four quarters, null where all three months are null."""
    quarter_exprs = []
    for start_index in range(0, 12, 3):
        month_exprs = [
            f"{totals_col}[{index}]" for index in range(start_index, start_index + 3)
        ]
        sum_sql = " + ".join(f"coalesce({month_expr}, 0)" for month_expr in month_exprs)
        quarter_exprs.append(
            f"if(coalesce({', '.join(month_exprs)}) IS NULL, NULL, {sum_sql})"
        )
    return F.expr(f"array({', '.join(quarter_exprs)})")


def explode_months(year_rows_df: DataFrame) -> DataFrame:
    """Explode year rows into one row per month with data, adding its total and calendar columns."""
    months_df = year_rows_df.withColumn("month", F.expr("explode(sequence(1, 12))"))
    totals_df = months_df.withColumn("registrations", F.expr("totals[month - 1]"))
    return with_calendar_columns(totals_df.where("registrations IS NOT NULL"))


def explode_quarters(year_rows_df: DataFrame) -> DataFrame:
    """Explode year rows into one row per quarter with data, adding its label and total."""
    return (
        year_rows_df.withColumn("quarters", quarter_totals("totals"))
        .withColumn("quarter", F.expr("explode(sequence(1, 4))"))
        .select(
            "*",
            format_quarter(F.col("year"), F.col("quarter")).alias("year_quarter"),
            F.expr("quarters[quarter - 1]").alias("registrations"),
        )
        .where("registrations IS NOT NULL")
    )


def monthly_rollup(facts_df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Sum registrations per series and month, omitting months without data."""
    keys = keys or get_series_key(facts_df)
    months_df = explode_months(build_year_rows(facts_df, keys))
    return months_df.select(*keys, "month_start", "year", "month", "registrations")


def quarterly_rollup(
    facts_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Sum registrations and count months with data per series and quarter, omitting empty quarters."""
    keys = keys or get_series_key(facts_df)
    month_count = F.expr("size(array_compact(slice(totals, 3 * quarter - 2, 3)))")
    return explode_quarters(build_year_rows(facts_df, keys)).select(
        *keys,
        "year",
        "quarter",
        "year_quarter",
        "registrations",
        month_count.alias("months_present"),
    )


def _to_month_array(cols_by_month: dict[int, Column]) -> Column:
    return F.array(
        *[
            cols_by_month[month] if month in cols_by_month else F.lit(None)
            for month in MONTHS
        ]
    )


def _aggregate_by_series_year(
    wide_df: DataFrame, keys: Sequence[str] | None, *agg_exprs: Column
) -> DataFrame:
    group_keys = [*(keys or get_series_key(wide_df)), "year"]
    return (
        drop_null_rows(with_calendar_year(wide_df), group_keys)
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
