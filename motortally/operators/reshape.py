"""Pivot and unpivot between long (one row per month) and wide (one column per month) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.functions.numbers import to_numeric_column
from motortally.functions.periods import (
    MONTH_NAMES,
    MONTHS,
    calendar_year,
    month_start,
    format_quarter,
    month_to_quarter,
)
from motortally.functions.text import WHITE_SPACE, named

PIVOT_COLUMNS = tuple(f"month_{month}" for month in MONTHS)

_MONTH_OF_COLUMN = {
    **dict(zip(MONTH_NAMES, MONTHS)),
    **dict(zip(PIVOT_COLUMNS, MONTHS)),
}


def find_month_columns(wide_df: DataFrame) -> dict[int, str]:
    """Map month numbers to the columns named ``JAN`` to ``DEC`` or ``month_1`` to ``month_12``."""
    month_cols = {}
    for name in wide_df.columns:
        month = _MONTH_OF_COLUMN.get(name.strip(WHITE_SPACE).lower())
        if month and month_cols.setdefault(month, name) != name:
            raise ValueError(
                f"the columns {month_cols[month]!r} and {name!r} name the same month"
            )
    if not month_cols:
        raise ValueError(f"none of these columns names a month: {wide_df.columns}")
    return dict(sorted(month_cols.items()))


def with_calendar_year(wide_df: DataFrame) -> DataFrame:
    """Cast ``year`` to an integer, or null if it is not a valid calendar year."""
    return wide_df.withColumn("year", calendar_year(to_numeric_column(wide_df, "year")))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Derive ``month_start``, ``quarter`` and ``year_quarter`` from ``year`` and ``month``."""
    year, month = F.col("year"), F.col("month")
    quarter = month_to_quarter(month)
    return df.withColumns(
        {
            "month_start": month_start(year, month),
            "quarter": quarter,
            "year_quarter": format_quarter(year, quarter),
        }
    )


def pivot_months(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``registrations`` into ``month_1`` to ``month_12`` per key, with 0 for missing months.

    Rows with a null key or month are dropped. Conditional sums aggregate duplicate keys and pivot
    in one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    month = F.col("month")
    registrations = F.col("registrations")
    sum_exprs = [
        F.sum(F.when(month == month_number, registrations).otherwise(0)).alias(name)
        for month_number, name in zip(MONTHS, PIVOT_COLUMNS)
    ]
    return df.dropna(subset=[*keys, "month"]).groupBy(*keys).agg(*sum_exprs)


def drop_empty_months(pivoted_df: DataFrame) -> DataFrame:
    """Drop the month columns with no non-zero values. Runs one aggregation to find them."""
    data_flags = pivoted_df.select(
        [F.bool_or(F.col(name) != 0) for name in PIVOT_COLUMNS]
    ).first()
    return pivoted_df.drop(
        *[name for name, has_data in zip(PIVOT_COLUMNS, data_flags) if not has_data]
    )


def with_all_months(pivoted_df: DataFrame) -> DataFrame:
    """Add any month columns missing from a pivoted table, filled with zeros."""
    missing_cols = [name for name in PIVOT_COLUMNS if name not in pivoted_df.columns]
    return pivoted_df.withColumns(
        {name: F.lit(0).cast("bigint") for name in missing_cols}
    )


def unpivot_months(wide_df: DataFrame, thousands: str | None = None) -> DataFrame:
    """Unpivot month columns into rows and add calendar columns, dropping rows with no valid year.

    ``registrations`` is 0 for null or non-numeric cells; fractions and negatives are preserved.
    """
    month_cols = find_month_columns(wide_df)
    has_mixed_types = (
        len({wide_df.schema[name].dataType for name in month_cols.values()}) > 1
    )
    cells = [
        named(name).cast("string") if has_mixed_types else named(name)
        for name in month_cols.values()
    ]
    long_df = (
        with_calendar_year(wide_df)
        .where(F.col("year").isNotNull())
        .drop("month", "registrations")
        .select("*", F.posexplode(F.array(*cells)).alias("month", "registrations"))
        .drop(*[named(name) for name in month_cols.values()])
    )
    parsed_cols = {
        "month": F.lit(list(month_cols))[F.col("month")],
        "registrations": F.coalesce(
            to_numeric_column(long_df, "registrations", thousands), F.lit(0)
        ),
    }
    return with_calendar_columns(long_df.withColumns(parsed_cols))
