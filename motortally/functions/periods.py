"""Column expressions for calendar months and quarters."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as they appear in headers and file names.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTHS = tuple(range(1, 13))


def month_number(name: Column) -> Column:
    """Map ``JAN`` to ``DEC`` (case-insensitive) to 1 to 12, and anything else to null."""
    lowercase_name = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    position = F.find_in_set(lowercase_name, F.lit(",".join(MONTH_NAMES)))
    return F.when(position > 0, position)


def calendar_year(number: Column) -> Column:
    """Cast to an integer year, returning null outside the valid range of 1 to 9999."""
    year = number.try_cast("int")
    return F.when(year.between(1, 9999), year)


def month_or_null(number: Column) -> Column:
    """Cast to an integer month, returning null outside the valid range of 1 to 12."""
    month = number.try_cast("int")
    return F.when(month.between(1, 12), month)


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def month_index(day: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_at(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return month_start(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1)


def format_month(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2023-01``."""
    return F.date_format(day, "yyyy-MM")


def month_to_quarter(month: Column) -> Column:
    return ((month + 2) / 3).cast("int")


def format_quarter(year: Column, quarter: Column) -> Column:
    """Format a year and quarter, e.g. ``2023-Q1``."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))
