"""Parse manually entered numbers, and compute, round and format percentages.

All expressions return null instead of raising, whether or not ANSI mode is enabled. Operands are
typed explicitly because each nested implicit cast costs the analyzer an extra pass over the plan.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from motortally.functions.text import named, trimmed

# Decimal notation in ASCII digits. A plain cast would also accept "12d", "NaN" and "inf".
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spreadsheets store 15 significant digits, so longer values cannot be exact counts.
MAX_DIGITS = 15


def parse_number(cell: Column, thousands: str | None = None) -> Column:
    """Parse the trimmed cell as a double. Return null if it is invalid or its magnitude is >= 10^15.

    Digit grouping such as ``1,234`` is accepted only if ``thousands`` specifies the separator.
    """
    text = cell.cast("string")
    if thousands:
        text = F.replace(text, F.lit(thousands))
    # Fast path: nearly all cells contain only digits, and skipping the regex is four times faster.
    is_digits_only = (F.ltrim(text, F.lit(string.digits)) == "") & F.octet_length(
        text
    ).between(1, MAX_DIGITS)
    trimmed_text = trimmed(text)
    value = trimmed_text.try_cast("double")
    return F.when(is_digits_only, text.try_cast("bigint").cast("double")).when(
        trimmed_text.rlike(NUMBER_PATTERN) & (F.abs(value) < 10.0**MAX_DIGITS), value
    )


def is_number(cell: Column) -> Column:
    return parse_number(cell).isNotNull()


def to_count(cell: Column, thousands: str | None = None) -> Column:
    """Parse the cell as a number truncated toward zero, defaulting to 0 if it is not numeric."""
    return F.coalesce(parse_number(cell, thousands).cast("bigint"), F.lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN (which Spark orders above infinity) with null."""
    return F.when(F.abs(value) < math.inf, value)


def to_numeric_column(df: DataFrame, name: str, thousands: str | None = None) -> Column:
    """Convert a column to bigint if it is integral, otherwise to a finite double or null."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return named(name).cast("bigint")
    if isinstance(data_type, NumericType):
        return finite_or_null(named(name).cast("double"))
    return parse_number(named(name), thousands)


def round_to_hundredths(value: Column) -> Column:
    """Return the value as a whole number of hundredths, rounding half to even."""
    return F.rint(value * 100.0)


def growth_pct(total: Column, earlier: Column, signed: bool = False) -> Column:
    """Return the percentage change to two decimal places, or null unless ``earlier`` is positive.

    The change is absolute unless ``signed`` is set, so a decrease from 100 to 50 returns 50.
    """
    base = earlier.cast("double")
    change = F.try_divide(total.cast("double") - base, base) * 100.0
    # Adding 0.0 normalizes the -0.0 produced by rounding a tiny decrease.
    rounded = (
        round_to_hundredths(change) / 100.0 + 0.0
        if signed
        else round_to_hundredths(F.abs(change)) / 100.0
    )
    return F.when(base > 0.0, finite_or_null(rounded))


def share_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half to even at two decimal places.

    ``total`` is a sum of manually entered decimals. Its floating-point error is removed first, so
    that a value such as 1.015 is treated as an exact tie.
    """
    return F.rint(F.try_divide(F.round(total * 100.0, 4), count)) / 100


def count_text(total: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1,234,567``."""
    return F.format_number(total, 0)


def percent_text(percentage: Column) -> Column:
    """Format a percentage already rounded to two decimal places, e.g. ``1234.50%``."""
    return F.when(percentage.isNotNull(), F.format_string("%.2f%%", percentage))
