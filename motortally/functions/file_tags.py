"""Extract the vehicle type, year and month from file names.

Senders follow no naming convention, so tags are matched case-insensitively anywhere in the name,
including inside words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from motortally.functions.periods import MONTH_NAMES, month_number

# Two-, three- and four-wheelers, in order of match precedence.
VEHICLE_TYPES = ("2W", "3W", "4W")
UNKNOWN_TYPE = "Unknown"
YEAR_PATTERN = "20[0-9]{2}"
TAGGED_YEARS = range(2000, 2100)
MONTH_PATTERN = "(?i)" + "|".join(MONTH_NAMES)

TAG_COLUMNS = ("vehicle_type", "year", "month")


def extract_vehicle_type(file_name: Column) -> Column:
    """Return the first entry of ``VEHICLE_TYPES`` found in the file name, or ``Unknown``."""
    matches = [
        F.when(file_name.rlike(f"(?i){label}"), label) for label in VEHICLE_TYPES
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN_TYPE))


def extract_year(file_name: Column) -> Column:
    """Return the leftmost year from 2000 to 2099, or null if there is none."""
    return F.regexp_substr(file_name, F.lit(YEAR_PATTERN)).cast("int")


def extract_month(file_name: Column) -> Column:
    """Return the month number of the leftmost month abbreviation, or null if there is none."""
    return month_number(F.regexp_extract(file_name, MONTH_PATTERN, 0))


def extract_file_tags(file_name: Column) -> dict[str, Column]:
    """Return all three tag expressions keyed by column name, for use with ``withColumns``."""
    return dict(
        zip(
            TAG_COLUMNS,
            (
                extract_vehicle_type(file_name),
                extract_year(file_name),
                extract_month(file_name),
            ),
        )
    )


def parse_file_tags(file_name: str) -> dict[str, str | int | None]:
    """Parse the same tags in plain Python, to prune listed files before Spark reads them."""
    labels = (
        label
        for label in VEHICLE_TYPES
        if re.search(f"(?i){label}", file_name, re.ASCII)
    )
    year_match, month_match = (
        re.search(pattern, file_name, re.ASCII)
        for pattern in (YEAR_PATTERN, MONTH_PATTERN)
    )
    month = month_match and MONTH_NAMES.index(month_match[0].lower()) + 1
    return dict(
        zip(
            TAG_COLUMNS,
            (next(labels, UNKNOWN_TYPE), year_match and int(year_match[0]), month),
        )
    )
