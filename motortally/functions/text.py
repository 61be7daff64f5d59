"""Column expressions for trimming whitespace and detecting blank or missing cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings treated as missing values. These match the pandas defaults.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def trimmed(cell: Column) -> Column:
    """Cast to string and trim Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(cell.cast("string"), F.lit(WHITE_SPACE))


def is_blank(cell: Column) -> Column:
    """Return whether the cell is null, empty or whitespace-only."""
    return cell.isNull() | (F.ltrim(cell.cast("string"), F.lit(WHITE_SPACE)) == "")


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or exactly matches a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def missing_as_null(cell: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~is_missing(cell), cell)
