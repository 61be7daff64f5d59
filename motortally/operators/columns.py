"""Finding the serial, maker and count columns of a table, whatever its sender called them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from motortally.functions.numbers import is_number
from motortally.functions.text import WHITE_SPACE, is_missing, named

# Names and patterns matched against lowercased column names to infer their role.
SERIAL_NAME = "s no"
MAKER_PATTERN = "maker|manufactur"
COUNT_NAME = "registrations"
COUNT_PATTERN = "reg"
NON_COUNT_COLUMNS = ("year", "month")

# Lineage columns added by this library.
_METADATA_COLUMNS = ("file_id", "row_no", "s_no")


@dataclass(frozen=True)
class ColumnRoles:
    """The names of a table's serial, maker and count columns; None where it has none."""

    serial: str | None
    maker: str | None
    count: str | None


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names, raising ``ValueError`` if that leaves duplicates."""
    names = [name.strip(WHITE_SPACE) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"several columns have the same name once trimmed: {duplicates}"
        )
    return df.toDF(*names)


def infer_column_roles(df: DataFrame, count_col: str | None = None) -> ColumnRoles:
    """Infer each role in turn from the columns that are still unassigned.

    * Serial: ``S No`` or ``s_no``, else the first column regardless of its contents.
    * Maker: the leftmost name matching ``MAKER_PATTERN``.
    * Count, unless given: ``registrations``, else the rightmost name containing ``reg``, else the
      rightmost numeric column. Only that last rule scans data, and only for string columns.
    """
    serial_col = (
        _find_first_match(df.columns, f"^{SERIAL_NAME}$", "^s_no$") or df.columns[0]
    )
    unassigned = [name for name in df.columns if name not in (serial_col, count_col)]
    maker_col = _find_first_match(unassigned, MAKER_PATTERN)
    count_candidates = [name for name in reversed(unassigned) if name != maker_col]
    if count_col is None:
        count_col = _find_first_match(
            count_candidates, f"^{COUNT_NAME}$", COUNT_PATTERN
        )
    elif count_col not in df.columns:
        raise ValueError(f"the count column {count_col!r} is not among {df.columns}")
    return ColumnRoles(
        serial_col,
        maker_col,
        count_col or _find_first_numeric_column(df, count_candidates),
    )


def rename_maker_column(df: DataFrame) -> DataFrame:
    """Rename the maker column to ``manufacturer``, leaving its values unchanged."""
    maker_col = _find_first_match(df.columns, "^manufacturer$", MAKER_PATTERN)
    if maker_col is None:
        raise ValueError(f"none of these columns names a maker: {df.columns}")
    return df.withColumnRenamed(maker_col, "manufacturer")


def _find_first_match(names: list[str], *patterns: str) -> str | None:
    matches = (
        name
        for pattern in patterns
        for name in names
        if re.search(pattern, name.lower())
    )
    return next(matches, None)


def _find_first_numeric_column(df: DataFrame, names: list[str]) -> str | None:
    string_cols, numeric_col = [], None
    for name in names:
        if name.lower() in NON_COUNT_COLUMNS + _METADATA_COLUMNS:
            continue
        if isinstance(df.schema[name].dataType, NumericType):
            numeric_col = name
            break
        if isinstance(df.schema[name].dataType, StringType):
            string_cols.append(name)
    if not string_cols:
        return numeric_col
    columns = [named(name) for name in string_cols]
    non_numeric_counts = df.select(
        [F.count_if(~is_missing(col) & ~is_number(col)) for col in columns]
    )
    return next(
        (
            name
            for name, count in zip(string_cols, non_numeric_counts.first())
            if not count
        ),
        numeric_col,
    )
