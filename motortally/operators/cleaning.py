"""Filter title, total, blank and zero rows out of combined sheets and report what was dropped."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.functions.numbers import (
    is_number,
    to_numeric_column,
    parse_number,
    to_count,
)
from motortally.functions.periods import month_or_null, calendar_year
from motortally.functions.text import is_blank, named, trimmed
from motortally.operators.columns import ColumnRoles
from motortally.operators.joins import join_lookup
from motortally.operators.reshape import pivot_months
from motortally.operators.rollups import drop_null_rows
from motortally.schemas import get_series_key

# Lowercase values of the serial or maker cell that identify a sheet's total row.
TOTAL_LABELS = ("total", "grand total", "all")


def pivot_key(df: DataFrame) -> list[str]:
    """Return the key columns of the cleaned table, in the sort order used for its serials."""
    return ["manufacturer", "year", *get_series_key(df)[:-1]]


def can_pivot(df: DataFrame, roles: ColumnRoles) -> bool:
    return "month" in df.columns and None not in (roles.maker, roles.count)


def fill_missing_serials(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Fill in serials from ``s_no`` for files that have none, so their rows pass the serial check.

    Total rows are left unfilled so that the check still rejects them. Does nothing unless the
    DataFrame has ``file_path`` and ``s_no`` columns.
    """
    if not {"file_path", "s_no"} <= set(df.columns) or roles.serial == "s_no":
        return df
    serial = named(roles.serial)
    file_flags = df.groupBy("file_path").agg(
        (F.count(serial) == 0).alias("_unnumbered")
    )
    should_fill = F.col("_unnumbered")
    if roles.maker:
        should_fill &= ~F.coalesce(
            F.lower(trimmed(named(roles.maker))), F.lit("")
        ).isin(*TOTAL_LABELS)
    filled = F.when(should_fill, F.col("s_no").cast("string")).otherwise(
        serial.cast("string")
    )
    columns = [
        filled.alias(name) if name == roles.serial else named(name)
        for name in df.columns
    ]
    return join_lookup(df, file_flags, "file_path", "left").select(columns)


def clean_rows(
    df: DataFrame, roles: ColumnRoles, thousands: str | None = None
) -> DataFrame:
    """Keep rows with a numeric serial, a maker and a positive count, skipping unassigned roles.

    The maker is trimmed into ``manufacturer`` and the count parsed into integer ``registrations``.
    The serial is dropped, other columns pass through, and rows are not deduplicated.
    """
    if roles.serial:
        df = df.where(is_number(named(roles.serial))).drop(named(roles.serial))
    if roles.count:
        count = to_count(named(roles.count), thousands)
        df = _replace_column(df, roles.count, "registrations", count).where(
            "registrations > 0"
        )
    if roles.maker:
        maker = trimmed(named(roles.maker))
        df = _replace_column(df, roles.maker, "manufacturer", maker).where(
            "manufacturer != ''"
        )
    return df


def clean_and_pivot(
    df: DataFrame, roles: ColumnRoles, thousands: str | None = None
) -> DataFrame:
    """Clean and pivot to one row per maker, year, type and category, with a column per month."""
    cleaned = clean_rows(df.withColumns(_parse_calendar_keys(df)), roles, thousands)
    return pivot_months(cleaned, pivot_key(df))


def merge_duplicates(cleaned: DataFrame) -> DataFrame:
    """Sum cleaned rows per series and month, with the number of source rows and files."""
    keys = [*get_series_key(cleaned), "year", "month"]
    return (
        drop_null_rows(cleaned, keys)
        .groupBy(*keys)
        .agg(
            F.sum("registrations").alias("registrations"),
            F.count("*").alias("source_rows"),
            F.count_distinct("file_id").alias("source_files"),
        )
    )


def get_rejected_rows(
    df: DataFrame, roles: ColumnRoles, thousands: str | None = None
) -> DataFrame:
    """Return the raw rows that cleaning rejects, with the first failed check as ``reason``."""
    checks = _build_validation_checks(roles, thousands)
    if can_pivot(df, roles):
        checks["null_key"] = _has_keys(df)
    reason = F.coalesce(
        *[F.when(~condition, name) for name, condition in checks.items()]
    )
    input_columns = [_prefix_on_collision(name, "reason") for name in df.columns]
    return df.select(*input_columns, with_optimizer_barrier(reason=reason)).where(
        "reason IS NOT NULL"
    )


def count_rows_by_stage(
    df: DataFrame, roles: ColumnRoles, thousands: str | None = None
) -> DataFrame:
    """Return one row with the input file and row counts and the rows left after each stage."""
    checks = _build_validation_checks(roles, thousands)
    stages = {
        "loaded_rows": F.lit(True),
        "after_serial": checks["bad_serial"],
        "after_maker": checks["blank_maker"],
        "after_count": checks["not_positive"],
        "after_keys": _has_keys(df),
    }
    flagged = df.withColumns({**stages, "manufacturer": trimmed(named(roles.maker))})
    cumulative_checks = dict(zip(stages, accumulate(map(F.col, stages), and_)))
    is_valid = cumulative_checks["after_keys"]
    # Rejected rows share one null key. A bitmask of months gives each key's merged row count.
    month_mask = F.bit_or(F.when(is_valid, F.expr("shiftleft(1, month)")))
    per_key = flagged.groupBy(
        [F.when(is_valid, F.col(name)) for name in pivot_key(df)]
    ).agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in cumulative_checks.items()
        ],
        F.bit_count(month_mask).alias("merged_rows"),
        F.max(is_valid.cast("int")).alias("pivoted_rows"),
    )
    per_file = df.select("file_id").distinct().select(F.lit(1).alias("file_count"))
    metrics = ["file_count", *stages, "merged_rows", "pivoted_rows"]
    partial_counts = per_file.unionByName(
        per_key.select(metrics[1:]), allowMissingColumns=True
    )
    return partial_counts.select(
        [F.zeroifnull(F.sum(name)).alias(name) for name in metrics]
    )


def thousands_separator_loss(
    df: DataFrame, roles: ColumnRoles, thousands: str = ","
) -> DataFrame:
    """Compare totals without and with counts such as ``1,234``, per affected maker and year."""
    checks = _build_validation_checks(roles, None)
    counts = df.where(
        checks["bad_serial"] & checks["blank_maker"] & _has_keys(df)
    ).select(
        trimmed(named(roles.maker)).alias("manufacturer"),
        "year",
        F.greatest(to_count(named(roles.count)), F.lit(0)).alias("strict"),
        F.greatest(to_count(named(roles.count), thousands), F.lit(0)).alias("lenient"),
    )
    return (
        counts.groupBy("manufacturer", "year")
        .agg(
            F.count_if(F.col("strict") != F.col("lenient")).alias("affected_rows"),
            F.sum("strict").alias("strict_total"),
            F.sum("lenient").alias("lenient_total"),
        )
        .where("affected_rows > 0")
    )


def reconcile_totals(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compare the stated total with the sum of valid counts, for each file with a total row.

    A negative ``difference`` suggests counts lost in ``dropped_rows``; a positive one suggests
    duplicate rows. The last total row is used, and it may contain commas as thousands separators.
    """
    checks = _build_validation_checks(roles, None)
    serial, maker = (
        F.lower(trimmed(named(name))) for name in (roles.serial, roles.maker)
    )
    is_total = ~checks["bad_serial"] & (
        serial.isin(*TOTAL_LABELS) | maker.isin(*TOTAL_LABELS)
    )
    parsed = with_optimizer_barrier(
        stated=F.when(is_total, parse_number(named(roles.count), ",").cast("bigint")),
        kept=F.when(
            checks["bad_serial"] & checks["blank_maker"], to_count(named(roles.count))
        ),
    )
    stated = F.col("stated")
    valid_count = F.greatest("kept", F.lit(0))
    return (
        df.select("file_id", "row_no", parsed)
        .groupBy("file_id")
        .agg(
            F.max_by(stated, F.when(stated.isNotNull(), F.col("row_no"))).alias(
                "stated_total"
            ),
            F.sum(valid_count).alias("kept_total"),
            F.count_if(valid_count > 0).alias("kept_rows"),
            F.count_if((valid_count == 0) & stated.isNull()).alias("dropped_rows"),
        )
        .where("stated_total IS NOT NULL")
        .withColumn("difference", F.col("kept_total") - F.col("stated_total"))
    )


def _replace_column(
    df: DataFrame, old_name: str, new_name: str, value: Column
) -> DataFrame:
    """Replace column ``old_name`` with ``value`` aliased as ``new_name``, keeping its position."""
    cleaned = F.col("_cleaned").alias(new_name)
    columns = [
        cleaned if name == old_name else _prefix_on_collision(name, new_name)
        for name in df.columns
    ]
    return df.select("*", with_optimizer_barrier(_cleaned=value)).select(columns)


def _prefix_on_collision(name: str, reserved_name: str) -> Column:
    """Return column ``name``, prefixed with ``raw_`` if it collides with ``reserved_name``."""
    return (
        named(name).alias(f"raw_{name}")
        if name.lower() == reserved_name
        else named(name)
    )


def _build_validation_checks(
    roles: ColumnRoles, thousands: str | None
) -> dict[str, Column]:
    """Return the pass conditions of ``clean_rows`` in order, keyed by rejection reason."""
    checks = {}
    if roles.serial:
        checks["bad_serial"] = is_number(named(roles.serial))
    if roles.maker:
        checks["blank_maker"] = ~is_blank(named(roles.maker))
    if roles.count:
        parsed_count = parse_number(named(roles.count), thousands)
        checks["bad_count"] = parsed_count.isNotNull()
        checks["not_positive"] = F.coalesce(parsed_count >= 1, F.lit(False))
    return checks


def _has_keys(df: DataFrame) -> Column:
    keys = [*map(F.col, get_series_key(df)[:-1]), *_parse_calendar_keys(df).values()]
    return reduce(and_, [key.isNotNull() for key in keys])


def _parse_calendar_keys(df: DataFrame) -> dict[str, Column]:
    """Parse year and month of any input type as integers; invalid values become null."""
    return {
        "year": calendar_year(to_numeric_column(df, "year")),
        "month": month_or_null(to_numeric_column(df, "month")),
    }
