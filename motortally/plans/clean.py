"""Cleaning job: transform combined monthly sheets into one numbered row per maker and year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.operators.cleaning import (
    can_pivot,
    clean_and_pivot,
    clean_rows,
    pivot_key,
    get_rejected_rows,
    fill_missing_serials,
)
from motortally.operators.columns import infer_column_roles, trim_headers
from motortally.operators.numbering import with_row_number
from motortally.operators.reshape import drop_empty_months
from motortally.plans.reporting import observe_counts, log_stage_metrics
from motortally.sinks.table import Table

CLEANED_TABLE = "cleaned"
QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class CleaningRun:
    table: Table
    counts: dict[str, int]


def run_cleaning(
    combined_df: DataFrame,
    output: str,
    count_column: str | None = None,
    thousands: str | None = None,
    by_month: bool = True,
    run_id: str | None = None,
) -> CleaningRun:
    """Drop invalid rows, sum duplicates, pivot the months present, number and write ``cleaned``.

    Input without a month, maker or count column cannot be pivoted, so its cleaned rows are written
    as is. ``by_month=False`` drops the month column if present. ``count_column`` overrides count
    column inference, and ``thousands`` is the thousands separator to accept.
    """
    combined_df = trim_headers(combined_df)
    if not by_month:
        combined_df = combined_df.drop("month")
    roles = infer_column_roles(combined_df, count_column)
    combined_df = fill_missing_serials(combined_df, roles)
    if can_pivot(combined_df, roles):
        pivoted_df = clean_and_pivot(combined_df, roles, thousands)
        cleaned_df = drop_empty_months(
            with_row_number(pivoted_df, pivot_key(combined_df))
        )
    else:
        cleaned_df = clean_rows(combined_df, roles, thousands)
    cleaned_df, get_output_counts = observe_counts(
        cleaned_df, cleaned_rows=F.count("*")
    )
    table = Table(combined_df.sparkSession, f"{output}/{CLEANED_TABLE}").replace(
        cleaned_df, run_id=run_id
    )
    counts = {**get_output_counts(), "cleaned_columns": len(cleaned_df.columns)}
    return CleaningRun(table, log_stage_metrics("cleaned", counts))


def run_quarantine(
    combined_df: DataFrame,
    output: str,
    count_column: str | None = None,
    thousands: str | None = None,
) -> Table:
    """Write every row that cleaning rejects to ``quarantine``, with all columns and a ``reason``."""
    combined_df = trim_headers(combined_df)
    roles = infer_column_roles(combined_df, count_column)
    rejected_df = get_rejected_rows(
        fill_missing_serials(combined_df, roles), roles, thousands
    )
    return Table(combined_df.sparkSession, f"{output}/{QUARANTINE_TABLE}").replace(
        rejected_df
    )
