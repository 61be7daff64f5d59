"""Growth job: build monthly and quarterly growth tables from a wide table of month columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.operators.columns import trim_headers, rename_maker_column
from motortally.operators.growth import monthly_growth, quarterly_growth
from motortally.operators.reshape import find_month_columns, with_calendar_year
from motortally.operators.rollups import build_year_rows_from_wide
from motortally.operators.selections import MONTHLY, QUARTERLY, VIEWS, view_sort_columns
from motortally.operators.summaries import (
    profile_growth_run,
    qoq_sample,
    top_makers,
    type_summary,
    yoy_sample,
)
from motortally.plans.reporting import observe_counts, log_stage_metrics
from motortally.session import materialize, run_concurrently
from motortally.sinks.clustered import MakerTable
from motortally.sinks.table import Table


@dataclass(frozen=True)
class GrowthRun:
    """Growth job result: the output tables keyed by view, and the row count after each stage."""

    tables: dict[str, DataFrame]
    counts: dict[str, int]


def growth_table(spark: SparkSession, output: str, view: str) -> Table:
    """Return the output table for a view.

    The monthly table is sorted by date, so it can be partitioned by year. The quarterly table is
    sorted by series and relies on row group skipping by type and name instead.
    """
    partition_by = ["year"] if view == MONTHLY else []
    return MakerTable(spark, f"{output}/{view.lower()}_growth", *partition_by)


def run_growth(
    wide_df: DataFrame,
    output: str,
    views: Sequence[str] = VIEWS,
    signed: bool = False,
    thousands: str | None = None,
    run_id: str | None = None,
) -> GrowthRun:
    """Write ``monthly_growth`` and ``quarterly_growth``, or only the tables for ``views``.

    ``wide_df`` requires a maker column, ``vehicle_type``, ``year`` and some of ``JAN`` to ``DEC``
    or ``month_1`` to ``month_12``. If present, ``vehicle_category`` is part of the series key.
    ``thousands`` is the thousands separator to accept.
    """
    wide_df, spark = standardize_wide_table(wide_df), wide_df.sparkSession
    wide_df, get_input_counts = observe_counts(
        with_calendar_year(wide_df), loaded=F.count("*"), dated=F.count("year")
    )
    year_rows = build_year_rows_from_wide(wide_df, thousands=thousands)
    if len(views) > 1:
        year_rows = materialize(year_rows)

    def write_view(view: str) -> tuple[DataFrame, int]:
        compute_growth = {MONTHLY: monthly_growth, QUARTERLY: quarterly_growth}[view]
        growth_df = compute_growth(year_rows, signed=signed).orderBy(
            *view_sort_columns(year_rows, view)
        )
        growth_df, get_output_counts = observe_counts(growth_df, size=F.count("*"))
        table = growth_table(spark, output, view).replace(growth_df, run_id=run_id)
        return table.read(), get_output_counts()["size"]

    tables, row_counts = zip(
        *run_concurrently(spark, [partial(write_view, view) for view in views])
    )
    input_counts = get_input_counts()
    counts = {
        "wide_rows": input_counts["loaded"],
        "long_rows": input_counts["dated"] * len(find_month_columns(wide_df)),
    }
    counts |= {
        f"{view.lower()}_rows": row_count for view, row_count in zip(views, row_counts)
    }
    return GrowthRun(dict(zip(views, tables)), log_stage_metrics("growth", counts))


def report_growth_summaries(
    wide_df: DataFrame, monthly_df: DataFrame
) -> dict[str, list[dict]]:
    """Log and return a run's profile, sample rows, vehicle type summary and top ten makers."""
    reports = {
        "profile": profile_growth_run(standardize_wide_table(wide_df)),
        "yoy_sample": yoy_sample(monthly_df),
        "qoq_sample": qoq_sample(monthly_df),
        "type_summary": type_summary(monthly_df).orderBy("vehicle_type"),
        "top_makers": top_makers(monthly_df),
    }
    results = run_concurrently(
        wide_df.sparkSession, [df.collect for df in reports.values()]
    )
    return {
        title: [log_stage_metrics(title, row.asDict()) for row in rows]
        for title, rows in zip(reports, results)
    }


def standardize_wide_table(wide_df: DataFrame) -> DataFrame:
    """Trim the column names and rename the maker column to ``manufacturer``."""
    return rename_maker_column(trim_headers(wide_df))
