"""Cell-level lineage from a dashboard total to the workbook cells that contribute to it.

The drop folder is queried directly. File names encode the vehicle type and year, so files that
cannot match any selection are pruned without being opened.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.functions.file_tags import TAGGED_YEARS, UNKNOWN_TYPE, VEHICLE_TYPES
from motortally.functions.numbers import parse_number, to_count
from motortally.functions.periods import month_start
from motortally.functions.text import trimmed
from motortally.operators.layouts import header_layouts, monthly_layouts, return_cells
from motortally.operators.selections import (
    VIEWS,
    Selection,
    join_selections,
    month_range,
    filter_by_views,
    selection_to_df,
)
from motortally.plans.guards import Delivery
from motortally.plans.project import row_rejection_conditions
from motortally.plans.reporting import log_stage_metrics
from motortally.plans.returns import filter_sheets_by_kind
from motortally.schemas import SERIES_KEY
from motortally.session import materialize
from motortally.sources.returns import scan_returns


@dataclass(frozen=True)
class LineageResult:
    """The source cells, the number of files opened, and the files that were unreadable."""

    cells: DataFrame
    opened_files: int
    unreadable: DataFrame


def trace_selections(
    selections: DataFrame, drop_folder: str, thousands: str | None = None
) -> LineageResult:
    """Return the address, raw text and parsed count of every cell in each selection's total.

    These are the cells that ``run_project`` sums, excluding zero counts. Rows without a category
    are included with a null category, even though a run with ``by_category`` drops them.
    """
    scan = scan_returns(
        selections.sparkSession, drop_folder, *_build_file_filters(selections)
    )
    delivery = Delivery.of_blocks(scan)
    log_stage_metrics(
        "trace",
        {"opened_files": delivery.file_count, "unreadable": delivery.unreadable_count},
    )
    cells = join_selections(
        extract_counted_cells(delivery.blocks, thousands), selections
    )
    return LineageResult(cells.drop("year"), delivery.file_count, delivery.unreadable)


def trace_selection(
    spark: SparkSession,
    selection: Selection,
    drop_folder: str,
    thousands: str | None = None,
) -> LineageResult:
    """Run ``trace_selections`` for a single interactive selection."""
    lineage = trace_selections(
        selection_to_df(spark, selection), drop_folder, thousands
    )
    return replace(lineage, cells=lineage.cells.drop("selection_id"))


def extract_counted_cells(blocks: DataFrame, thousands: str | None = None) -> DataFrame:
    """Extract the count cell of valid monthly rows and the month cells of valid yearly rows."""
    monthly_files, monthly_rows = filter_sheets_by_kind(blocks, yearly=False)
    yearly_files, yearly_rows = filter_sheets_by_kind(blocks, yearly=True)
    monthly_files = materialize(monthly_layouts(monthly_files, monthly_rows))

    def explode_valid_rows(df: DataFrame, count_expr: Column) -> DataFrame:
        cells = df.where(~F.greatest(*row_rejection_conditions())).select(
            "*", F.inline("counted")
        )
        return cells.drop("counted").select(
            "*", with_optimizer_barrier(registrations=count_expr.cast("double"))
        )

    non_negative_count = F.greatest(to_count(F.col("cell"), thousands), F.lit(0))
    monthly_df = explode_valid_rows(
        return_cells(monthly_files, monthly_rows, yearly=False), non_negative_count
    )
    yearly_df = return_cells(header_layouts(yearly_files), yearly_rows, yearly=True)
    cells = monthly_df.unionByName(
        explode_valid_rows(yearly_df, parse_number(F.col("cell"), thousands))
    )
    return cells.where(
        "registrations != 0 AND year IS NOT NULL AND month IS NOT NULL"
    ).select(
        F.col("file_id").alias("file_path"),
        "row_no",
        "col_no",
        *SERIES_KEY[:-1],
        trimmed(F.col("manufacturer")).alias("manufacturer"),
        month_start(F.col("year"), F.col("month")).alias("month_start"),
        "cell",
        "registrations",
        "year",
    )


def _build_file_filters(selections: DataFrame) -> list[Column]:
    """Build file tag predicates, collecting at most 100 years for each of four vehicle types."""
    all_types, (first_month, last_month) = (
        F.lit([*VEHICLE_TYPES, UNKNOWN_TYPE]),
        month_range(),
    )
    first_month = F.greatest(first_month, F.lit(TAGGED_YEARS[0] * 12))
    last_month = F.least(last_month, F.lit(TAGGED_YEARS[-1] * 12 + 11))
    can_match_maker = F.coalesce(
        F.array_size(F.array_compact("manufacturers")) > 0, F.lit(True)
    )
    selected_types = F.array_intersect(
        all_types, F.coalesce("vehicle_types", all_types)
    )
    years_by_type = (
        filter_by_views(selections, *VIEWS)
        .where(can_match_maker & (first_month <= last_month))
        .withColumn("vehicle_type", F.explode(selected_types))
        .withColumn(
            "year",
            F.explode(F.sequence(F.floor(first_month / 12), F.floor(last_month / 12))),
        )
        .groupBy("vehicle_type")
        .agg(F.sort_array(F.collect_set(F.col("year").cast("int"))))
    )
    types_by_years = {}
    for vehicle_type, years in years_by_type.collect():
        types_by_years.setdefault(tuple(years), []).append(vehicle_type)
    predicates = [
        F.col("vehicle_type").isin(t) & F.col("year").isin(*y)
        for y, t in types_by_years.items()
    ]
    return predicates or [F.lit(False)]
