"""Build both growth tables and all panels from one folder of monthly and yearly returns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.functions.numbers import is_number, parse_number, to_count
from motortally.functions.periods import MONTH_NAMES
from motortally.functions.text import is_blank, trimmed
from motortally.operators.layouts import (
    header_layouts,
    monthly_layouts,
    monthly_return_rows,
    yearly_return_rows,
)
from motortally.plans.dashboard import query_views
from motortally.plans.growth import run_growth
from motortally.plans.guards import Delivery, NoValidRowsError
from motortally.plans.reporting import observe_counts, log_stage_metrics
from motortally.plans.returns import ProcessingOptions, filter_sheets_by_kind
from motortally.schemas import get_series_key
from motortally.session import materialize, run_concurrently
from motortally.sinks.table import Table
from motortally.sources.drop_folder import read_drop_folder
from motortally.sources.workbooks import get_sheet_headers

# Manufacturer values that identify a sheet's total row (ASCII case-insensitive).
TOTAL_LINE_PATTERN = r"(?i)\A(all|total)\z"
# Rejection reasons, in the order the checks are applied.
REJECTION_REASONS = (
    "bad_serial",
    "blank_maker",
    "total_line",
    "not_positive",
    "null_key",
)


@dataclass(frozen=True)
class ProjectRun:
    """The stored panels and growth tables, with kept and dropped row counts per stage."""

    panels: DataFrame
    tables: dict[str, DataFrame]
    counts: dict[str, int]


def run_project(
    spark: SparkSession,
    drop_folder: str,
    selections: DataFrame,
    output: str,
    rules: ProcessingOptions = ProcessingOptions(),
) -> ProjectRun:
    """Aggregate monthly and yearly returns, classified by header, and evaluate every selection.

    Writes ``unreadable_files``, ``files_without_rows``, ``monthly_growth``, ``quarterly_growth``
    and ``panels`` under ``output``. If no row is valid, nothing is written unless
    ``rules.allow_empty`` is set.
    """
    delivery = Delivery.of_files(read_drop_folder(spark, drop_folder)).require_files(
        rules.strict
    )
    reason, blocks = F.col("reason"), delivery.blocks
    rows, get_counts = observe_counts(
        _validate_rows(blocks, rules),
        loaded_rows=F.count("*"),
        **{f"dropped_{name}": F.count_if(reason == name) for name in REJECTION_REASONS},
        kept_rows=F.count_if(reason.isNull()),
    )
    rows = materialize(rows)
    stage_counts = log_stage_metrics("cleaning", get_counts())
    if not (stage_counts["kept_rows"] or rules.allow_empty):
        raise NoValidRowsError(
            f"no row of the returns in {drop_folder} can be used: {stage_counts}",
            delivery,
        )

    valid_df = rows.where("reason IS NULL").withColumnRenamed("file_id", "file_path")
    used_files = valid_df.select("file_path").distinct()
    unused_files = (
        get_sheet_headers(blocks)
        .select("file_path")
        .join(used_files, "file_path", "left_anti")
    )
    tasks = [
        lambda: run_growth(valid_df, output, signed=rules.signed),
        lambda: delivery.store_unreadable(output),
        lambda: Table(spark, f"{output}/files_without_rows").replace(unused_files),
    ]
    growth = run_concurrently(spark, tasks)[0]
    panels = Table(spark, f"{output}/panels").replace(
        query_views(growth.tables, selections)
    )
    return ProjectRun(panels.read(), growth.tables, {**stage_counts, **growth.counts})


def row_rejection_conditions() -> list[Column]:
    """Return predicates for an invalid serial number, a blank manufacturer and a total row."""
    maker = trimmed(F.col("manufacturer"))
    return [~is_number(F.col("s_no")), is_blank(maker), maker.rlike(TOTAL_LINE_PATTERN)]


def _validate_rows(blocks: DataFrame, rules: ProcessingOptions) -> DataFrame:
    """Union monthly and yearly rows with numeric month columns, and set ``reason`` on rejects."""
    monthly_files, monthly_rows = filter_sheets_by_kind(blocks, yearly=False)
    yearly_files, yearly_rows = filter_sheets_by_kind(blocks, yearly=True)
    monthly_files = materialize(monthly_layouts(monthly_files, monthly_rows))
    yearly_files = header_layouts(yearly_files)
    by_category = rules.uses_category(monthly_files) or rules.uses_category(
        yearly_files
    )

    count, month = F.col("count"), F.col("month")
    monthly_df = (
        monthly_return_rows(
            monthly_files.where("lacks = ''"), monthly_rows, by_category
        )
        .select(
            "*",
            with_optimizer_barrier(
                count=to_count(F.col("registrations"), rules.thousands)
            ),
        )
        .withColumns(
            {name: F.when(month == n, count) for n, name in enumerate(MONTH_NAMES, 1)}
        )
        .withColumns({"not_positive": count <= 0, "undated": month.isNull()})
    )
    yearly_df = (
        yearly_return_rows(yearly_files, yearly_rows, by_category)
        .withColumns(
            {name: parse_number(F.col(name), rules.thousands) for name in MONTH_NAMES}
        )
        .withColumns({"not_positive": F.lit(False), "undated": F.lit(False)})
    )
    rows = yearly_df.union(monthly_df.select(yearly_df.columns))
    null_key_checks = [F.col(name).isNull() for name in (*get_series_key(rows), "year")]
    conditions = (
        *row_rejection_conditions(),
        F.col("not_positive"),
        F.greatest(F.col("undated"), *null_key_checks),
    )
    reason = F.coalesce(*map(F.when, conditions, REJECTION_REASONS)).alias("reason")
    validated_df = rows.select(
        "file_id", *get_series_key(rows), "year", *MONTH_NAMES, reason
    )
    return validated_df.withColumn("manufacturer", trimmed(F.col("manufacturer")))
