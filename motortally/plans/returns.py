"""End-to-end pipelines from a drop folder of monthly or yearly returns to both growth tables.

Each run reads the whole folder and overwrites every table, so a rerun picks up late-arriving files.
It first parses and cleans the data in temporary storage, and raises ``RunAbortedError`` if the
delivery fails validation. The output is only modified after validation passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.operators.cleaning import clean_rows, count_rows_by_stage
from motortally.operators.columns import ColumnRoles, infer_column_roles
from motortally.operators.layouts import (
    has_category,
    has_month_columns,
    header_layouts,
    monthly_layouts,
    monthly_return_rows,
    yearly_return_rows,
)
from motortally.operators.reshape import with_all_months
from motortally.operators.selections import MONTHLY
from motortally.operators.stacking import has_filled_cell, tag_blocks
from motortally.plans.clean import CLEANED_TABLE, run_cleaning
from motortally.plans.combine import combine_delivery
from motortally.plans.growth import GrowthRun, report_growth_summaries, run_growth
from motortally.plans.guards import Delivery, NoValidRowsError
from motortally.plans.reporting import observe_counts, log_stage_metrics
from motortally.schemas import get_series_key
from motortally.session import materialize, run_concurrently
from motortally.sinks.table import Table
from motortally.sources.drop_folder import read_drop_folder
from motortally.sources.workbooks import get_sheet_headers, sheet_rows


@dataclass(frozen=True)
class ProcessingOptions:
    """Options for parsing counts, computing growth and validating a run.

    ``signed`` preserves the sign of growth, and ``thousands`` is the thousands separator to accept.
    If ``by_category`` is true, rows without a ``vehicle_category`` are dropped; if false, all
    categories are summed. If ``None``, it is enabled when any return has that column.

    With ``strict``, the run aborts if any file is unreadable. A run that would produce no growth
    rows aborts unless ``allow_empty`` is set.
    """

    signed: bool = False
    by_category: bool | None = None
    thousands: str | None = None
    strict: bool = False
    allow_empty: bool = False

    def uses_category(self, layouts: DataFrame) -> bool:
        return has_category(layouts) if self.by_category is None else self.by_category


@dataclass(frozen=True)
class ReturnsRun:
    """The stored growth tables keyed by view, counts per stage, and any additional reports."""

    tables: dict[str, DataFrame]
    counts: dict[str, int]
    reports: dict[str, list[dict]] = field(default_factory=dict)


class _PreparedRun(NamedTuple):
    """The number of valid growth input rows and a callback that writes to an output path."""

    kept_rows: int
    publish: Callable[[str], ReturnsRun]


def run_monthly_returns(
    spark: SparkSession,
    drop_folder: str | DataFrame,
    output: str,
    rules: ProcessingOptions = ProcessingOptions(),
) -> ReturnsRun:
    """Process the returns that have one count column and their month in the file name.

    Writes ``unreadable_files``, ``combined``, ``unusable_files`` (files missing a manufacturer or
    count column), ``cleaned``, ``monthly_growth`` and ``quarterly_growth`` under ``output``.
    ``drop_folder`` is either a path or a DataFrame as returned by ``read_drop_folder``.
    """
    return _run(spark, drop_folder, output, rules, _prepare_monthly)


def run_yearly_returns(
    spark: SparkSession,
    drop_folder: str | DataFrame,
    output: str,
    rules: ProcessingOptions = ProcessingOptions(),
) -> ReturnsRun:
    """Process the returns that have a column per month.

    Writes ``unreadable_files``, ``combined``, ``cleaned`` (rows with a manufacturer and a valid
    serial number), ``monthly_growth`` and ``quarterly_growth`` under ``output``.
    """
    return _run(spark, drop_folder, output, rules, _prepare_yearly)


def filter_sheets_by_kind(
    blocks: DataFrame, yearly: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the tagged yearly or monthly files and their non-empty rows, with the path as ID."""

    def tag_and_filter(sheets: DataFrame) -> DataFrame:
        tagged_df = tag_blocks(sheets).withColumnRenamed("file_path", "file_id")
        return tagged_df.where(has_month_columns() == yearly)

    rows = sheet_rows(tag_and_filter(blocks)).where(has_filled_cell())
    return tag_and_filter(get_sheet_headers(blocks)), rows.select(
        "file_id", "row_no", "cells"
    )


def _run(
    spark: SparkSession,
    drop_folder: str | DataFrame,
    output: str,
    rules: ProcessingOptions,
    prepare: Callable[[Delivery, ProcessingOptions], _PreparedRun],
) -> ReturnsRun:
    files = (
        read_drop_folder(spark, drop_folder)
        if isinstance(drop_folder, str)
        else drop_folder
    )
    delivery = Delivery.of_files(files).require_files(rules.strict)
    valid_count, publish = prepare(delivery, rules)
    if not (valid_count or rules.allow_empty):
        raise NoValidRowsError("no row of these returns can be used", delivery)
    # Cleaning needs each file's column order, which the combined table does not preserve. Both
    # tasks therefore read from the parsed sheets and can run concurrently.
    tasks = [partial(combine_delivery, delivery, output), partial(publish, output)]
    combine_run, returns_run = run_concurrently(spark, tasks)
    return replace(returns_run, counts={**combine_run.counts, **returns_run.counts})


def _prepare_monthly(delivery: Delivery, rules: ProcessingOptions) -> _PreparedRun:
    files, rows = filter_sheets_by_kind(delivery.blocks, yearly=False)
    layouts = materialize(monthly_layouts(files, rows))
    usable_layouts = layouts.where("lacks = ''")
    unusable_files = layouts.where("lacks != ''").select(
        F.col("file_id").alias("file_path"), "lacks"
    )
    raw_df = materialize(
        monthly_return_rows(usable_layouts, rows, rules.uses_category(usable_layouts))
    )
    stage_counts = count_rows_by_stage(
        raw_df, infer_column_roles(raw_df), rules.thousands
    ).first()
    dropped_count = stage_counts.loaded_rows - stage_counts.after_keys
    counts = log_stage_metrics(
        "cleaning", {**stage_counts.asDict(), "dropped_rows": dropped_count}
    )

    def clean_and_compute_growth(output: str) -> GrowthRun:
        cleaned_df = run_cleaning(
            raw_df, output, thousands=rules.thousands
        ).table.read()
        return run_growth(with_all_months(cleaned_df), output, signed=rules.signed)

    def publish(output: str) -> ReturnsRun:
        unusable_table = Table(files.sparkSession, f"{output}/unusable_files")
        tasks = [
            partial(clean_and_compute_growth, output),
            partial(unusable_table.replace, unusable_files),
        ]
        growth, _ = run_concurrently(files.sparkSession, tasks)
        return ReturnsRun(growth.tables, {**counts, **growth.counts})

    return _PreparedRun(stage_counts.after_keys, publish)


def _prepare_yearly(delivery: Delivery, rules: ProcessingOptions) -> _PreparedRun:
    files, rows = filter_sheets_by_kind(delivery.blocks, yearly=True)
    layouts = header_layouts(files)
    roles = ColumnRoles(serial="s_no", maker="manufacturer", count=None)
    cleaned_df = clean_rows(
        yearly_return_rows(layouts, rows, rules.uses_category(layouts)), roles
    )
    non_null_key_count = F.expr(f"count({', '.join(get_series_key(cleaned_df))}, year)")
    cleaned_df, get_counts = observe_counts(cleaned_df, keyed_rows=non_null_key_count)
    cleaned_df = materialize(cleaned_df)

    def publish(output: str) -> ReturnsRun:
        wide_df = (
            Table(files.sparkSession, f"{output}/{CLEANED_TABLE}")
            .replace(cleaned_df)
            .read()
        )
        growth = run_growth(
            wide_df, output, signed=rules.signed, thousands=rules.thousands
        )
        reports = report_growth_summaries(wide_df, growth.tables[MONTHLY])
        return ReturnsRun(growth.tables, growth.counts, reports)

    return _PreparedRun(get_counts()["keyed_rows"], publish)
