"""Command-line interface. Run with ``python -m motortally <job> ...`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import datetime
import json
import logging
import shlex
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from motortally.operators.audit import audit_files
from motortally.operators.revisions import get_snapshot_as_of
from motortally.operators.rollups import SOURCE_ROWS
from motortally.operators.selections import (
    MONTHLY,
    QUARTERLY,
    VIEWS,
    Selection,
    filter_options,
    get_period_bounds,
)
from motortally.plans.clean import run_cleaning, run_quarantine
from motortally.plans.combine import read_sheet_table, run_combine
from motortally.plans.dashboard import (
    query_selection,
    get_selection_details,
    get_selection_kpis,
    view_table,
)
from motortally.plans.growth import report_growth_summaries, growth_table, run_growth
from motortally.plans.guards import RunAbortedError
from motortally.plans.late_files import (
    apply_late_files,
    current_growth_table,
    history_table,
    run_initial_load,
    write_history,
)
from motortally.plans.live_dashboard import LiveDashboard
from motortally.plans.project import run_project
from motortally.plans.publish import publish_growth, get_published_folder
from motortally.plans.reporting import log
from motortally.plans.reports import publish_reports, report_snapshots
from motortally.plans.resumable import run_stages
from motortally.plans.returns import (
    ProcessingOptions,
    run_monthly_returns,
    run_yearly_returns,
)
from motortally.plans.sync import sync_folder
from motortally.plans.trace import trace_selection
from motortally.queries.catalog import all_queries
from motortally.session import build_session, materialize
from motortally.sinks.file_rows import FileRowStore
from motortally.sinks.revised import UpsertTable
from motortally.sinks.table import Table
from motortally.sinks.workbooks import save_workbook_table, write_workbooks
from motortally.sources.drop_folder import WORKBOOK_SUFFIX, read_drop_folder
from motortally.sources.growth_workbooks import (
    MONTHLY_SHEET,
    QUARTERLY_SHEET,
    load_growth_sheet,
)
from motortally.sources.inputs import stream_input
from motortally.sources.sparse import read_sparse_cells
from motortally.sources.workbook_tables import read_workbook_table
from motortally.streaming.cleaning import start_cleaning
from motortally.streaming.corrections import start_corrections
from motortally.streaming.growth import live_growth_table, start_monthly_growth
from motortally.streaming.shares import start_market_share
from motortally.streaming.workbooks import start_folder_ingest

_SHEET_BY_VIEW = {MONTHLY: MONTHLY_SHEET, QUARTERLY: QUARTERLY_SHEET}
# Maps each stream name to its start function and the input table whose schema its files follow.
_STREAMING_JOBS = {
    "cleaned": (start_cleaning, "combined_rows"),
    "corrections": (start_corrections, "combined_rows"),
    "growth": (start_monthly_growth, "monthly_counts"),
    "shares": (start_market_share, "monthly_counts"),
}


def monthly(spark: SparkSession, drop_folder: str, output: str, **rules) -> None:
    """Compute both growth tables from returns with one count column and a month in the filename."""
    run_monthly_returns(spark, drop_folder, output, ProcessingOptions(**rules))


def yearly(spark: SparkSession, drop_folder: str, output: str, **rules) -> None:
    """Compute both growth tables from returns with a column per month."""
    run_yearly_returns(spark, drop_folder, output, ProcessingOptions(**rules))


def project(
    spark: SparkSession, drop_folder: str, selections: str, output: str, **rules
) -> None:
    """Compute growth from both monthly and yearly returns, and write all dashboard panels."""
    run_project(
        spark,
        drop_folder,
        _read_table(spark, selections),
        output,
        ProcessingOptions(**rules),
    )


def audit(spark: SparkSession, drop_folder: str, output: str) -> None:
    """Report which files are loadable, corrupt or duplicates."""
    files_df = read_drop_folder(spark, drop_folder, all_files=True)
    audit_df = Table(spark, f"{output}/audit").replace(audit_files(files_df)).read()
    audit_df.groupBy(
        "status", audit_df.copy_of.isNotNull().alias("is_copy")
    ).count().show()


def combine(spark: SparkSession, drop_folder: str, output: str, strict: bool) -> None:
    """Union the workbooks in a folder into one table."""
    run_combine(read_drop_folder(spark, drop_folder), output, strict)


def cells(spark: SparkSession, output: str, names: list[str] | None, rows: int) -> None:
    """Write and print the non-empty cells of the combined table, optionally filtered by header."""
    cells_df = read_sparse_cells(Table(spark, f"{output}/combined"), names)
    Table(spark, f"{output}/combined_cells").replace(cells_df).read().show(
        rows, truncate=60
    )


def clean(
    spark: SparkSession,
    table: str,
    output: str,
    count_column: str | None,
    thousands: str | None,
) -> None:
    """Clean a combined table, pivot it by month and write rejected rows to a quarantine table."""
    combined_df = _read_table(spark, table)
    run_cleaning(combined_df, output, count_column, thousands)
    run_quarantine(combined_df, output, count_column, thousands)


def growth(spark: SparkSession, table: str, output: str, **options) -> None:
    """Compute both growth tables from a table with month columns."""
    wide_df = _read_table(spark, table)
    report_growth_summaries(
        wide_df, run_growth(wide_df, output, **options).tables[MONTHLY]
    )


def resume(spark: SparkSession, table: str, output: str, run_id: str) -> None:
    """Clean a combined table and compute its growth, skipping stages this run already completed."""
    run_stages(_read_table(spark, table), output, run_id)


def publish(spark: SparkSession, output: str) -> None:
    """Write the stored growth tables as workbooks."""
    sheets = {
        name: growth_table(spark, output, view).read()
        for view, name in _SHEET_BY_VIEW.items()
    }
    publish_growth(sheets, output).groupBy("sheet_name").sum(
        "workbook_count", "data_rows"
    ).show()
    for name in sheets:
        log.info(
            "%s is published in %s", name, get_published_folder(spark, output, name)
        )


def export(
    spark: SparkSession, table: str, folder: str, sheet: str, split_by: list[str]
) -> None:
    """Export any table, such as the combined or cleaned table, as workbooks."""
    num_workbooks = write_workbooks(_read_table(spark, table), folder, sheet, split_by)
    log.info("workbooks written to %s: %d", folder, num_workbooks)


def to_xlsx(spark: SparkSession, table: str, workbooks: str, sheet: str) -> None:
    """Save a table as workbooks, overwriting any existing table in the folder."""
    save_workbook_table(_read_table(spark, table), workbooks, sheet)


def from_xlsx(spark: SparkSession, workbooks: str, output: str, sheet: str) -> None:
    """Import a table from workbooks, inferring the schema from the cell types."""
    Table(spark, output).replace(
        read_workbook_table(spark, workbooks, sheet)
    ).read().printSchema()


def reports(spark: SparkSession, results: str, selections: str, output: str) -> None:
    """Write every selection's panels and detail rows as workbooks."""
    growth_by_view = {view: _read_growth(spark, results, view) for view in VIEWS}
    manifest_df = publish_reports(
        growth_by_view, _read_table(spark, selections), output
    )
    manifest_df.groupBy("panel").sum("data_rows").show()
    log.info("the reports are in %s", report_snapshots(spark, output).current_folder())


def options(spark: SparkSession, results: str, rows: int) -> None:
    """Print the periods, vehicle types and manufacturers available as filter values."""
    growth_df = _read_growth(spark, results, MONTHLY)
    get_period_bounds(growth_df).show()
    options_df = filter_options(growth_df)
    top_options_df = options_df.where(options_df.place <= rows).orderBy(
        "filter_name", "place"
    )
    top_options_df.show(2 * rows, truncate=60)


def dashboard(
    spark: SparkSession, results: str, rows: int, save: str | None, **choices
) -> None:
    """Print the dashboard's KPIs, panels and detail rows for one selection."""
    selection = Selection(**choices)
    growth_df = _read_growth(spark, results, selection.view)
    kpis_df = get_selection_kpis(growth_df, selection)
    kpis_df.select([name for name in kpis_df.columns if name.endswith("_text")]).show()
    panels_df = materialize(query_selection(growth_df, selection))
    panel = panels_df.panel
    label = panels_df.label
    metric = panels_df.figure
    panels_df.where(panel == "trend").orderBy(label).show(rows)
    for name in ("top_yoy", "top_qoq", "share"):
        if name != "top_yoy" or selection.view == MONTHLY:
            panels_df.where(panel == name).orderBy(metric.desc(), label).show(
                rows, truncate=60
            )
    details_df = get_selection_details(growth_df, selection)
    details_df.show(rows)
    if save:
        Table(spark, f"{save}/panels").replace(panels_df)
        Table(spark, f"{save}/details").replace(details_df)


def explore(spark: SparkSession, results: str, rows: int) -> None:
    """Load the growth tables once, then print a JSON response for each line of filters on stdin."""
    parser = argparse.ArgumentParser(prog="request", add_help=False)
    for flag in _FILTER_FLAGS.split():
        parser.add_argument(flag, **_ARG_SPECS[flag])
    with LiveDashboard(
        {view: _read_growth(spark, results, view) for view in VIEWS}
    ) as session:
        session.overview()
        for line in sys.stdin:
            try:
                selection = Selection(**vars(parser.parse_args(shlex.split(line))))
            except (SystemExit, ValueError):
                print(json.dumps({"not_understood": line.strip()}), flush=True)
                continue
            result = session.answer(selection)
            response = {
                **result.tiles.asDict(),
                "trend": result.trend,
                "rankings": result.rankings,
            }
            for name, table in (("shares", result.shares), ("details", result.details)):
                response[name] = [row.asDict() for row in table.take(rows)]
            print(json.dumps(response, default=str), flush=True)


def trace(
    spark: SparkSession, drop_folder: str, output: str, rows: int, **choices
) -> None:
    """Write and print the source workbook cells that contribute to one selection's total."""
    lineage = trace_selection(spark, Selection(**choices), drop_folder)
    Table(spark, f"{output}/trace_unreadable").replace(lineage.unreadable)
    cells_df = Table(spark, f"{output}/traced_cells").replace(lineage.cells).read()
    cells_df.orderBy(cells_df.registrations.desc()).show(rows, truncate=60)


def load(spark: SparkSession, table: str, output: str) -> None:
    """Load long-format counts and monthly growth as the baseline for late and re-sent returns."""
    run_initial_load(_read_table(spark, table), output)


def resend(spark: SparkSession, table: str, output: str) -> None:
    """Apply late-arriving and re-sent counts to the tables written by the load job."""
    apply_late_files(_read_table(spark, table), output).groupBy(
        "change_kind"
    ).count().show()


def history(spark: SparkSession, table: str, resent: str, output: str) -> None:
    """Write the change history of monthly totals and growth caused by late and re-sent counts."""
    write_history(_read_table(spark, table), _read_table(spark, resent), output)


def as_of(
    spark: SparkSession, output: str, moment: datetime.datetime, rows: int
) -> None:
    """Write and print a point-in-time snapshot of the monthly metrics from the history table."""
    snapshot_df = get_snapshot_as_of(history_table(spark, output).read(), moment)
    Table(spark, f"{output}/figures_as_of").replace(snapshot_df).read().show(rows)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str, rows: int
) -> None:
    """Run a predefined query and write the result to a table of the same name."""
    result_df = all_queries()[name](spark, data_dir)
    Table(spark, f"{output}/{name}").replace(result_df).read().show(rows)


def follow(
    spark: SparkSession, stream: str, landing: str, output: str, interval: str | None
) -> None:
    """Stream incoming Parquet files to update the cleaned table, corrections, growth or shares."""
    start_stream, schema_name = _STREAMING_JOBS[stream]
    start_stream(
        stream_input(spark, landing, schema_name), output, interval=interval
    ).awaitTermination()


def watch(spark: SparkSession, drop_folder: str, output: str, **options) -> None:
    """Incrementally ingest the workbooks that have arrived since the last run."""
    start_folder_ingest(spark, drop_folder, output, **options).awaitTermination()


def sync(spark: SparkSession, drop_folder: str, output: str) -> None:
    """Sync the stored rows with the files added, modified or deleted since the last run."""
    sync_folder(spark, drop_folder, output).groupBy(
        "change_kind", "status"
    ).count().show()


_DATE_ARG_SPEC = {
    "type": datetime.date.fromisoformat,
    "metavar": "YYYY-MM-DD",
    "help": "monthly view",
}
_YEAR_ARG_SPEC = {"type": int, "help": "quarterly view"}
_ARG_SPECS = {
    "drop_folder": {
        "help": "a folder of .xlsx files, or a .parquet table of packed files"
    },
    "table": {"help": "a stored table, a Parquet table or an .xlsx workbook"},
    "output": {
        "type": lambda path: path.rstrip("/"),
        "help": "the folder for stored tables",
    },
    "results": {
        "help": "a job's output folder, a growth workbook, or a folder of such workbooks"
    },
    "selections": {"help": "a table of filter settings, shaped like view_selections"},
    "resent": {"help": "a table of late and re-sent counts"},
    "moment": {
        "type": datetime.datetime.fromisoformat,
        "help": "such as 2024-03-01T09:00",
    },
    "folder": {"help": "a new folder for the workbooks"},
    "workbooks": {"help": "a folder that holds one table as workbooks"},
    "landing": {"help": "the folder in which Parquet files arrive"},
    "stream": {"choices": list(_STREAMING_JOBS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder of Parquet input tables"},
    "run_id": {"help": "the same id resumes a stopped run; a new one starts over"},
    "--sheet": {"default": "Sheet1", "help": "the name of the sheet"},
    "--split-by": {
        "nargs": "*",
        "default": [],
        "help": "columns whose values get own workbooks",
    },
    "--names": {
        "nargs": "+",
        "type": str.lower,
        "help": "column headers; default: all",
    },
    "--signed": {"action": "store_true", "help": "keep the sign of growth"},
    "--strict": {
        "action": "store_true",
        "help": "refuse the run if any file is unreadable",
    },
    "--no-category": {
        "action": "store_false",
        "dest": "by_category",
        "default": None,
        "help": "add all categories up; returns that have none are noticed without this",
    },
    "--thousands": {"help": "a digit separator to accept in counts, such as ','"},
    "--count-column": {
        "help": "the count column, if it should not be found by its name"
    },
    "--interval": {
        "help": "keep watching, with a batch every so often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "the most files in one batch"},
    "--bytes-per-batch": {
        "type": int,
        "help": "the most bytes in one batch of several files",
    },
    "--settle-seconds": {
        "type": float,
        "default": 0,
        "help": "let files lie this long first",
    },
    "--follow-deletions": {
        "action": "store_true",
        "help": "drop the rows of files that leave",
    },
    "--view": {"choices": VIEWS, "default": MONTHLY},
    "--vehicle-types": {"nargs": "*", "help": "default: all"},
    "--manufacturers": {"nargs": "*", "help": "default: all"},
    "--start-date": _DATE_ARG_SPEC,
    "--end-date": _DATE_ARG_SPEC,
    "--start-year": _YEAR_ARG_SPEC,
    "--end-year": _YEAR_ARG_SPEC,
    "--save": {"help": "also store all panels and detail rows in this folder"},
    "--rows": {"type": int, "default": 50, "help": "lines to print per table"},
}
_FILTER_FLAGS = "--view --vehicle-types --manufacturers --start-date --end-date --start-year --end-year"
_CLEANING_FLAGS = "--signed --no-category --thousands --strict"
_INGEST_FLAGS = (
    "--files-per-batch --bytes-per-batch --settle-seconds --follow-deletions"
)
_JOBS = {
    "monthly": (monthly, f"drop_folder output {_CLEANING_FLAGS}"),
    "yearly": (yearly, f"drop_folder output {_CLEANING_FLAGS}"),
    "project": (project, f"drop_folder selections output {_CLEANING_FLAGS}"),
    "audit": (audit, "drop_folder output"),
    "combine": (combine, "drop_folder output --strict"),
    "cells": (cells, "output --names --rows"),
    "clean": (clean, "table output --count-column --thousands"),
    "growth": (growth, "table output --signed --thousands"),
    "resume": (resume, "table output run_id"),
    "publish": (publish, "output"),
    "export": (export, "table folder --sheet --split-by"),
    "to-xlsx": (to_xlsx, "table workbooks --sheet"),
    "from-xlsx": (from_xlsx, "workbooks output --sheet"),
    "reports": (reports, "results selections output"),
    "options": (options, "results --rows"),
    "dashboard": (dashboard, f"results {_FILTER_FLAGS} --rows --save"),
    "explore": (explore, "results --rows"),
    "trace": (trace, f"drop_folder output {_FILTER_FLAGS} --rows"),
    "load": (load, "table output"),
    "resend": (resend, "table output"),
    "history": (history, "table resent output"),
    "as-of": (as_of, "output moment --rows"),
    "query": (query, "name data_dir output --rows"),
    "watch": (watch, f"drop_folder output --interval {_INGEST_FLAGS}"),
    "sync": (sync, "drop_folder output"),
    "follow": (follow, "stream landing output --interval"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="motortally")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in _JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARG_SPECS[arg_name])
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        args.pop("job")(SparkSession.getActiveSession() or build_session(), **args)
    except RunAbortedError as exc:
        raise SystemExit(str(exc)) from exc


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(WORKBOOK_SUFFIX):
        return read_sheet_table(read_drop_folder(spark, path))
    for table in (
        table_cls(spark, path) for table_cls in (FileRowStore, UpsertTable, Table)
    ):
        if table.exists():
            return table.read()
    return spark.read.parquet(path)


def _read_growth(spark: SparkSession, path: str, view: str) -> DataFrame:
    if not path.endswith(WORKBOOK_SUFFIX):
        tables = [growth_table(spark, path, view), view_table(spark, path, view)]
        if view == MONTHLY:
            tables += [
                current_growth_table(spark, path),
                live_growth_table(spark, path),
            ]
        for table in tables:
            if table.exists():
                return table.read().drop(SOURCE_ROWS)
    workbooks = read_drop_folder(spark, path)
    if workbooks.isEmpty():
        raise FileNotFoundError(
            f"{path} holds no {view.lower()} growth table and no workbook"
        )
    return materialize(
        load_growth_sheet(workbooks, _SHEET_BY_VIEW[view]).drop("file_path")
    )
