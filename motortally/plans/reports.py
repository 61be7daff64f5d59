"""Export each selection's dashboard as Excel workbooks, including all panels and detail rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.formats.xlsx import ROWS_PER_WORKBOOK
from motortally.operators.selections import MONTHLY, join_selections, filter_by_views
from motortally.plans.dashboard import query_views
from motortally.session import run_concurrently
from motortally.sinks.editions import SnapshotStore
from motortally.sinks.workbooks import write_workbooks
from motortally.sources.drop_folder import read_drop_folder
from motortally.sources.growth_workbooks import read_cells_by_header, parse_date_cell
from motortally.sources.workbooks import FIRST_SHEET

DETAIL_SHEET = "detail"
# The panels whose labels are manufacturers.
MAKER_PANELS = ("share", "top_yoy", "top_qoq")


def report_snapshots(spark: SparkSession, output: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output}/reports", f"{output}/report_manifest")


def publish_reports(
    growth: Mapping[str, DataFrame],
    selections: DataFrame,
    output: str,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write workbooks per selection and panel from the stored ``growth`` tables, keyed by view.

    Each sheet is named after its panel, and the matching growth rows form the ``detail`` panel. The
    returned manifest is computed from the written files, so it can confirm nothing was truncated.
    """
    spark = selections.sparkSession
    tables = {"panels": (query_views(growth, selections), F.col("panel"), "panel")}
    for view, df in growth.items():
        details = join_selections(df, filter_by_views(selections, view))
        if view == MONTHLY:
            details = details.drop("year", "month", "quarter", "year_quarter")
        tables[f"{view.lower()}_details"] = (details, DETAIL_SHEET, "vehicle_type")

    def write_table(snapshot_dir: str, name: str) -> DataFrame:
        df, sheet_name, partition_column = tables[name]
        partition_by = ["selection_id", partition_column]
        write_workbooks(
            df, f"{snapshot_dir}/{name}", sheet_name, partition_by, rows_per_workbook
        )
        return read_drop_folder(spark, f"{snapshot_dir}/{name}")

    def write_snapshot(snapshot_dir: str) -> DataFrame:
        files = run_concurrently(
            spark, [partial(write_table, snapshot_dir, name) for name in tables]
        )
        return _manifest(reduce(lambda left, right: left.union(right), files))

    return report_snapshots(spark, output).publish(write_snapshot)


def _manifest(files: DataFrame) -> DataFrame:
    columns = [
        "selection_id",
        "label",
        "figure",
        "manufacturer",
        "registrations",
        "month_start",
    ]
    cells = read_cells_by_header(files, FIRST_SHEET, columns, required=columns[:1])
    panel = F.col("sheet_name")
    month = parse_date_cell(F.col("month_start"))
    maker = F.when(panel.isin(*MAKER_PANELS), F.col("label")).otherwise(
        F.col("manufacturer")
    )
    selection_id = F.col("selection_id").cast("bigint").alias("selection_id")
    return cells.groupBy(selection_id, panel.alias("panel")).agg(
        F.count("*").alias("data_rows"),
        F.sum(F.coalesce("figure", "registrations").cast("double")).alias("figure_sum"),
        F.count_distinct(maker).alias("maker_count"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
    )
