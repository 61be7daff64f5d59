"""Publish the growth tables as Excel workbooks for spreadsheet users."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.formats.xlsx import ROWS_PER_WORKBOOK
from motortally.operators.growth import monthly_growth, quarterly_growth
from motortally.operators.rollups import build_year_rows_from_wide
from motortally.plans.growth import standardize_wide_table
from motortally.session import materialize, run_concurrently
from motortally.sinks.editions import SnapshotStore
from motortally.sinks.workbooks import write_workbooks
from motortally.sources.drop_folder import read_drop_folder
from motortally.sources.growth_workbooks import (
    MONTHLY_SHEET,
    QUARTERLY_SHEET,
    load_growth_sheet,
)

PARTITION_COLUMNS = ("vehicle_type", "year")


def build_growth_sheets(
    wide_df: DataFrame, signed: bool = False
) -> dict[str, DataFrame]:
    """Build both growth tables from a table with one column per month, keyed by sheet name."""
    year_rows = materialize(build_year_rows_from_wide(standardize_wide_table(wide_df)))
    return {
        MONTHLY_SHEET: monthly_growth(year_rows, signed=signed),
        QUARTERLY_SHEET: quarterly_growth(year_rows, signed=signed),
    }


def publish_growth(
    sheets: Mapping[str, DataFrame],
    output: str,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write each table as workbooks partitioned by vehicle type and year, and return the manifest.

    The manifest is computed from the written files, which fully replace the previous snapshot.
    """
    spark = next(iter(sheets.values())).sparkSession

    def write_sheet(snapshot_dir: str, name: str) -> DataFrame:
        folder = f"{snapshot_dir}/{name}"
        write_workbooks(
            sheets[name], folder, name, PARTITION_COLUMNS, rows_per_workbook
        )
        return _manifest(load_growth_sheet(read_drop_folder(spark, folder), name), name)

    def write_snapshot(snapshot_dir: str) -> DataFrame:
        manifests = run_concurrently(
            spark, [partial(write_sheet, snapshot_dir, name) for name in sheets]
        )
        return reduce(lambda left, right: left.unionByName(right), manifests)

    return growth_snapshots(spark, output).publish(write_snapshot)


def growth_snapshots(spark: SparkSession, output: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output}/workbooks", f"{output}/workbook_manifest")


def get_published_folder(spark: SparkSession, output: str, sheet_name: str) -> str:
    """Return the folder containing one table's workbooks in the current snapshot."""
    return f"{growth_snapshots(spark, output).current_folder()}/{sheet_name}"


def load_published(spark: SparkSession, output: str, sheet_name: str) -> DataFrame:
    """Read one growth table from the current snapshot."""
    files = read_drop_folder(spark, get_published_folder(spark, output, sheet_name))
    return load_growth_sheet(files, sheet_name).drop("file_path")


def _manifest(sheet_df: DataFrame, sheet_name: str) -> DataFrame:
    partition_stats = sheet_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("data_rows"),
        F.sum("registrations").alias("registrations"),
        F.count("qoq_growth_pct").alias("rows_with_qoq"),
        F.count_distinct("file_path").cast("int").alias("workbook_count"),
    )
    return partition_stats.select(F.lit(sheet_name).alias("sheet_name"), "*")
