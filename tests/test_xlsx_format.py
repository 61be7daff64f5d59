"""Tests for the xlsx data source, using synthetic edge-case strings and simulated failures."""

import datetime
import os
import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyspark import TaskContext

from motortally.formats.registry import register_formats
from motortally.formats.xlsx import WorkbookWriter, XlsxFormat
from motortally.queries.workbooks import workbook_table_round_trip
from motortally.queries.workbooks_sql import COMBINED_ROWS_WITHOUT_MARKERS
from motortally.sinks.workbooks import save_workbook_table, list_unused_snapshots
from motortally.sources.workbook_tables import read_workbook_table
from tests.books import build_workbook
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.writes import list_files_recursive

EDGE_CASE_STRINGS = [
    "007",
    "3.0",
    "#REF!",
    "=1+1",
    " ",
    "a\r\nb\t",
    "\x00_x0041_",
    "<&>]]>",
    "é" * 40_000,
]


class CrashingWriter(WorkbookWriter):
    """Crashes the worker after one workbook on the first ``deaths`` attempts of partition 0."""

    deaths = 0

    def files(self, batches):
        task_context = TaskContext.get()
        for file in super().files(batches):
            yield file
            if (
                task_context.partitionId() == 0
                and task_context.attemptNumber() < self.deaths
            ):
                os._exit(1)


class CrashingDataSource(XlsxFormat):
    @classmethod
    def name(cls):
        return "dying_xlsx"

    def writer(self, schema, overwrite):
        writer = CrashingWriter(self.options, schema, overwrite)
        writer.deaths = int(self.options["deaths"])
        return writer


def test_combined_rows_round_trip_matches_sql(spark, any_dir):
    loaded_df = workbook_table_round_trip(spark, any_dir)
    assert_matches_sql(loaded_df, any_dir, COMBINED_ROWS_WITHOUT_MARKERS)


def test_round_trip_preserves_names_types_and_values_without_explicit_schema(
    spark, output
):
    def make_padded_column(*values):
        return pa.array([*values, *[None] * (len(EDGE_CASE_STRINGS) + 1 - len(values))])

    timestamps = datetime.datetime(2023, 1, 1), datetime.datetime(
        2999, 5, 6, 7, 8, 9, 123456
    )
    columns = [
        make_padded_column(*EDGE_CASE_STRINGS),
        make_padded_column(2**63 - 1, -(2**63), 0),
        make_padded_column(1.0, -2.0, 1e300),
        make_padded_column(True, False),
        make_padded_column(datetime.date(2023, 2, 1)),
        make_padded_column(*timestamps),
    ]
    column_names = ["a.b`c", " Padded ", "twice", "twice", "Twice", "N/A"]
    schema = "a STRING, b LONG, c DOUBLE, d BOOLEAN, e DATE, f TIMESTAMP_NTZ"
    source_df = spark.createDataFrame(pa.table(columns, list("abcdef")), schema)
    save_workbook_table(source_df.toDF(*column_names), output, "Any & all")
    loaded_df = read_workbook_table(spark, output, "Any & all")
    assert (
        loaded_df.columns == column_names
        and loaded_df.toDF(*"abcdef").dtypes == source_df.dtypes
    )
    assert collect_sorted_rows(loaded_df.toDF(*"abcdef")) == collect_sorted_rows(
        source_df
    )
    for path in list_files_recursive(output, "*.xlsx"):
        with zipfile.ZipFile(path) as archive:
            assert all(
                len(ElementTree.fromstring(archive.read(name)))
                for name in archive.namelist()
            )


def test_types_are_inferred_from_every_cell_of_every_workbook(spark, tmp_path):
    first_rows = [["Maker", "Units", "Code"], ["A", 1, 7], ["B", "N/A", 8, "stray"]]
    second_rows = [["code", " MAKER", "Units", "Year"], ["x", "C", 2.5, 2023]]
    for name, rows in (("1.xlsx", first_rows), ("2.xlsx", second_rows)):
        (tmp_path / name).write_bytes(build_workbook({"Data": rows}))
    loaded_df = read_workbook_table(spark, str(tmp_path))
    assert loaded_df.schema.simpleString() == (
        "struct<Maker:string,Units:double,Code:string,_c3:string,Year:bigint>"
    )
    assert collect_sorted_rows(loaded_df) == [
        ("A", 1.0, "7", None, None),
        ("B", None, "8", "stray", None),
        ("C", 2.5, "x", None, 2023),
    ]
    with pytest.raises(Exception, match="2.xlsx: in column 'Units'"):
        spark.read.format("xlsx").load(str(tmp_path)).collect()


def test_overwrite_replaces_data_and_retains_previous_snapshot(spark, output):
    def write_and_read_back(df, mode):
        df.write.format("xlsx").option("maxRows", 4).mode(mode).save(output)
        return collect_sorted_rows(spark.read.format("xlsx").load(output))

    register_formats(spark)
    assert write_and_read_back(spark.range(0, 10, 1, 1), "overwrite") == [
        (n,) for n in range(10)
    ]
    assert write_and_read_back(spark.range(0), "overwrite") == []
    assert write_and_read_back(spark.range(7, 8, 1, 1), "append") == [(7,)]
    (previous_snapshot,) = list_unused_snapshots(spark, output)
    assert len(list_files_recursive(previous_snapshot, "*.xlsx")) == 3


def test_crashed_task_leaves_no_staged_files_or_duplicate_rows(spark, output):
    register_formats(spark).dataSource.register(CrashingDataSource)

    def write_with_crashes(df, num_crashes):
        df.write.save(output, "dying_xlsx", "overwrite", maxRows=5, deaths=num_crashes)

    write_with_crashes(spark.range(0, 20, 1, 2), num_crashes=1)
    published_files = list_files_recursive(output)
    assert sorted(path.suffix for path in published_files) == ["", *[".xlsx"] * 4]
    assert {path.parent for path in published_files} == {
        Path(output, "edition-00000001")
    }
    with pytest.raises(Exception, match="(?i)python worker|connection reset"):
        write_with_crashes(spark.range(100, 110, 1, 1), num_crashes=9)
    assert list_files_recursive(output) == published_files
    loaded_df = read_workbook_table(spark, output, schema="id LONG")
    assert collect_sorted_rows(loaded_df) == [(n,) for n in range(20)]
