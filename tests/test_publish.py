import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from motortally.plans.publish import (
    build_growth_sheets,
    load_published,
    publish_growth,
    get_published_folder,
)
from motortally.queries import workbooks
from motortally.queries.workbooks_sql import GROWTH_SHEET_TOTALS
from motortally.sinks.workbooks import write_workbooks
from motortally.sources.drop_folder import read_drop_folder
from motortally.sources.growth_workbooks import (
    MONTHLY_SHEET,
    QUARTERLY_SHEET,
    load_growth_sheet,
)
from motortally.sources.xlsx import MAX_ROWS
from tests.books import parse_workbook, build_workbook
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import MAKERS, day, make_df
from tests.stops import Stopped, stop_before_commit
from tests.worked_example import build_worked_example_df


def test_manifest_counts_every_row_once(spark, any_dir):
    manifest_df = workbooks.export_growth_workbooks(spark, any_dir)
    assert_matches_sql(manifest_df.drop("workbook_count"), any_dir, GROWTH_SHEET_TOTALS)
    assert manifest_df.where("workbook_count < 1").isEmpty()


def test_round_trip_preserves_edge_case_names_and_numbers(spark, tmp_path):
    # Synthetic, deliberately malformed names.
    names = [
        *MAKERS,
        "a\r\nb",
        "\x00\x1f",
        "_x0041_",
        "_x0041\x01",
        "]]>",
        chr(0xFFFE),
        "x" * 9000,
    ]
    schema = "maker STRING, vehicle_type STRING, vehicle_category STRING, year INT, jan STRING"
    rows = [
        (name, "../2 W", " ", year, cell)
        for name in set(names)
        for year, cell in ((2022, "0.1"), (2023, "123456789.125"))
    ]
    sheets = build_growth_sheets(make_df(spark, schema, rows))
    output = str(tmp_path / "100% done")
    publish_growth(sheets, output)
    for name, sheet_df in sheets.items():
        assert collect_sorted_rows(
            load_published(spark, output, name)
        ) == collect_sorted_rows(sheet_df)


def test_workbook_has_header_typed_cells_and_blank_nulls(spark, tmp_path):
    rows = [("a", day(2023, 1), 1.5), ("a", None, float("inf"))]
    df = make_df(spark, "name STRING, month DATE, total DOUBLE", rows)
    assert write_workbooks(df, str(tmp_path), "Totals", ["name"]) == 1
    (path,) = tmp_path.iterdir()
    assert parse_workbook(path.read_bytes())["Totals"] == {
        **{(1, 1): "name", (1, 2): "month", (1, 3): "total"},
        **{(2, 1): "a", (3, 1): "a", (3, 2): "44927", (3, 3): "1.5"},
    }
    with zipfile.ZipFile(path) as archive:
        assert "[Content_Types].xml" in archive.namelist()
        sheet_xml = archive.read("xl/worksheets/sheet1.xml")
        assert b'<c s="1"><v>44927</v></c><c><v>1.5</v></c>' in sheet_xml
        assert b"styles.xml" in archive.read("xl/_rels/workbook.xml.rels")
        styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    format_id = styles.find("{*}cellXfs")[1].get("numFmtId")
    assert (
        styles.find(f".//{{*}}numFmt[@numFmtId='{format_id}']").get("formatCode")
        == "yyyy-mm-dd"
    )


def test_large_group_is_split_across_workbooks(spark, tmp_path):
    df = spark.range(25).withColumn("group", F.lit("same"))
    assert write_workbooks(df, str(tmp_path), "Rows", ["group"], max_rows=10) == 3
    grids = [
        parse_workbook(path.read_bytes())["Rows"] for path in sorted(tmp_path.iterdir())
    ]
    assert [max(grid)[0] for grid in grids] == [11, 11, 6]
    ids = [
        text
        for grid in grids
        for (row, column), text in grid.items()
        if row > column == 1
    ]
    assert ids == [str(i) for i in range(25)]


@pytest.mark.parametrize(
    ("sheet", "max_rows"), [("a/b", 10), ("x" * 32, 10), ("Rows", MAX_ROWS)]
)
def test_rejects_invalid_sheet_name_or_row_limit(spark, output, sheet, max_rows):
    with pytest.raises(ValueError, match="sheet"):
        write_workbooks(spark.range(1), output, sheet, ["id"], max_rows)


def test_publish_replaces_previous_version_atomically(spark, output):
    def get_published_years():
        folder = Path(get_published_folder(spark, output, QUARTERLY_SHEET))
        assert all(path.suffix == ".xlsx" for path in folder.iterdir())
        return {
            year
            for (year,) in collect_sorted_rows(
                load_published(spark, output, QUARTERLY_SHEET), "year"
            )
        }

    publish_growth(
        build_growth_sheets(build_worked_example_df(spark)), output, rows_per_workbook=2
    )
    user_file = Path(output, "workbooks", "my notes.xlsx")
    user_file.touch()
    sheets_2023 = build_growth_sheets(
        build_worked_example_df(spark).where("year = 2023")
    )
    with stop_before_commit("workbook_manifest"), pytest.raises(Stopped):
        publish_growth(sheets_2023, output)
    assert get_published_years() == {2021, 2022, 2023}
    publish_growth(sheets_2023, output)
    assert get_published_years() == {2023}
    version_dir = Path(get_published_folder(spark, output, QUARTERLY_SHEET)).parent
    assert set(user_file.parent.iterdir()) == {user_file, version_dir}


def test_loader_finds_sheet_by_name_and_reads_non_numeric_text_as_null(spark, output):
    monthly_df = build_growth_sheets(build_worked_example_df(spark))[MONTHLY_SHEET]
    null_text = {"yoy_growth_pct": F.lit("N/A"), "qoq_growth_pct": F.lit("inf")}
    reordered_df = monthly_df.select(sorted(monthly_df.columns))
    write_workbooks(
        reordered_df,
        output,
        MONTHLY_SHEET,
        ["year"],
        null_text=null_text,
        cover_note="Hi",
    )
    files_df = read_drop_folder(spark, output)
    assert collect_sorted_rows(
        load_growth_sheet(files_df, MONTHLY_SHEET), *monthly_df.columns
    ) == collect_sorted_rows(monthly_df)
    with pytest.raises(Exception, match="has no sheet named 'Quarterly_Growth'"):
        load_growth_sheet(files_df, QUARTERLY_SHEET).count()


def test_loader_accepts_header_aliases_and_date_cells(spark):
    header = [
        "vehicle_type",
        "Maker",
        "date",
        "registrations",
        "YoY_growth_%",
        "QoQ_growth_%",
    ]
    content = build_workbook(
        {MONTHLY_SHEET: [header, ["2W", "A", 44927, 150, 50, "N/A"]]}
    )
    files_df = make_df(
        spark, "file_path STRING, file_bytes BINARY", [("growth.xlsx", content)]
    )
    columns = ["manufacturer", "month_start", "yoy_growth_pct", "qoq_growth_pct"]
    actual = collect_sorted_rows(load_growth_sheet(files_df, MONTHLY_SHEET), *columns)
    assert actual == [("A", day(2023, 1), 50.0, None)]


def test_loader_ignores_header_case_and_whitespace_and_reports_missing_column(spark):
    def load_with_header(*header):
        content = build_workbook(
            {MONTHLY_SHEET: [list(header), ["2W", "A", "2023-02-01", 7]]}
        )
        files_df = make_df(
            spark, "file_path STRING, file_bytes BINARY", [("growth.xlsx", content)]
        )
        loaded_df = load_growth_sheet(files_df, MONTHLY_SHEET)
        return collect_sorted_rows(loaded_df, "manufacturer", "year", "registrations")

    assert load_with_header("Vehicle_Type", " maker", "Date", "Registrations ") == [
        ("A", 2023, 7.0)
    ]
    with pytest.raises(
        Exception, match="growth.xlsx: it has no column for month_start"
    ):
        load_with_header("vehicle_type", "Maker", "period", "registrations")
