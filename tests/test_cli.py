import io
import json

import pytest
from pyspark.sql import functions as F

from motortally.cli import main
from motortally.functions.text import is_missing
from motortally.plans.growth import run_growth
from motortally.plans.publish import load_published
from motortally.sinks.table import Table
from motortally.sources.growth_workbooks import MONTHLY_SHEET
from motortally.streaming.workbooks import ingested_table
from tests.books import build_workbook
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_count_row, day, make_df
from tests.worked_example import build_worked_example_df


def test_jobs_run_end_to_end_from_folder_to_dashboard(spark, tmp_path, output, capsys):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    header = ["S No", "Maker", "Region", "Total Reg"]
    for year, count in ((2022, 32), (2023, 3)):
        sheet = [header, [1, "ALPHA", "N", count], ["Total", "ALL", None, count]]
        (drop_dir / f"2W_{year}_Apr.xlsx").write_bytes(build_workbook({"Data": sheet}))

    main(["audit", str(drop_dir), output])
    main(["watch", str(drop_dir), output])
    main(["combine", str(drop_dir), output])
    main(["clean", f"{output}/combined", output])
    main(["growth", f"{output}/cleaned", output])
    main(["publish", output])
    main(
        ["dashboard", output, "--manufacturers", "ALPHA", "--start-date", "2023-04-01"]
    )
    main(["dashboard", output, "--rows", "1", "--save", f"{output}/saved"])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|loaded|false|2|" in stdout and "|top_yoy|ALPHA|90.62|" in stdout
    assert ingested_table(spark, output).read().count() == 4
    details_df = Table(spark, f"{output}/saved/details").read()
    assert collect_sorted_rows(details_df, "registrations") == [(3,), (32,)]
    assert (
        Table(spark, f"{output}/saved/panels").read().where("panel = 'trend'").count()
        == 2
    )
    published_df = load_published(spark, output, MONTHLY_SHEET)
    assert collect_sorted_rows(published_df, "year", "yoy_growth_pct") == [
        (2022, None),
        (2023, 90.62),
    ]


def test_clean_keeps_files_without_serial_number_column(spark, tmp_path):
    sheets = {
        "2W_2023_Jan.xlsx": [
            ["S No", "Maker", "Total Reg"],
            [1, "A", 5],
            [None, "Title", 70],
        ],
        "2W_2023_Feb.xlsx": [["Maker", "Total Reg"], ["A", 7], ["ALL", 7]],
    }
    for name, rows in sheets.items():
        (tmp_path / name).write_bytes(build_workbook({"Data": rows}))
    output = str(tmp_path / "out")
    main(["combine", str(tmp_path), output])
    main(["clean", f"{output}/combined", output])
    assert collect_sorted_rows(Table(spark, f"{output}/cleaned").read()) == [
        ("A", 2023, "2W", 5, 7, 1)
    ]
    assert collect_sorted_rows(
        Table(spark, f"{output}/quarantine").read(), "maker"
    ) == [("ALL",), ("Title",)]


def test_stage_accepts_workbook_input(spark, tmp_path, output):
    header = ["Sr", "Maker", "Units", "vehicle_type", "year", "month"]
    periods = [("2023.0", 2), (2023, "2.0"), (2023, 13)]
    rows = [
        [serial, "A", 4 + serial, "2W", *period]
        for serial, period in enumerate(periods, 1)
    ]
    (tmp_path / "combined.xlsx").write_bytes(build_workbook({"Data": [header, *rows]}))
    main(["clean", str(tmp_path / "combined.xlsx"), output])
    assert collect_sorted_rows(Table(spark, f"{output}/cleaned").read()) == [
        ("A", 2023, "2W", 11, 1)
    ]
    quarantine_df = Table(spark, f"{output}/quarantine").read()
    assert collect_sorted_rows(quarantine_df, "month", "reason") == [("13", "null_key")]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (["monthly"], ["Total Reg"]),
        (["yearly", "--no-category"], ["JAN", "vehicle_category"]),
    ],
)
def test_pipelines_are_configured_by_flags_and_headers(spark, tmp_path, job, columns):
    for year, count in ((2022, "2,000"), (2023, "1,500")):
        sheet = [["Maker", *columns], ["A", count]]
        (tmp_path / f"2W_{year}_Jan.xlsx").write_bytes(build_workbook({"Data": sheet}))
    output = str(tmp_path / "out")
    main([*job, str(tmp_path), output, "--signed", "--thousands", ","])
    january_df = Table(spark, f"{output}/monthly_growth").read().where("month = 1")
    assert collect_sorted_rows(january_df, "registrations", "yoy_growth_pct") == [
        (1500, -25.0),
        (2000, None),
    ]


def test_dashboard_reads_growth_from_workbook(spark, tmp_path, capsys):
    header = ["vehicle_type", "Maker", "date", "year", "registrations", "YoY_growth_%"]
    rows = [
        ["2W", "A", "2023-01-01", 2023, 1200, 12.5],
        ["4W", "B", "2022-06-01", 2022, 34, "N/A"],
    ]
    workbook_path = tmp_path / "growth.xlsx"
    workbook_path.write_bytes(build_workbook({MONTHLY_SHEET: [header, *rows]}))
    main(["options", str(workbook_path)])
    main(["dashboard", str(workbook_path)])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|2022-06-01|2023-01-01|2022|2023|" in stdout and "|manufacturer|B|2|" in stdout
    )
    assert "|1,234|12.50%|NULL|" in stdout and "|4W|NULL|B|2022-06-01|" in stdout


def test_dashboard_raises_when_growth_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no monthly growth table"):
        main(["dashboard", str(tmp_path)])


def test_exported_workbook_is_valid_input_for_next_stage(
    spark, tmp_path, odd_dir, output
):
    main(["resume", f"{odd_dir}/combined_rows.parquet", output, "monday"])
    main(["growth", f"{output}/cleaned", output])
    main(["export", f"{output}/cleaned", str(tmp_path / "books")])
    (workbook_path,) = (tmp_path / "books").glob("*.xlsx")
    main(["growth", str(workbook_path), str(tmp_path / "again")])
    # A sheet cannot distinguish a null name from one like "N/A", so those series do not round-trip.
    has_names = ~is_missing(F.col("manufacturer")) & ~is_missing(
        F.col("vehicle_category")
    )
    expected = collect_sorted_rows(
        Table(spark, f"{output}/monthly_growth").read().where(has_names)
    )
    assert expected
    assert (
        collect_sorted_rows(Table(spark, f"{tmp_path}/again/monthly_growth").read())
        == expected
    )


def test_long_format_counts_can_be_queried_streamed_and_corrected(
    spark, tmp_path, output, capsys
):
    counts_path = str(tmp_path / "monthly_counts.parquet")
    resent_path = str(tmp_path / "resent.parquet")
    initial_rows = [
        make_count_row(day(2022, 4), 32, file_id=1),
        make_count_row(day(2023, 4), 3, file_id=2),
    ]
    make_df(spark, "monthly_counts", initial_rows).write.parquet(counts_path)
    make_df(
        spark, "resent_counts", [make_count_row(day(2023, 4), 48, file_id=2)]
    ).write.parquet(resent_path)

    main(["query", "yoy_growth", str(tmp_path), output])
    main(["follow", "growth", counts_path, output])
    for table_name in ("yoy_growth", "live_monthly_growth"):
        stored_df = Table(spark, f"{output}/{table_name}").read()
        assert collect_sorted_rows(stored_df, "yoy_growth_pct") == [(None,), (90.62,)]

    main(["load", counts_path, output])
    main(["resend", resent_path, output])
    main(["dashboard", output])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|changed|1|" in stdout and "|80|50.00%|NULL|" in stdout

    main(["history", counts_path, resent_path, output])
    main(["as-of", output, "2030-01-01"])
    snapshot_df = Table(spark, f"{output}/figures_as_of").read()
    assert collect_sorted_rows(snapshot_df, "registrations") == [(32,), (48,)]


def test_sync_project_and_reports_run_end_to_end(spark, tmp_path, output, capsys):
    (tmp_path / "_2W_2023.xlsx").write_bytes(
        build_workbook({"Data": [["Maker", "JAN"], ["A", 5]]})
    )
    selections_path = str(tmp_path / "selections.parquet")
    make_df(spark, "view_selections", [(1, "Monthly", *[None] * 6)]).write.parquet(
        selections_path
    )
    main(["sync", str(tmp_path), output])
    main(["project", str(tmp_path), selections_path, output])
    main(["reports", output, selections_path, output])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|added|loaded|1|" in stdout and "|detail|12|" in stdout


def test_strict_mode_failure_drill_through_and_xlsx_round_trip(spark, tmp_path):
    (tmp_path / "2W_2023.xlsx").write_bytes(
        build_workbook({"Data": [["Maker", "JAN"], ["A", 5]]})
    )
    (tmp_path / "4W_2023.xlsx").touch()
    output = str(tmp_path / "out")
    with pytest.raises(SystemExit, match=r"(?s)refused \(unreadable\).*4W_2023.xlsx"):
        main(["yearly", str(tmp_path), output, "--strict"])
    main(["trace", str(tmp_path), output, "--vehicle-types", "2W"])
    main(["to-xlsx", f"{output}/traced_cells", f"{output}/sheets"])
    main(["from-xlsx", f"{output}/sheets", f"{output}/loaded"])
    assert collect_sorted_rows(Table(spark, f"{output}/loaded").read()) == [
        ("2W_2023.xlsx", 2, 2, "2W", None, "A", day(2023, 1), "5", 5.0)
    ]


def test_explore_responds_to_each_input_line(spark, output, capsys, monkeypatch):
    run_growth(build_worked_example_df(spark), output)
    monkeypatch.setattr(
        "sys.stdin", io.StringIO("--view Weekly\n--manufacturers BETA\n")
    )
    main(["explore", output, "--rows", "2"])
    error, response = map(json.loads, capsys.readouterr().out.splitlines())
    assert error == {"not_understood": "--view Weekly"}
    assert (response["total_text"], response["leader"], len(response["details"])) == (
        "195",
        "BETA",
        2,
    )
