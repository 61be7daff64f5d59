"""Test the drop folder ingestion jobs against pure-Python reference implementations."""

import shutil

import pyarrow as pa
import pytest
from pyarrow import parquet
from motortally.operators.selections import MONTHLY, QUARTERLY
from motortally.plans.combine import run_combine, run_sheet_union
from motortally.plans.guards import NoInputFilesError, NoValidRowsError, RunAbortedError
from motortally.plans.project import REJECTION_REASONS, run_project
from motortally.plans.returns import (
    ProcessingOptions,
    run_monthly_returns,
    run_yearly_returns,
)
from motortally.queries import workbooks
from motortally.queries.dashboard_sql import (
    DASHBOARD_MONTHLY_VIEW,
    DASHBOARD_QUARTERLY_VIEW,
)
from motortally.schemas import SERIES_KEY
from motortally.sinks.table import Table
from motortally.sources.drop_folder import read_drop_folder
from tests.books import build_workbook
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.odd_tables import day, make_df
from tests.plain_python import (
    MONTHS,
    compute_growth_tables,
    read_input_workbooks,
    number,
    parse_sheet_records,
    parse_file_name_tags,
    trim,
)
from tests.writes import list_files_recursive


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "market returns"
    folder.mkdir()
    return folder


def read_first_sheets(data_dir):
    for path, sheets in read_input_workbooks(data_dir).items():
        yield path, *parse_sheet_records(
            next(iter(sheets.values())), ("vehicle_type", "year", "month")
        )


def find_maker_column(columns):
    return next(
        (name for name in columns if "maker" in name or "manufactur" in name), None
    )


def iter_valid_rows(path, columns, rows, serial_col="s no"):
    vehicle_type, year, _ = parse_file_name_tags(path)
    for row in rows.values():
        maker = trim(row.get(find_maker_column(columns)))
        is_serial_valid = (
            serial_col not in columns or number(row.get(serial_col)) is not None
        )
        if year and maker and is_serial_valid and "vehicle_category" in row:
            yield (vehicle_type, row["vehicle_category"], maker), year, row


def find_count_column(columns, rows):
    candidates = [
        name for name in columns if name not in ("s no", find_maker_column(columns))
    ]
    numeric_cols = [
        n
        for n in candidates
        if all(number(r.get(n, "0")) is not None for r in rows.values())
    ]
    name_matches = [name for name in candidates if "reg" in name]
    return (
        "registrations"
        if "registrations" in candidates
        else ([None] + numeric_cols + name_matches)[-1]
    )


def test_combined_rows_match_reference(spark, data_dir):
    expected = []
    for path, _, rows in read_first_sheets(data_dir):
        for row_no, row in rows.items():
            columns = sorted(row)
            cells = [row[name] for name in columns]
            expected.append(
                (
                    path,
                    row_no,
                    len(expected) + 1,
                    *parse_file_name_tags(path),
                    columns,
                    cells,
                )
            )
    assert_same_rows(
        collect_sorted_rows(workbooks.combine_workbooks(spark, data_dir)), expected
    )


def read_monthly_cells(data_dir):
    for path, sheets in read_input_workbooks(data_dir).items():
        grid = next(iter(sheets.values()))
        columns, rows = parse_sheet_records(grid, ("vehicle_type", "year", "month"))
        month = parse_file_name_tags(path)[2]
        count_col = find_count_column(columns, rows)
        first_header = trim(grid.get((1, 1))).lower()
        assigned_cols = (find_maker_column(columns), count_col, "vehicle_category")
        serial_col = (
            "s no"
            if "s no" in columns or first_header in assigned_cols
            else first_header
        )
        if month and not set(columns) & set(MONTHS):
            for series_key, year, row in iter_valid_rows(
                path, columns, rows, serial_col
            ):
                if (count := int(number(row.get(count_col)) or 0)) > 0:
                    yield series_key, year, month, count


def read_yearly_cells(data_dir):
    for path, columns, rows in read_first_sheets(data_dir):
        for series_key, year, row in (
            iter_valid_rows(path, columns, rows) if set(columns) & set(MONTHS) else ()
        ):
            for month, month_col in enumerate(MONTHS, 1):
                yield series_key, year, month, number(row.get(month_col)) or 0.0


def test_monthly_returns_growth_matches_reference(spark, data_dir):
    cells = list(read_monthly_cells(data_dir))
    assert cells
    monthly_df = workbooks.monthly_workbooks_to_growth(spark, data_dir)
    assert_same_rows(collect_sorted_rows(monthly_df), compute_growth_tables(cells)[0])


def test_yearly_returns_growth_matches_reference(spark, data_dir):
    cells = list(read_yearly_cells(data_dir))
    assert cells
    quarterly_df = workbooks.yearly_workbooks_to_growth(spark, data_dir)
    assert_same_rows(collect_sorted_rows(quarterly_df), compute_growth_tables(cells)[1])


def test_combine_aligns_columns_by_name(spark, drop, output):
    sheet_rows = [["S No", "Maker", "JAN", "year"], [1, "A", 5, 1999], [], [2, "B", 6]]
    (drop / "2W_2023.xlsx").write_bytes(build_workbook({"Data": sheet_rows}))
    (drop / "4W.xlsx").write_bytes(
        build_workbook({"Data": [[" MAKER", "S No", "MAR"], ["C", 1, 7]]})
    )
    (drop / "lock.xlsx").write_bytes(b"not a workbook")
    run = run_combine(read_drop_folder(spark, str(drop)), output)
    assert collect_sorted_rows(
        run.table.read(), "s_no", "year", "month", "s no", "maker", "jan", "mar"
    ) == [
        (1, 2023, None, "1", "A", "5", None),
        (2, 2023, None, "2", "B", "6", None),
        (3, None, None, "1", "C", None, "7"),
    ]
    assert run.counts == {"files": 2, "unreadable_files": 1, "combined_rows": 3}
    assert run.preview[-1] == {
        "s_no": 3,
        "vehicle_type": "4W",
        "year": None,
        "month": None,
    }
    unreadable_df = Table(spark, f"{output}/unreadable_files").read()
    assert collect_sorted_rows(unreadable_df, "file_path") == [("lock.xlsx",)]


def test_folder_without_workbooks_raises_no_input_error(spark, drop, output):
    (drop / "notes.txt").write_text("nothing yet")
    with pytest.raises(NoInputFilesError):
        run_combine(read_drop_folder(spark, str(drop)), output)


def test_allow_empty_returns_empty_tables_when_all_files_are_corrupt(
    spark, drop, output
):
    (drop / "lock.xlsx").write_bytes(b"not a workbook")
    run = run_monthly_returns(
        spark, str(drop), output, ProcessingOptions(allow_empty=True)
    )
    assert (run.counts["unreadable_files"], run.tables[MONTHLY].count()) == (1, 0)


@pytest.mark.parametrize(
    ("job", "column"), [(run_monthly_returns, "Total"), (run_yearly_returns, "JAN")]
)
def test_invalid_input_aborts_run_before_any_write(spark, output, job, column):
    valid_workbook = build_workbook({"Data": [["S No", "Maker", column], [1, "A", 5]]})
    files_by_reason = {
        "no_input": [("sub/2W_2023_Jan.xlsx", valid_workbook)],
        "unreadable": [
            ("2W_2023_Jan.xlsx", valid_workbook),
            ("cut off.xlsx", valid_workbook[:-9]),
        ],
        "no_rows": [
            ("2W without a year.xlsx", valid_workbook),
            ("cut off.xlsx", valid_workbook[:-9]),
        ],
    }
    Table(spark, f"{output}/combined").replace(spark.range(1))
    files_before = list_files_recursive(output)
    for reason, files in files_by_reason.items():
        files_df = make_df(spark, "file_path STRING, file_bytes BINARY", files)
        with pytest.raises(RunAbortedError, match=reason) as exc_info:
            job(
                spark,
                files_df,
                output,
                ProcessingOptions(strict=reason == "unreadable"),
            )
        assert ("cut off.xlsx: BadZipFile" in str(exc_info.value)) == (
            reason != "no_input"
        )
        assert (
            exc_info.value.reason == reason
            and list_files_recursive(output) == files_before
        )


def test_rerun_overwrites_tables_and_includes_late_files(spark, drop, output):
    header = ["S No", "Maker", "vehicle_category", "Total"]
    initial_rows = [header, [1, "A", "GOODS", 32], ["Total", "ALL", "GOODS", 32]]
    (drop / "2W_2022_Apr.xlsx").write_bytes(build_workbook({"Data": initial_rows}))
    (drop / "2W_2022_May.xlsx").write_bytes(
        build_workbook({"Data": [["Title"], ["text"]]})
    )
    first_run = run_monthly_returns(spark, str(drop), output)
    assert (first_run.counts["after_keys"], first_run.counts["dropped_rows"]) == (1, 1)
    unusable_df = Table(spark, f"{output}/unusable_files").read()
    assert collect_sorted_rows(unusable_df) == [("2W_2022_May.xlsx", "maker and count")]

    (drop / "2W_2023_Apr.xlsx").write_bytes(
        build_workbook({"Data": [header, [1, "A", "GOODS", 3]]})
    )
    second_run = run_monthly_returns(spark, str(drop), output)
    april_df = second_run.tables[MONTHLY].where("registrations > 0")
    assert collect_sorted_rows(april_df, "year", "registrations", "yoy_growth_pct") == [
        (2022, 32, None),
        (2023, 3, 90.62),
    ]
    assert (
        second_run.counts["monthly_rows"],
        second_run.tables[QUARTERLY].count(),
    ) == (24, 8)


def test_detects_missing_vehicle_category_column(spark, drop, output):
    for year, count in ((2022, 100), (2023, 150)):
        sheet_rows = [["S No", "Maker", "JAN"], [1, " A ", count]]
        (drop / f"4W_{year}.xlsx").write_bytes(build_workbook({"Data": sheet_rows}))
    run = run_yearly_returns(spark, str(drop), output)
    assert "vehicle_category" not in run.tables[MONTHLY].columns
    assert run.reports["top_makers"] == [
        {"manufacturer": "A", "place": 1, "yoy_mean": 50.0, "registrations": 150.0}
    ]


def test_wide_union_has_one_column_per_distinct_header(spark, output):
    headers = [(n, "f", None, [f"h{n}-{k}" for k in range(12)]) for n in range(100)]
    rows = [(n, 2, [f"c{n}-{k}" for k in range(12)]) for n in range(100)]
    files_df = make_df(spark, "sheet_files", headers)
    rows_df = make_df(spark, "sheet_rows", rows)
    union_df = run_sheet_union(files_df, rows_df, output).read()
    assert sum(name.startswith("h") for name in union_df.columns) == 1200
    assert collect_sorted_rows(union_df.select("file_id", "h99-11").dropna()) == [
        (99, "c99-11")
    ]


def test_rare_columns_do_not_inflate_storage_for_other_rows(spark, output):
    def run_union(num_rare_columns):
        file_ids = range(1, num_rare_columns // 4 + 1)
        headers = [
            (n, "f", None, ["Maker", *(f"h{n}.{k}" for k in range(4))])
            for n in file_ids
        ]
        files_df = make_df(
            spark, "sheet_files", [(0, "f", None, ["Maker", "row_no"]), *headers]
        )
        rows_df = spark.range(-200_000, len(file_ids) + 1).selectExpr(
            "greatest(id, 0) AS file_id",
            "int(id) AS row_no",
            "array_repeat(string(id), 5) cells",
        )
        table = run_sheet_union(files_df, rows_df, f"{output}/{num_rare_columns}")
        footers = list(
            map(parquet.read_metadata, list_files_recursive(table.path, "*.parquet"))
        )
        return table.read(), sum(
            f.num_rows * f.num_columns for f in footers if f.num_rows > 2000
        )

    (_, baseline_cell_count), (union_df, wide_cell_count) = run_union(0), run_union(
        20_000
    )
    assert len(union_df.columns) == 20_007 and wide_cell_count < 2 * baseline_cell_count
    sample_df = union_df.select("maker", "raw_row_no", "`h4321.3`").where(
        "maker IN ('-7', '4321')"
    )
    assert collect_sorted_rows(sample_df) == [
        ("-7", "-7", None),
        ("4321", None, "4321"),
    ]


def test_dashboard_includes_monthly_and_yearly_returns(spark, sample_dir, tmp_path):
    cells = [
        (
            *series_key,
            day(year, calendar_month),
            float(count) * (calendar_month == month),
        )
        for series_key, year, month, count in [
            *read_monthly_cells(sample_dir),
            *read_yearly_cells(sample_dir),
        ]
        for calendar_month in range(1, 13)
        if series_key[2].lower() not in ("all", "total")
    ]
    columns = [*SERIES_KEY, "month_start", "registrations"]
    parquet.write_table(
        pa.table(list(zip(*cells)), columns), tmp_path / "monthly_counts.parquet"
    )
    shutil.copy(f"{sample_dir}/view_selections.parquet", tmp_path)
    views_sql = f"({DASHBOARD_MONTHLY_VIEW}) UNION ALL ({DASHBOARD_QUARTERLY_VIEW})"
    panels_df = workbooks.drop_folder_to_dashboard(spark, sample_dir)
    assert_matches_sql(
        panels_df, str(tmp_path), views_sql.replace("::BIGINT", "::DOUBLE")
    )


def test_run_project_sums_monthly_and_yearly_returns_and_rejects_empty_output(
    spark, drop, output
):
    rows_by_file = {
        "2W_2023_Jan.xlsx": [
            ["Sr", "Maker", "Total Reg"],
            [1, "A", 5],
            ["x", "B", 9],
            [2, "C", 0],
        ],
        "2W_2023.xlsx": [
            ["Maker", "JAN", "FEB"],
            ["A", 1.5, -2],
            [" Total", 1.5, -2],
            [" ", 1],
        ],
        "2W.xlsx": [["Maker", "JAN"], ["A", 100]],
    }
    for file_name, rows in rows_by_file.items():
        (drop / file_name).write_bytes(build_workbook({"Data": rows}))
    selections_df = make_df(spark, "view_selections", [(1, QUARTERLY, *[None] * 6)])
    run = run_project(spark, str(drop), selections_df, output)
    assert collect_sorted_rows(
        run.tables[MONTHLY].where("registrations != 0"), "month", "registrations"
    ) == [
        (1, 6.5),
        (2, -2.0),
    ]
    assert [run.counts[f"dropped_{reason}"] for reason in REJECTION_REASONS] == [1] * 5
    assert collect_sorted_rows(Table(spark, f"{output}/files_without_rows").read()) == [
        ("2W.xlsx",)
    ]

    with pytest.raises(NoValidRowsError):
        run_project(spark, str(drop / "2W.xlsx"), selections_df, output)
    stored_df = Table(spark, f"{output}/panels").read()
    assert collect_sorted_rows(stored_df.where("panel = 'total'"), "figure") == [(4.5,)]
