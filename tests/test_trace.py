"""Test drill-through to source workbook cells against a pure-Python reference implementation."""

import pytest
from pyarrow import parquet

from motortally.operators.selections import MONTHLY, QUARTERLY, Selection
from motortally.plans.trace import trace_selection, trace_selections
from motortally.queries.workbooks import trace_figures_to_cells
from tests.books import build_workbook
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import day, make_df
from tests.plain_python import (
    MONTHS,
    read_input_workbooks,
    number,
    parse_sheet_records,
    parse_file_name_tags,
    trim,
)
from tests.test_workbook_jobs import find_count_column, find_maker_column


def read_expected_cells(data_dir):
    for path, sheets in read_input_workbooks(data_dir).items():
        grid, (vehicle_type, year, month) = next(
            iter(sheets.values())
        ), parse_file_name_tags(path)
        columns, rows = parse_sheet_records(grid, ("vehicle_type", "year", "month"))
        header_addresses = sorted(
            (address for address in grid if address[0] == 1), reverse=True
        )
        col_positions = {
            trim(grid[address]).lower(): address[1] for address in header_addresses
        }
        month_by_col = {n: m for m, n in enumerate(MONTHS, 1) if n in columns}
        serial_col = "s no"
        cast = float
        if not month_by_col:
            month_by_col = {find_count_column(columns, rows): month}
            cast = int
            assigned_cols = (
                find_maker_column(columns),
                *month_by_col,
                "vehicle_category",
            )
            first_header = grid.get((1, 1))
            if (
                "s no" not in columns
                and trim(first_header).lower() not in assigned_cols
            ):
                serial_col = trim(first_header).lower()
        for row_no, row in rows.items():
            maker = trim(row.get(find_maker_column(columns)))
            is_serial_valid = (
                serial_col not in columns or number(row.get(serial_col)) is not None
            )
            for column, month in month_by_col.items():
                amount = float(cast(number(row.get(column)) or 0))
                is_counted = (
                    year and month and (amount > 0 or amount < 0 and cast is float)
                )
                if (
                    is_counted
                    and is_serial_valid
                    and maker.lower() not in ("", "all", "total")
                ):
                    series_key = vehicle_type, row.get("vehicle_category"), maker
                    yield path, row_no, col_positions[column], *series_key, day(
                        year, month
                    ), row[column], amount


def matches_selection(selection, vehicle_type, maker, month):
    _, view, vehicle_types, makers, start_date, end_date, first_year, last_year = (
        selection.values()
    )
    low = start_date
    value = month
    high = end_date or start_date
    if view == QUARTERLY:
        low = first_year
        value = month.year
        high = last_year
    matches_filters = (vehicle_types is None or vehicle_type in vehicle_types) and (
        makers is None or maker in makers
    )
    return (
        view in (MONTHLY, QUARTERLY)
        and matches_filters
        and (low or value) <= value <= (high or value)
    )


def test_traced_cells_match_reference_for_all_selections(spark, any_dir):
    cells = list(read_expected_cells(any_dir))
    expected = [
        (selection["selection_id"], *cell)
        for selection in parquet.read_table(
            f"{any_dir}/view_selections.parquet"
        ).to_pylist()
        for cell in cells
        if matches_selection(selection, cell[3], cell[5], cell[6])
    ]
    assert_same_rows(
        collect_sorted_rows(trace_figures_to_cells(spark, any_dir)), expected
    )


@pytest.fixture
def folder(tmp_path):
    content = build_workbook(
        {"Data": [["Maker", "FEB", "JAN"], [" A", " 2.5", 0], ["Total", 2.5, 0]]}
    )
    for vehicle_type in ("2W", "3W", "4W"):
        for year in (2021, 2022, 2023):
            (tmp_path / f"{vehicle_type}_{year}.xlsx").write_bytes(content)
            (tmp_path / f"{vehicle_type}_{year} cut off.xlsx").write_bytes(content[:50])
    return str(tmp_path)


def test_prunes_files_that_no_selection_can_match(spark, folder):
    selections = [
        (1, MONTHLY, ["2W"], None, day(2021, 12, 2), day(2022, 6), None, None),
        (2, QUARTERLY, ["4W", "5W"], ["A"], None, None, 2023, None),
        (3, QUARTERLY, None, [], None, None, None, None),
        (4, "Weekly", None, None, None, None, None, None),
    ]
    trace = trace_selections(make_df(spark, "view_selections", selections), folder)
    corrupt_files = [("2W_2022 cut off.xlsx",), ("4W_2023 cut off.xlsx",)]
    assert (trace.opened_files, collect_sorted_rows(trace.unreadable, "file_path")) == (
        4,
        corrupt_files,
    )
    assert collect_sorted_rows(trace.cells) == [
        (1, "2W_2022.xlsx", 2, 2, "2W", None, "A", day(2022, 2), " 2.5", 2.5),
        (2, "4W_2023.xlsx", 2, 2, "4W", None, "A", day(2023, 2), " 2.5", 2.5),
    ]


def test_unsatisfiable_selection_opens_no_files(spark, folder):
    trace = trace_selection(spark, Selection(start_date=day(2022, 2, 15)), folder)
    assert (trace.opened_files, collect_sorted_rows(trace.cells)) == (0, [])
