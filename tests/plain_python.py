"""Pure-Python reference for cell parsing and growth, used to verify results SQL cannot express."""

from __future__ import annotations

import re
from collections import Counter

from pyarrow import parquet

from tests.books import parse_workbook
from tests.odd_tables import day

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
NULL_MARKERS = (
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a"
    "|nan|null"
).split("|")

# Exclude the four control characters that Python treats as whitespace but Unicode does not.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def trim(text: str | None) -> str:
    return (text or "").strip(_WHITESPACE)


def number(text: str | None) -> float | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text)
    ):
        return None
    return float(trim(text)) if abs(float(trim(text))) < 1e15 else None


def compute_growth_pct(total: float, previous_total: float | None) -> float | None:
    if previous_total is None or previous_total <= 0:
        return None
    return round(abs((total - previous_total) / previous_total * 100) * 100) / 100


def parse_file_name_tags(file_name: str) -> tuple[str, int | None, int | None]:
    normalized_name = file_name.encode("ascii", "replace").decode().lower()
    vehicle_type = next(
        (tag for tag in ("2W", "3W", "4W") if tag.lower() in normalized_name), "Unknown"
    )
    year_match = re.search("20[0-9][0-9]", normalized_name)
    month_matches = sorted(
        (normalized_name.find(m), n)
        for n, m in enumerate(MONTHS, 1)
        if m in normalized_name
    )
    return (
        vehicle_type,
        year_match and int(year_match[0]),
        month_matches[0][1] if month_matches else None,
    )


def read_input_workbooks(data_dir: str) -> dict[str, dict]:
    """Return the readable workbooks at the top level of the drop folder, sorted by path."""
    files = parquet.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    workbooks = {
        file["file_path"]: parse_workbook(file["file_bytes"]) for file in files
    }
    matching_paths = sorted(
        path for path in workbooks if re.fullmatch(r"[^/]*\.xlsx", path)
    )
    return {path: workbooks[path] for path in matching_paths if workbooks[path]}


def parse_sheet_records(
    grid: dict, ignored_columns: tuple[str, ...] = ()
) -> tuple[list[str], dict[int, dict]]:
    """Return a sheet's column names in order and each row's non-null cells keyed by column name."""
    columns, rows = {}, {}
    for (row_no, column), text in sorted(grid.items()):
        name = trim(text).lower()
        if row_no == 1 and name not in ("", *ignored_columns, *columns.values()):
            columns[column] = name
        elif row_no > 1 and column in columns and text not in NULL_MARKERS:
            rows.setdefault(row_no, {})[columns[column]] = text
    return list(columns.values()), rows


def compute_growth_tables(cells: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Compute zero-filled monthly and quarterly growth rows from (series, year, month, amount)."""
    monthly_totals = Counter()
    quarterly_totals = Counter()
    for series, year, month, amount in cells:
        for calendar_month in range(1, 13):
            monthly_totals[series, year, calendar_month] += amount * (
                calendar_month == month
            )
            quarterly_totals[series, year, (calendar_month + 2) // 3] += amount * (
                calendar_month == month
            )

    def compute_qoq_metrics(series: tuple, year: int, quarter: int) -> tuple:
        previous_quarter = (year, quarter - 1) if quarter > 1 else (year - 1, 4)
        previous_total = quarterly_totals.get((series, *previous_quarter))
        return previous_total, compute_growth_pct(
            quarterly_totals[series, year, quarter], previous_total
        )

    monthly_rows, quarterly_rows = [], []
    for (series, year, month), total in monthly_totals.items():
        quarter, prior_year_total = (month + 2) // 3, monthly_totals.get(
            (series, year - 1, month)
        )
        monthly_rows.append(
            (
                *series,
                day(year, month),
                year,
                month,
                quarter,
                f"{year}-Q{quarter}",
                total,
            )
            + (
                prior_year_total,
                compute_growth_pct(total, prior_year_total),
                *compute_qoq_metrics(series, year, quarter),
            )
        )
    for (series, year, quarter), total in quarterly_totals.items():
        qoq_metrics = compute_qoq_metrics(series, year, quarter)
        quarterly_rows.append(
            (*series, year, quarter, f"{year}-Q{quarter}", total, *qoq_metrics)
        )
    return monthly_rows, quarterly_rows
