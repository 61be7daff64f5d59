"""Small input tables covering edge cases. All names and files are synthetic test data."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from motortally.schemas import INPUT_SCHEMAS
from tests.books import build_workbook

MAKERS = [
    "ALPHA",
    "ALPHA",
    "ALPHA",
    "BETA",
    "BETA",
    " ALPHA\t",
    "alpha",
    "ALPHAS",
    "A & <B>",
    "N/A",
    "",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}BETA\n",
    "CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}",
    "CAFE\N{COMBINING ACUTE ACCENT}",
    "\N{AUTOMOBILE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    None,
]
CATEGORIES = ["PRIVATE", "PRIVATE", "PRIVATE", "GOODS", "", None]
TYPES = ["2W", "2W", "4W", "Unknown"]
SERIALS = ["1", "2", "3", "17", "3.0", " 4 ", "-1", "3a", "Total", "", None]
COUNTS = [
    "1",
    "3",
    "7",
    "32",
    "100",
    "250",
    "007",
    "0",
    "-5",
    "20.75",
    ".5",
    "3.",
    "+4",
    "1.5E2",
    " 9\t",
    "\N{NO-BREAK SPACE}8",
    "1,234",
    "-1,000",
    ",",
    "12d",
    "1e15",
    "1e400",
    "inf",
    "NaN",
    "N/A",
    "",
    "\N{FULLWIDTH DIGIT ONE}",
    None,
]
HEADERS = [
    ["S No", "Maker", "vehicle_category", "Registrations", "Region"],
    [
        " Sr ",
        " Maker Name ",
        "Region",
        "Vehicle_Category",
        "Total Reg",
        "Total Reg ",
        "year",
    ],
    ["S No ", "Manufacturer", "vehicle_category", "Units", "Total", "Remarks", "month"],
    ["Maker", "vehicle_category", "Units"],
    ["Maker", "S No", "vehicle_category", "JAN", " feb ", "Sept", "Jan", None, "DEC"],
    ["Manufacturer", "Maker Code", "vehicle_category", "MAR", "APR"],
    ["S No", "Maker Reg", "Remarks", "row_no", "a.b`c"],
    ["Return of an office", None, " "],
    [],
]
FILE_NAMES = [
    "2W_2022_Jan",
    "2w-2023-january",
    "4W_2W_2023 Apr",
    "3W+EV 2022 100% dec",
    "4W 2024",
    "summary_1999",
    "4W_2022week1_\N{LATIN SMALL LETTER LONG S}ep_Oct",
]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def day(year: int, month: int, day_of_month: int = 1) -> datetime.date:
    return datetime.date(year, month, day_of_month)


def make_timestamp(year: int, month: int = 1) -> datetime.datetime:
    return datetime.datetime(year, month, 1)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    table = _to_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_count_row(
    month: datetime.date | None,
    count: int | None,
    maker: str | None = "ALPHA",
    file_id: int = 1,
    received_at: datetime.datetime = make_timestamp(2024),
    office_id: int = 1,
    vehicle_type: str = "2W",
) -> tuple:
    """Build a row for ``monthly_counts`` or ``resent_counts``."""
    return file_id, office_id, vehicle_type, "PRIVATE", maker, month, count, received_at


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    parquet.write_table(_to_arrow_table(INPUT_SCHEMAS[table_name], rows), path)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    choice = random.Random(seed).choice
    years = [2020, 2022, 2022, 2023, 2023, 2024, None]
    months = [
        day(year, month) for year in (2020, 2022, 2023, 2024) for month in range(1, 13)
    ]

    def generate_cells(headers: list[str | None]) -> list[str | None]:
        values_by_prefix = {
            "s": SERIALS,
            "ma": MAKERS,
            "veh": CATEGORIES,
            "un": ["4", "6.5", "N/A", None],
        }
        values_by_prefix = {"sept": COUNTS, "mar": COUNTS, **values_by_prefix}
        names = [(header or "").strip().lower() for header in headers]
        row = [
            choice(
                next(
                    (v for k, v in values_by_prefix.items() if n.startswith(k)), COUNTS
                )
            )
            for n in names
        ]
        return choice([row] * 8 + [row[:2], [*row, "extra"], []])

    def generate_count_rows(
        num_rows: int, file_ids: range, received_times: list[datetime.datetime]
    ) -> list[tuple]:
        amounts = [1, 3, 32, 100, 250, 0, -5, -32, None]
        rows = [
            (
                choice(file_ids),
                choice([1, 2, 3]),
                choice(TYPES),
                choice(CATEGORIES),
                choice(MAKERS),
            )
            + (choice([*months, None]), choice(amounts), choice(received_times))
            for _ in range(num_rows)
        ]
        return rows + rows[:20]

    sheets = [
        (
            f"{name} ({index}).xlsx",
            headers,
            [generate_cells(headers) for _ in range(choice([0, 5, 12, 12]))],
        )
        for name in FILE_NAMES
        for index, headers in enumerate(HEADERS)
    ]
    workbooks = [
        (
            name,
            build_workbook(
                {
                    "Data": [headers, *rows],
                    choice(["Notes", "Revised"]): [headers, *rows],
                }
            ),
        )
        for name, headers, rows in sheets
    ]
    valid_workbook = build_workbook({"Data": [HEADERS[0], [1, "ALPHA", "PRIVATE", 5]]})
    # Intentionally corrupt, misplaced and duplicate files.
    workbooks += [
        ("2W_2023_May.xlsx", valid_workbook),
        ("2W_2023_May copy.xlsx", valid_workbook),
        ("1/2W_2023_May.xlsx", valid_workbook),
        ("2W_2023_May.XLSX", valid_workbook),
        ("cut off.xlsx", valid_workbook[:-30]),
        ("page.xlsx", b"<html></html>"),
        ("nothing.xlsx", b""),
        (
            "bad tab.xlsx",
            build_workbook({"Data": [["Maker"], ["ALPHA"]], "Notes": "<row>"}),
        ),
    ]
    maker_filters = [
        None,
        None,
        [],
        ["ALPHA", "ALPHA", "beta", None],
        ["", "BETA", "\N{AUTOMOBILE}"],
    ]
    dates = [None, None, day(2022, 1, 15), day(2023, 4), day(2024, 12, 31)]
    return {
        "workbooks": [
            (path, make_timestamp(2000 + n), data)
            for n, (path, data) in enumerate(workbooks)
        ],
        "sheet_files": [
            (file_id, name.split(" (")[0], make_timestamp(2024), headers)
            for file_id, (name, headers, _) in enumerate(sheets)
        ],
        "sheet_rows": [(-1, 2, ["1", "no such file"])]
        + [
            (file_id, 2 * index, row)
            for file_id, (_, _, rows) in enumerate(sheets)
            for index, row in enumerate(rows, 1)
        ],
        "combined_rows": [
            (
                index % 9,
                index,
                choice(SERIALS),
                choice(MAKERS),
                "North",
                choice(CATEGORIES),
            )
            + (
                choice(COUNTS),
                None,
                choice(TYPES),
                choice(years),
                choice([1, 2, 4, 12, None]),
            )
            for index in range(1500)
        ],
        "maker_years": [
            (
                index,
                choice(MAKERS),
                None,
                choice(TYPES),
                choice(CATEGORIES),
                choice(years),
            )
            + tuple(choice(COUNTS) for _ in range(12))
            for index in range(400)
        ],
        "monthly_counts": generate_count_rows(
            2500, range(60), [make_timestamp(2023)] + [make_timestamp(2024)] * 9
        ),
        "resent_counts": generate_count_rows(
            120,
            range(40, 80),
            [make_timestamp(2022), make_timestamp(2024), make_timestamp(2025)],
        ),
        "view_selections": [
            (index, choice(["Monthly"] * 3 + ["Quarterly"] * 3 + ["monthly"]))
            + (
                choice([None, None, ["2W", "2W", None], ["4w"], []]),
                choice(maker_filters),
            )
            + (
                choice(dates),
                choice(dates),
                choice(years + [None]),
                choice(years + [None]),
            )
            for index in range(80)
        ],
    }


def _to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [field.strip().rsplit(" ", 1) for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )
