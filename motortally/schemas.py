"""Input table schemas and the column names shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

CATEGORY_COLUMN = "vehicle_category"
SERIES_KEY = ("vehicle_type", CATEGORY_COLUMN, "manufacturer")

# Growth table columns that come after the series key.
YOY_COLUMNS = ("registrations_last_year", "yoy_growth_pct")
QOQ_COLUMNS = ("registrations_last_quarter", "qoq_growth_pct")
MONTHLY_COLUMNS = (
    "month_start",
    "year",
    "month",
    "quarter",
    "year_quarter",
    "registrations",
    *YOY_COLUMNS,
    *QOQ_COLUMNS,
)
QUARTERLY_COLUMNS = ("year", "quarter", "year_quarter", "registrations", *QOQ_COLUMNS)

_COUNTS_SCHEMA = """
    file_id BIGINT, office_id BIGINT, vehicle_type STRING, vehicle_category STRING,
    manufacturer STRING, month_start DATE, registrations BIGINT, received_at TIMESTAMP_NTZ
"""

INPUT_SCHEMAS = {
    "workbooks": "file_path STRING, modified_at TIMESTAMP_NTZ, file_bytes BINARY",
    "sheet_files": """
        file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, headers ARRAY<STRING>
    """,
    "sheet_rows": "file_id BIGINT, row_no INT, cells ARRAY<STRING>",
    "combined_rows": """
        file_id BIGINT, row_no INT, s_no STRING, maker_name STRING, region_name STRING,
        vehicle_category STRING, total_reg STRING, remarks STRING, vehicle_type STRING,
        year INT, month INT
    """,
    "maker_years": """
        row_id BIGINT, maker STRING, region_name STRING, vehicle_type STRING,
        vehicle_category STRING, year INT,
        jan STRING, feb STRING, mar STRING, apr STRING, may STRING, jun STRING,
        jul STRING, aug STRING, sep STRING, oct STRING, nov STRING, dec STRING
    """,
    "monthly_counts": _COUNTS_SCHEMA,
    "resent_counts": _COUNTS_SCHEMA,
    "view_selections": """
        selection_id BIGINT, view_type STRING, vehicle_types ARRAY<STRING>,
        manufacturers ARRAY<STRING>, start_date DATE, end_date DATE, start_year INT, end_year INT
    """,
}


def get_series_key(df: DataFrame) -> list[str]:
    """Return the series key columns: vehicle type, category (if present) and manufacturer."""
    return [
        name for name in SERIES_KEY if name != CATEGORY_COLUMN or name in df.columns
    ]


def order_keys_finest_first(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys for use in a window or a join.

    Spark sorts by a short prefix of the first key before it compares whole rows, which saves work
    only if that key has high cardinality.
    """
    return list(reversed(keys))
