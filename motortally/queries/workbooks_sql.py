"""DuckDB SQL for the expected totals and contents of the exported workbooks."""

from motortally.functions.text import MISSING_MARKERS
from motortally.queries.yearly_sql import YEARLY_GROWTH_CTES

_TEXT_COLUMNS = "s_no maker_name region_name vehicle_category total_reg remarks vehicle_type".split()
_MARKERS_TO_NULL_EXPRS = [
    f"if({name} IN {MISSING_MARKERS}, NULL, {name}) AS {name}" for name in _TEXT_COLUMNS
]

GROWTH_SHEET_TOTALS = f"""
    WITH {YEARLY_GROWTH_CTES}
    SELECT sheet_name, vehicle_type, year, count(*) AS data_rows,
        sum(registrations) AS registrations, count(qoq_growth_pct) AS rows_with_qoq
    FROM (
        SELECT 'Monthly_with_Growth' AS sheet_name, * FROM monthly
        UNION ALL BY NAME SELECT 'Quarterly_Growth' AS sheet_name, * FROM quarterly
    )
    GROUP BY ALL
"""

# Expected result of a workbook round trip: missing-value markers become null; nothing else changes.
COMBINED_ROWS_WITHOUT_MARKERS = f"""
    SELECT * REPLACE ({", ".join(_MARKERS_TO_NULL_EXPRS)}) FROM combined_rows
"""
