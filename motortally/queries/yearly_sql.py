"""DuckDB SQL equivalents of the queries in ``queries.yearly``."""

from motortally.queries.common_sql import (
    SERIES_KEY_SQL,
    build_growth_ctes,
    mean,
    number,
    rounded_mean_sql,
)

_CELL_CTES = f"""
    unpivoted AS (
        SELECT row_id, vehicle_type, vehicle_category, maker AS manufacturer, year,
            unnest(range(1, 13))::INT AS month,
            unnest([jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec"]) AS cell
        FROM maker_years WHERE year IS NOT NULL
    ),
    cells AS (
        SELECT *, make_date(year, month, 1) AS month_start, {number("cell")} AS registrations
        FROM unpivoted
    )"""

YEARLY_GROWTH_CTES = (
    f"{_CELL_CTES}, {build_growth_ctes('cells', measure_type='DOUBLE')}"
)

CALCULATE_MONTHLY_GROWTH = f"WITH {YEARLY_GROWTH_CTES} SELECT * FROM monthly"

CALCULATE_QUARTERLY_GROWTH = f"WITH {YEARLY_GROWTH_CTES} SELECT * FROM quarterly"

UNPIVOT_MONTHS = f"""
    WITH {_CELL_CTES}
    SELECT row_id, month, {SERIES_KEY_SQL}, year, month_start, quarter(month_start)::INT AS quarter,
        year || '-Q' || quarter(month_start) AS year_quarter,
        coalesce(registrations, 0) AS registrations
    FROM cells
"""

GROWTH_OF_REPORTED_MONTHS = f"""
    WITH {_CELL_CTES},
    reported AS (SELECT * FROM cells WHERE registrations IS NOT NULL),
    sizes AS (SELECT {SERIES_KEY_SQL}, month_start, count(*) AS reported_cells FROM reported GROUP BY ALL),
    {build_growth_ctes("reported", measure_type="DOUBLE")}
    SELECT {SERIES_KEY_SQL}, month_start, registrations, reported_cells, registrations_last_year,
        yoy_growth_pct
    FROM monthly JOIN sizes USING ({SERIES_KEY_SQL}, month_start)
"""

GROWTH_PROFILE = f"""
    WITH {YEARLY_GROWTH_CTES}
    SELECT (SELECT count(*) FROM maker_years) AS loaded_rows,
        (SELECT count(*) FROM cells) AS long_rows, count(*) AS monthly_rows,
        (SELECT count(*) FROM quarters) AS quarterly_rows,
        min(month_start) AS first_month, max(month_start) AS last_month,
        count(DISTINCT vehicle_type) AS type_count, count(DISTINCT manufacturer) AS maker_count
    FROM months
"""

TYPE_SUMMARY = f"""
    WITH {YEARLY_GROWTH_CTES}
    SELECT vehicle_type, round_even(sum(registrations) * 100, 0) / 100 AS registrations_sum,
        round_even(sum(registrations) * 100 / count(*), 0) / 100 AS registrations_mean,
        {rounded_mean_sql("yoy_growth_pct")} AS yoy_mean, {rounded_mean_sql("qoq_growth_pct")} AS qoq_mean
    FROM monthly GROUP BY vehicle_type
"""

TOP_MAKERS = f"""
    WITH {YEARLY_GROWTH_CTES}
    SELECT manufacturer,
        (row_number() OVER (ORDER BY {mean("yoy_growth_pct")} DESC, manufacturer))::INT AS place,
        {rounded_mean_sql("yoy_growth_pct")} AS yoy_mean,
        round_even(sum(registrations) * 100, 0) / 100 AS registrations
    FROM monthly WHERE yoy_growth_pct IS NOT NULL
    GROUP BY manufacturer QUALIFY place <= 10
"""

YOY_SAMPLE = f"""
    WITH {YEARLY_GROWTH_CTES}
    SELECT (row_number() OVER (ORDER BY month_start, {SERIES_KEY_SQL}))::INT AS place, {SERIES_KEY_SQL},
        month_start, registrations, registrations_last_year, yoy_growth_pct
    FROM monthly WHERE yoy_growth_pct IS NOT NULL QUALIFY place <= 10
"""

QOQ_SAMPLE = f"""
    WITH {YEARLY_GROWTH_CTES}
    SELECT (row_number() OVER (ORDER BY month_start, {SERIES_KEY_SQL}))::INT AS place, {SERIES_KEY_SQL},
        year_quarter, registrations, registrations_last_quarter, qoq_growth_pct
    FROM monthly WHERE qoq_growth_pct IS NOT NULL QUALIFY place <= 10
"""
