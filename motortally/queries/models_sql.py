"""DuckDB SQL equivalents of the queries in ``queries.models`` that have exact results."""

from motortally.queries.common_sql import COUNT_GROWTH_CTES, SERIES_KEY_SQL

FIT_SERIES_TRENDS = f"""
    WITH {COUNT_GROWTH_CTES},
    timed AS (
        SELECT *, date_diff('month', min(month_start) OVER (PARTITION BY {SERIES_KEY_SQL}), month_start)
            AS elapsed
        FROM months
    )
    SELECT {SERIES_KEY_SQL}, count(*)::INT AS months_present,
        regr_slope(registrations, elapsed) AS slope,
        regr_intercept(registrations, elapsed) AS intercept,
        CASE WHEN min(registrations) < max(registrations) THEN regr_r2(registrations, elapsed) END
            AS r_squared
    FROM timed GROUP BY ALL HAVING count(*) >= 2
"""

_ITERATION_CTES = ",".join(f"""
    levels_{iteration} AS MATERIALIZED (
        SELECT {SERIES_KEY_SQL}, sum(registrations) / sum(factor) AS level,
            min(month_start) AS first_known, max(month_start) AS last_known
        FROM known JOIN factors_{iteration - 1} USING (vehicle_type, month_start) GROUP BY ALL
    ),
    factors_{iteration} AS MATERIALIZED (
        SELECT vehicle_type, month_start, sum(registrations) / sum(level) AS factor
        FROM known JOIN levels_{iteration} USING ({SERIES_KEY_SQL}) GROUP BY ALL
    )""" for iteration in range(1, 11))

ESTIMATE_UNREPORTED_MONTHS = f"""
    WITH {COUNT_GROWTH_CTES},
    known AS MATERIALIZED (SELECT * FROM months WHERE registrations > 0),
    factors_0 AS (SELECT DISTINCT vehicle_type, month_start, 1::DOUBLE AS factor FROM known),
    {_ITERATION_CTES}
    SELECT {SERIES_KEY_SQL}, month_start, level * factor AS estimated_registrations
    FROM levels_10 JOIN factors_10 USING (vehicle_type)
    ANTI JOIN months USING ({SERIES_KEY_SQL}, month_start)
    WHERE month_start BETWEEN first_known AND last_known
"""
