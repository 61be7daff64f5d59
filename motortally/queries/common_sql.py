"""DuckDB SQL fragments shared across queries."""

SERIES_KEY_SQL = "vehicle_type, vehicle_category, manufacturer"
MONTH_LIST = "['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']"
REQUIRED_FIELDS_NOT_NULL = "vehicle_category IS NOT NULL AND manufacturer IS NOT NULL AND month_start IS NOT NULL"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def number(expr: str) -> str:
    trimmed = trim_sql(expr)
    return rf"""(CASE
        WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND abs(TRY_CAST({trimmed} AS DOUBLE)) < 1e15
        THEN TRY_CAST({trimmed} AS DOUBLE) END)"""


def count(expr: str) -> str:
    return f"coalesce(trunc({number(expr)}), 0)::BIGINT"


def pct_change_sql(current: str, previous: str) -> str:
    """Return SQL for the signed percentage change, rounded to two decimal places."""
    percentage = f"({current} - {previous})::DOUBLE / {previous} * 100"
    return f"CASE WHEN {previous} > 0 THEN round_even({percentage} * 100, 0) / 100 END"


def mean(growth_col: str) -> str:
    """Return SQL for the exact mean of values with at most two decimal places."""
    return f"(sum(round({growth_col} * 100)) / (100 * count({growth_col})))"


def rounded_mean_sql(growth_col: str) -> str:
    return (
        f"(round_even(sum(round({growth_col} * 100)) / count({growth_col}), 0) / 100)"
    )


def build_growth_ctes(
    source: str, series_key: str = SERIES_KEY_SQL, measure_type: str = "BIGINT"
) -> str:
    """Build the ``months``, ``quarters``, ``quarterly`` and ``monthly`` CTEs."""
    keys = series_key.split(", ")
    join_condition = " AND ".join(f"now.{key} = earlier.{key}" for key in keys)
    pct_change_expr = pct_change_sql("now.registrations", "earlier.registrations")
    return f"""
    months AS (
        SELECT {series_key}, month_start, year(month_start)::INT AS year,
            month(month_start)::INT AS month, quarter(month_start)::INT AS quarter,
            year(month_start) || '-Q' || quarter(month_start) AS year_quarter,
            sum(coalesce(registrations, 0))::{measure_type} AS registrations
        FROM {source}
        WHERE {" AND ".join(f"{key} IS NOT NULL" for key in [*keys, "month_start"])}
        GROUP BY {series_key}, month_start
    ),
    quarters AS (
        SELECT {series_key}, year, quarter, year_quarter,
            sum(registrations)::{measure_type} AS registrations, count(*)::INT AS months_present
        FROM months GROUP BY ALL
    ),
    quarterly AS (
        SELECT now.* EXCLUDE (months_present), earlier.registrations AS registrations_last_quarter,
            abs({pct_change_expr}) AS qoq_growth_pct
        FROM quarters now LEFT JOIN quarters earlier ON {join_condition}
            AND now.year * 4 + now.quarter - 1 = earlier.year * 4 + earlier.quarter
    ),
    yearly_compared AS (
        SELECT now.*, earlier.registrations AS registrations_last_year,
            abs({pct_change_expr}) AS yoy_growth_pct
        FROM months now LEFT JOIN months earlier ON {join_condition}
            AND now.year - 1 = earlier.year AND now.month = earlier.month
    ),
    monthly AS (
        SELECT m.*, q.registrations_last_quarter, q.qoq_growth_pct
        FROM yearly_compared m JOIN quarterly q USING ({series_key}, year, quarter)
    )"""


COUNT_GROWTH_CTES = build_growth_ctes("monthly_counts")
