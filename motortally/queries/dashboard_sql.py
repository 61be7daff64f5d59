"""DuckDB SQL equivalents of the queries in ``queries.dashboard``."""

from motortally.queries.common_sql import COUNT_GROWTH_CTES, mean, rounded_mean_sql

_IN_LISTS = """(vehicle_types IS NULL OR list_contains(vehicle_types, vehicle_type))
    AND (manufacturers IS NULL OR list_contains(manufacturers, manufacturer))"""

_MATCHED = f"""{COUNT_GROWTH_CTES},
    in_monthly AS (
        SELECT selection_id, monthly.*
        FROM view_selections JOIN monthly ON view_type = 'Monthly' AND {_IN_LISTS}
            AND coalesce(month_start >= start_date, true)
            AND coalesce(month_start <= coalesce(end_date, start_date), true)
    ),
    in_quarterly AS (
        SELECT selection_id, quarterly.*
        FROM view_selections JOIN quarterly ON view_type = 'Quarterly' AND {_IN_LISTS}
            AND coalesce(year >= start_year, true) AND coalesce(year <= end_year, true)
    ),
    in_either AS (SELECT * FROM in_monthly UNION ALL BY NAME SELECT * FROM in_quarterly)"""


def _kpis_sql(view: str, metrics: list[str]) -> str:
    mean_exprs = [
        f"{mean(f'{metric}_growth_pct')} AS {metric}_mean" for metric in metrics
    ]
    text_exprs = [
        f"printf('%.2f%%', {rounded_mean_sql(f'{metric}_growth_pct')}) AS {metric}_text"
        for metric in metrics
    ]
    return f"""
        SELECT selection_id, coalesce(sum(registrations), 0)::BIGINT AS total_registrations,
            {", ".join(mean_exprs)}, format('{{:,}}', total_registrations) AS total_text,
            {", ".join(text_exprs)}
        FROM view_selections LEFT JOIN in_{view} USING (selection_id)
        WHERE view_type = '{view}' GROUP BY selection_id"""


def _trend_sql(source: str, period_col: str) -> str:
    return f"""
        SELECT selection_id, vehicle_type, {period_col}, sum(registrations)::BIGINT AS registrations
        FROM {source} GROUP BY ALL"""


def _ranking_sql(source: str, metric: str) -> str:
    mean_expr = mean(f"{metric}_growth_pct")
    return f"""
        SELECT selection_id, manufacturer,
            (row_number() OVER (PARTITION BY selection_id ORDER BY {mean_expr} DESC, manufacturer))
                ::INT AS place,
            {mean_expr} AS {metric}_mean
        FROM {source} WHERE {metric}_growth_pct IS NOT NULL
        GROUP BY selection_id, manufacturer QUALIFY place <= 15"""


def _top_makers_sql(metric: str) -> str:
    return f"""
        SELECT selection_id, list(manufacturer ORDER BY place) AS makers
        FROM ({_ranking_sql("in_either", metric)}) GROUP BY ALL"""


def _market_share_sql(source: str) -> str:
    return f"""
        SELECT *, 100 * registrations
            / nullif(sum(registrations) OVER (PARTITION BY selection_id), 0) AS share_pct
        FROM (
            SELECT selection_id, manufacturer, sum(registrations)::BIGINT AS registrations
            FROM {source} GROUP BY ALL
        )"""


def _dashboard_view_sql(
    view: str, metrics: list[str], period_col: str, period_label: str
) -> str:
    source = f"in_{view}"
    kpis_query = _kpis_sql(view, metrics)
    trend_label = f"vehicle_type || ' ' || {period_label}"
    panels = [
        ("total", "'all'", "total_registrations", kpis_query),
        ("trend", trend_label, "registrations", _trend_sql(source, period_col)),
        ("share", "manufacturer", "share_pct", _market_share_sql(source)),
    ]
    for metric in metrics:
        panels.append((f"avg_{metric}", "'all'", f"{metric}_mean", kpis_query))
        panels.append(
            (
                f"top_{metric}",
                "manufacturer",
                f"{metric}_mean",
                _ranking_sql(source, metric),
            )
        )
    return f"WITH {_MATCHED} " + " UNION ALL ".join(
        f"""SELECT selection_id, '{panel}' AS panel, {label} AS label, {value_col}::DOUBLE AS figure
        FROM ({subquery})"""
        for panel, label, value_col, subquery in panels
    )


DASHBOARD_MONTHLY_VIEW = _dashboard_view_sql(
    "Monthly", ["yoy", "qoq"], "month_start", "strftime(month_start, '%Y-%m')"
)

DASHBOARD_QUARTERLY_VIEW = _dashboard_view_sql(
    "Quarterly", ["qoq"], "year_quarter", "year_quarter"
)

FILTER_OPTIONS = f"""
    WITH {COUNT_GROWTH_CTES}
    SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY choice) AS place
    FROM (
        SELECT 'vehicle_type' AS filter_name, vehicle_type AS choice FROM months
        UNION SELECT 'manufacturer', manufacturer FROM months
    )
"""

PERIOD_BOUNDS = f"""
    WITH {COUNT_GROWTH_CTES}
    SELECT min(month_start) AS first_month, max(month_start) AS last_month,
        min(year) AS first_year, max(year) AS last_year
    FROM months
"""

MONTHLY_SLICE = f"""
    WITH {_MATCHED} SELECT * EXCLUDE (year, month, quarter, year_quarter) FROM in_monthly
"""

QUARTERLY_SLICE = f"WITH {_MATCHED} SELECT * FROM in_quarterly"

EXPORT_DASHBOARD_REPORTS = f"""
    SELECT selection_id, panel, count(*) AS data_rows, sum(figure) AS figure_sum,
        count(DISTINCT label) FILTER (panel IN ('detail', 'share', 'top_yoy', 'top_qoq'))
            AS maker_count,
        min(month_start) AS first_month, max(month_start) AS last_month
    FROM (
        SELECT *, NULL::DATE AS month_start FROM ({DASHBOARD_MONTHLY_VIEW})
        UNION ALL SELECT *, NULL FROM ({DASHBOARD_QUARTERLY_VIEW})
        UNION ALL SELECT selection_id, 'detail', manufacturer, registrations, month_start
            FROM ({MONTHLY_SLICE})
        UNION ALL SELECT selection_id, 'detail', manufacturer, registrations, NULL
            FROM ({QUARTERLY_SLICE})
    ) GROUP BY ALL
"""

KPIS_MONTHLY = f"WITH {_MATCHED} {_kpis_sql('Monthly', ['yoy', 'qoq'])}"

KPIS_QUARTERLY = f"WITH {_MATCHED} {_kpis_sql('Quarterly', ['qoq'])}"

TREND_MONTHLY = f"WITH {_MATCHED} {_trend_sql('in_monthly', 'month_start')}"

TREND_QUARTERLY = f"WITH {_MATCHED} {_trend_sql('in_quarterly', 'year_quarter')}"

TOP_MAKERS_YOY = f"WITH {_MATCHED} {_ranking_sql('in_monthly', 'yoy')}"

TOP_MAKERS_QOQ = f"WITH {_MATCHED} {_ranking_sql('in_either', 'qoq')}"

MARKET_SHARE = f"WITH {_MATCHED} {_market_share_sql('in_either')}"

# The dashboard session's response log, excluding the measured timings.
SESSION_ANSWERS = f"""
    WITH {_MATCHED},
    tiles AS (
        SELECT selection_id, count(registrations) AS detail_rows,
            coalesce(sum(registrations), 0)::BIGINT AS total_registrations,
            {mean("yoy_growth_pct")} AS yoy_mean, {mean("qoq_growth_pct")} AS qoq_mean
        FROM view_selections LEFT JOIN in_either USING (selection_id)
        WHERE view_type IN ('Monthly', 'Quarterly') GROUP BY selection_id
    ),
    points AS (
        SELECT selection_id, sum(registrations)::BIGINT AS total,
            vehicle_type || ' ' || coalesce(strftime(month_start, '%Y-%m'), year_quarter) AS label
        FROM in_either GROUP BY ALL
    ),
    trends AS (SELECT selection_id, list(total ORDER BY label) AS totals FROM points GROUP BY ALL),
    by_yoy AS ({_top_makers_sql("yoy")}),
    by_qoq AS ({_top_makers_sql("qoq")}),
    largest AS (
        SELECT * FROM ({_market_share_sql("in_either")}) QUALIFY 1 = row_number() OVER (
            PARTITION BY selection_id ORDER BY registrations DESC, manufacturer)
    )
    SELECT selection_id, (row_number() OVER (ORDER BY selection_id))::INT AS request_no,
        tiles.* EXCLUDE (selection_id), coalesce(totals, []) AS trend_totals,
        coalesce(by_yoy.makers, []) AS top_yoy, coalesce(by_qoq.makers, []) AS top_qoq,
        manufacturer AS leader, share_pct AS leader_share_pct
    FROM tiles LEFT JOIN trends USING (selection_id) LEFT JOIN by_yoy USING (selection_id)
        LEFT JOIN by_qoq USING (selection_id) LEFT JOIN largest USING (selection_id)
"""

KPI_CUBE = f"""
    WITH {COUNT_GROWTH_CTES}
    SELECT vehicle_type, manufacturer, year, count(*) AS monthly_rows,
        sum(registrations)::BIGINT AS registrations,
        {mean("yoy_growth_pct")} AS yoy_mean, {mean("qoq_growth_pct")} AS qoq_mean
    FROM monthly GROUP BY CUBE (vehicle_type, manufacturer, year) HAVING count(*) > 0
"""
