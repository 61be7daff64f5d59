"""DuckDB SQL equivalents of the queries in ``queries.series`` that have exact results."""

from motortally.queries.common_sql import (
    REQUIRED_FIELDS_NOT_NULL,
    COUNT_GROWTH_CTES,
    SERIES_KEY_SQL,
    pct_change_sql,
    build_growth_ctes,
    mean,
)


def _series_gaps_sql(source: str, series_key: str) -> str:
    return f"""
        WITH {build_growth_ctes(source, series_key)},
        steps AS (
            SELECT {series_key}, this.month_start AS present, min(later.month_start) AS next_present
            FROM months this JOIN months later USING ({series_key})
            WHERE later.month_start > this.month_start GROUP BY ALL
        )
        SELECT {series_key}, (present + INTERVAL 1 MONTH)::DATE AS gap_start,
            (next_present - INTERVAL 1 MONTH)::DATE AS gap_end,
            (date_diff('month', present, next_present) - 1)::INT AS months_absent
        FROM steps WHERE months_absent > 0"""


MONTHLY_ROLLUP = f"""
    WITH {COUNT_GROWTH_CTES} SELECT {SERIES_KEY_SQL}, month_start, year, month, registrations FROM months
"""

QUARTERLY_ROLLUP = f"WITH {COUNT_GROWTH_CTES} SELECT * FROM quarters"

YOY_GROWTH = f"""
    WITH {COUNT_GROWTH_CTES}
    SELECT {SERIES_KEY_SQL}, month_start, registrations, registrations_last_year, yoy_growth_pct
    FROM monthly
"""

QOQ_GROWTH = f"WITH {COUNT_GROWTH_CTES} SELECT * FROM quarterly"

GROWTH_WITHOUT_CATEGORY = f"""
    WITH {build_growth_ctes("monthly_counts", "vehicle_type, manufacturer")}
    SELECT * EXCLUDE (year, month, quarter) FROM monthly
"""

SIGNED_GROWTH = f"""
    WITH {COUNT_GROWTH_CTES}
    SELECT {SERIES_KEY_SQL}, month_start, m.registrations,
        {pct_change_sql("m.registrations", "m.registrations_last_year")} AS yoy_change_pct,
        {pct_change_sql("q.registrations", "q.registrations_last_quarter")} AS qoq_change_pct
    FROM monthly m JOIN quarterly q USING ({SERIES_KEY_SQL}, year_quarter)
"""

YEAR_TO_DATE_GROWTH = f"""
    WITH {COUNT_GROWTH_CTES},
    sums AS (
        SELECT {SERIES_KEY_SQL}, now.month_start,
            (sum(upto.registrations) FILTER (upto.year = now.year))::BIGINT
                AS registrations_to_date,
            (sum(upto.registrations) FILTER (upto.year = now.year - 1))::BIGINT AS to_date_last_year
        FROM months now JOIN months upto USING ({SERIES_KEY_SQL})
        WHERE upto.month <= now.month GROUP BY ALL
    )
    SELECT *, {pct_change_sql("registrations_to_date", "to_date_last_year")} AS change_pct FROM sums
"""

SERIES_GAPS = _series_gaps_sql("monthly_counts", SERIES_KEY_SQL)

MISSING_RETURNS = """
    WITH returns AS (
        SELECT DISTINCT vehicle_type, office_id, month_start AS sent FROM monthly_counts
        WHERE month_start IS NOT NULL
    ),
    calendar AS (
        SELECT unnest(generate_series(first, latest, INTERVAL 1 MONTH))::DATE AS month_start, latest
        FROM (SELECT min(sent) AS first, max(sent) AS latest FROM returns)
    ),
    absent AS (
        SELECT vehicle_type, office_id, month_start, latest,
            max(sent) FILTER (sent < month_start) AS before,
            min(sent) FILTER (sent > month_start) AS after
        FROM returns, calendar WHERE vehicle_type <> 'Unknown'
        GROUP BY ALL HAVING before IS NOT NULL AND NOT bool_or(sent = month_start)
    )
    SELECT vehicle_type, office_id, month_start, (before + INTERVAL 1 MONTH)::DATE AS gap_start,
        coalesce(after - INTERVAL 1 MONTH, latest)::DATE AS gap_end, after IS NULL AS is_open,
        EXISTS (
            SELECT 1 FROM returns r
            WHERE r.vehicle_type = 'Unknown' AND r.office_id = absent.office_id
                AND sent = month_start
        ) AS has_untyped_return
    FROM absent
"""

MARKET_SHARE_BY_QUARTER = f"""
    WITH {COUNT_GROWTH_CTES},
    makers AS (
        SELECT vehicle_type, manufacturer, year_quarter, year * 4 + quarter AS period,
            sum(registrations)::BIGINT AS registrations
        FROM quarters GROUP BY ALL
    ),
    shares AS (
        SELECT *, 100 * registrations / nullif(sum(registrations) OVER market, 0) AS share_pct,
            (rank() OVER (market ORDER BY registrations DESC))::INT AS place
        FROM makers WINDOW market AS (PARTITION BY vehicle_type, period)
    )
    SELECT now.* EXCLUDE (period), earlier.share_pct AS share_last_quarter_pct
    FROM shares now LEFT JOIN shares earlier ON now.vehicle_type = earlier.vehicle_type
        AND now.manufacturer = earlier.manufacturer AND now.period - 1 = earlier.period
"""

MARKET_GROWTH_BY_TYPE = f"""
    WITH {COUNT_GROWTH_CTES},
    markets AS (
        SELECT vehicle_type, month_start, sum(registrations)::BIGINT AS registrations,
            count(*) AS series_count, {mean("yoy_growth_pct")} AS series_yoy_mean
        FROM monthly GROUP BY ALL
    )
    SELECT now.* EXCLUDE (series_yoy_mean), earlier.registrations AS registrations_last_year,
        abs({pct_change_sql("now.registrations", "earlier.registrations")}) AS market_yoy_pct,
        now.series_yoy_mean
    FROM markets now LEFT JOIN markets earlier ON now.vehicle_type = earlier.vehicle_type
        AND now.month_start - INTERVAL 1 YEAR = earlier.month_start
"""

OFFICE_GROWTH_AGAINST_MARKET = f"""
    WITH offices AS (
        WITH {build_growth_ctes("monthly_counts", f"office_id, {SERIES_KEY_SQL}")} SELECT * FROM monthly
    ),
    market AS ({YOY_GROWTH})
    SELECT office_id, {SERIES_KEY_SQL}, month_start, offices.registrations, offices.yoy_growth_pct,
        market.registrations AS market_registrations, market.yoy_growth_pct AS market_yoy_pct
    FROM offices JOIN market USING ({SERIES_KEY_SQL}, month_start)
"""

LIKE_FOR_LIKE_GROWTH = f"""
    WITH complete AS (SELECT * FROM monthly_counts WHERE {REQUIRED_FIELDS_NOT_NULL}),
    {build_growth_ctes("complete", "vehicle_type, office_id")},
    compared AS (
        SELECT vehicle_type, month_start, count(*) AS offices_compared,
            sum(registrations)::BIGINT AS registrations,
            sum(registrations_last_year)::BIGINT AS registrations_last_year
        FROM monthly WHERE monthly.registrations_last_year IS NOT NULL GROUP BY ALL
    )
    SELECT *, {pct_change_sql("registrations", "registrations_last_year")} AS change_pct FROM compared
"""

GROWTH_CONTRIBUTIONS = f"""
    WITH {COUNT_GROWTH_CTES},
    makers AS (
        SELECT vehicle_type, manufacturer, year, quarter, sum(registrations)::BIGINT AS total
        FROM quarters GROUP BY ALL
    ),
    bases AS (SELECT * REPLACE (year + 1 AS year) FROM makers),
    paired AS (
        SELECT vehicle_type, manufacturer, year || '-Q' || quarter AS year_quarter,
            coalesce(makers.total, 0) AS registrations,
            coalesce(bases.total, 0) AS registrations_last_year,
            sum(makers.total) OVER market AS market_now, sum(bases.total) OVER market AS market_base
        FROM makers FULL JOIN bases USING (vehicle_type, manufacturer, year, quarter)
        WINDOW market AS (PARTITION BY vehicle_type, year, quarter)
    )
    SELECT * EXCLUDE (market_now, market_base),
        100 * (registrations - registrations_last_year) / market_base AS contribution_points,
        {pct_change_sql("market_now", "market_base")} AS market_change_pct
    FROM paired WHERE market_now IS NOT NULL AND market_base > 0
"""

MARKET_CONCENTRATION = f"""
    WITH {COUNT_GROWTH_CTES},
    makers AS (
        SELECT vehicle_type, year_quarter, manufacturer, sum(registrations) AS total
        FROM quarters GROUP BY ALL HAVING total > 0
    ),
    shares AS (
        SELECT *, 100 * total / sum(total) OVER (PARTITION BY vehicle_type, year_quarter) AS pct
        FROM makers
    )
    SELECT vehicle_type, year_quarter, sum(total)::BIGINT AS registrations, count(*) AS maker_count,
        max(pct) AS leader_share_pct, sum(pct * pct) AS hhi, 10000 / hhi AS effective_makers
    FROM shares GROUP BY vehicle_type, year_quarter
"""

ARRIVAL_COMPLETENESS = f"""
    WITH delays AS (
        SELECT vehicle_type, date_diff('month', month_start, received_at)::INT AS months_after,
            sum(registrations)::BIGINT AS total
        FROM monthly_counts WHERE {REQUIRED_FIELDS_NOT_NULL} AND registrations > 0 GROUP BY ALL
    )
    SELECT vehicle_type, now.months_after, now.total AS registrations,
        100 * sum(other.total) FILTER (other.months_after <= now.months_after) / sum(other.total)
            AS arrived_pct
    FROM delays now JOIN delays other USING (vehicle_type) GROUP BY ALL
"""
