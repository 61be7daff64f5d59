"""DuckDB SQL equivalents of the queries in ``queries.late_files``."""

from motortally.queries.common_sql import (
    REQUIRED_FIELDS_NOT_NULL,
    COUNT_GROWTH_CTES,
    SERIES_KEY_SQL,
    pct_change_sql,
    build_growth_ctes,
)

UPSERT_RESENT_FILES = """
    SELECT * EXCLUDE (resent)
    FROM (SELECT *, false AS resent FROM monthly_counts UNION ALL SELECT *, true FROM resent_counts)
    QUALIFY rank() OVER (PARTITION BY file_id ORDER BY received_at DESC, resent DESC) = 1
"""

REFRESH_GROWTH_AFTER_LATE_FILES = f"""
    WITH stale AS (WITH {COUNT_GROWTH_CTES} SELECT * FROM monthly),
    fresh AS (WITH {build_growth_ctes(f"({UPSERT_RESENT_FILES})")} SELECT * FROM monthly)
    SELECT {SERIES_KEY_SQL}, month_start,
        CASE WHEN stale.year IS NULL THEN 'added' WHEN fresh.year IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        fresh.registrations, fresh.yoy_growth_pct, fresh.qoq_growth_pct
    FROM stale FULL JOIN fresh USING ({SERIES_KEY_SQL}, month_start)
    WHERE stale.registrations IS DISTINCT FROM fresh.registrations
        OR stale.yoy_growth_pct IS DISTINCT FROM fresh.yoy_growth_pct
        OR stale.qoq_growth_pct IS DISTINCT FROM fresh.qoq_growth_pct
"""

GROWTH_REVISION_HISTORY = f"""
    WITH counted AS (
        SELECT * FROM (
            SELECT *, false AS resent FROM monthly_counts
            UNION ALL SELECT *, true FROM resent_counts)
        QUALIFY rank() OVER (PARTITION BY file_id, received_at ORDER BY resent DESC) = 1
    ),
    versions AS (SELECT DISTINCT file_id, received_at FROM counted),
    lives AS (
        SELECT *, (
            SELECT min(later.received_at) FROM versions later
            WHERE later.file_id = counted.file_id AND later.received_at > counted.received_at
        ) AS replaced_at
        FROM counted WHERE {REQUIRED_FIELDS_NOT_NULL}
    ),
    uses AS (
        SELECT *, true AS own FROM lives
        UNION ALL
        SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start), false FROM lives
    ),
    moments AS (
        SELECT DISTINCT {SERIES_KEY_SQL}, month_start, unnest([received_at, replaced_at]) AS valid_from
        FROM uses
    ),
    states AS (
        SELECT {SERIES_KEY_SQL}, month_start, valid_from,
            (sum(coalesce(registrations, 0)) FILTER (stands AND own))::BIGINT AS total,
            (sum(coalesce(registrations, 0)) FILTER (stands AND NOT own))::BIGINT AS earlier
        FROM (
            SELECT *,
                received_at <= valid_from AND coalesce(replaced_at > valid_from, true) AS stands
            FROM moments JOIN uses USING ({SERIES_KEY_SQL}, month_start) WHERE valid_from IS NOT NULL)
        GROUP BY ALL
    ),
    changes AS (
        SELECT * FROM states
        WINDOW in_time AS (PARTITION BY {SERIES_KEY_SQL}, month_start ORDER BY valid_from)
        QUALIFY total IS DISTINCT FROM lag(total) OVER in_time
            OR earlier IS DISTINCT FROM lag(earlier) OVER in_time
    )
    SELECT {SERIES_KEY_SQL}, month_start, valid_from,
        lead(valid_from) OVER (PARTITION BY {SERIES_KEY_SQL}, month_start ORDER BY valid_from) AS valid_to,
        total AS registrations, earlier AS registrations_last_year,
        abs({pct_change_sql("total", "earlier")}) AS yoy_growth_pct
    FROM changes QUALIFY total IS NOT NULL
"""
