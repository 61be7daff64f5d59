"""DuckDB SQL equivalents of the queries in ``queries.cleaning``."""

from motortally.queries.common_sql import (
    SERIES_KEY_SQL,
    count,
    build_growth_ctes,
    number,
    trim_sql,
)

_VALIDATED_CTE = f"""
    judged AS (
        SELECT *, {trim_sql("maker_name")} AS manufacturer, {count("total_reg")} AS registrations,
            year IS NOT NULL AND month IS NOT NULL AND vehicle_category IS NOT NULL AS has_keys,
            CASE WHEN {number("s_no")} IS NULL THEN 1
                WHEN coalesce({trim_sql("maker_name")}, '') = '' THEN 2
                WHEN {number("total_reg")} IS NULL THEN 3
                WHEN {count("total_reg")} <= 0 THEN 4
                WHEN NOT has_keys THEN 5 ELSE 6 END AS stopped_at
        FROM combined_rows
    )"""

_MONTH_SUMS = ", ".join(
    f"coalesce(sum(registrations) FILTER (month = {month}), 0)::BIGINT AS month_{month}"
    for month in range(1, 13)
)

CLEAN_REGISTRATIONS = f"""
    WITH {_VALIDATED_CTE}
    SELECT manufacturer, year, vehicle_type, vehicle_category, {_MONTH_SUMS},
        row_number() OVER (ORDER BY manufacturer, year, vehicle_type, vehicle_category) AS s_no
    FROM judged WHERE stopped_at = 6
    GROUP BY manufacturer, year, vehicle_type, vehicle_category
"""

PIVOT_WITHOUT_CATEGORY = f"""
    WITH {_VALIDATED_CTE}
    SELECT manufacturer, year, vehicle_type, {_MONTH_SUMS},
        row_number() OVER (ORDER BY manufacturer, year, vehicle_type) AS s_no
    FROM judged WHERE stopped_at >= 5 AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY manufacturer, year, vehicle_type
"""

CLEAN_ROWS_WITHOUT_PIVOT = f"""
    WITH {_VALIDATED_CTE}
    SELECT file_id, row_no, manufacturer, region_name, vehicle_category, registrations, remarks,
        vehicle_type, year
    FROM judged WHERE stopped_at >= 5
"""

MERGE_DUPLICATE_ROWS = f"""
    WITH {_VALIDATED_CTE}
    SELECT {SERIES_KEY_SQL}, year, month, sum(registrations)::BIGINT AS registrations,
        count(*) AS source_rows, count(DISTINCT file_id) AS source_files
    FROM judged WHERE stopped_at = 6 GROUP BY ALL
"""

QUARANTINE_REJECTED_ROWS = f"""
    WITH {_VALIDATED_CTE}
    SELECT file_id, row_no,
        ['bad_serial', 'blank_maker', 'bad_count', 'not_positive', 'null_key'][stopped_at]
            AS reason,
        s_no, maker_name, total_reg
    FROM judged WHERE stopped_at < 6
"""

CLEANING_STAGE_COUNTS = f"""
    WITH {_VALIDATED_CTE}
    SELECT count(DISTINCT file_id) AS file_count, count(*) AS loaded_rows,
        count(*) FILTER (stopped_at > 1) AS after_serial,
        count(*) FILTER (stopped_at > 2) AS after_maker,
        count(*) FILTER (stopped_at > 4) AS after_count,
        count(*) FILTER (stopped_at > 5) AS after_keys,
        count(DISTINCT ({SERIES_KEY_SQL}, year, month)) FILTER (stopped_at = 6) AS merged_rows,
        count(DISTINCT ({SERIES_KEY_SQL}, year)) FILTER (stopped_at = 6) AS pivoted_rows
    FROM judged
"""

THOUSANDS_SEPARATOR_LOSS = f"""
    WITH {_VALIDATED_CTE},
    counted AS (
        SELECT manufacturer, year, greatest(registrations, 0) AS as_typed,
            greatest({count("replace(total_reg, ',', '')")}, 0) AS ungrouped
        FROM judged WHERE stopped_at > 2 AND has_keys
    )
    SELECT manufacturer, year, count(*) FILTER (as_typed <> ungrouped) AS affected_rows,
        sum(as_typed)::BIGINT AS strict_total, sum(ungrouped)::BIGINT AS lenient_total
    FROM counted GROUP BY ALL HAVING affected_rows > 0
"""

RESUME_STOPPED_RUN = f"""
    WITH {_VALIDATED_CTE},
    zero_filled AS (
        SELECT {SERIES_KEY_SQL}, make_date(year, slot, 1) AS month_start,
            CASE WHEN slot = month THEN registrations ELSE 0 END AS registrations
        FROM (SELECT *, unnest(range(1, 13)) AS slot FROM judged WHERE stopped_at = 6)
    ),
    {build_growth_ctes("zero_filled")}
    SELECT {SERIES_KEY_SQL}, month_start, registrations, yoy_growth_pct, qoq_growth_pct FROM monthly
"""

RECONCILE_SHEET_TOTALS = f"""
    WITH lines AS (
        SELECT file_id, row_no,
            CASE WHEN {number("s_no")} IS NULL AND list_has_any(
                    [lower({trim_sql("s_no")}), lower({trim_sql("maker_name")})],
                    ['total', 'grand total', 'all'])
                THEN trunc({number("replace(total_reg, ',', '')")})::BIGINT END AS stated,
            CASE WHEN {number("s_no")} IS NOT NULL AND {trim_sql("maker_name")} != ''
                AND {count("total_reg")} > 0 THEN {count("total_reg")} END AS kept
        FROM combined_rows
    )
    SELECT file_id, last(stated ORDER BY row_no) FILTER (stated IS NOT NULL) AS stated_total,
        coalesce(sum(kept), 0)::BIGINT AS kept_total, count(kept) AS kept_rows,
        count(*) - count(kept) - count(stated) AS dropped_rows,
        kept_total - stated_total AS difference
    FROM lines GROUP BY file_id HAVING count(stated) > 0
"""
