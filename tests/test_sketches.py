"""Test that approximate aggregates match the exact results within their stated error bounds."""

import math

from motortally.queries import series
from motortally.queries.common_sql import REQUIRED_FIELDS_NOT_NULL, COUNT_GROWTH_CTES
from tests.compare import sort_rows, collect_sorted_rows, run_duckdb_query

ACTIVE_ROWS_SQL = f"(SELECT * FROM monthly_counts WHERE {REQUIRED_FIELDS_NOT_NULL} AND registrations > 0)"


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    exact_sql = f"""
        SELECT vehicle_type, coalesce(period, 'all'), count(*), count(DISTINCT manufacturer),
            count(DISTINCT (office_id, manufacturer))
        FROM (SELECT *, year(month_start) || '-Q' || quarter(month_start) AS period FROM {ACTIVE_ROWS_SQL})
        GROUP BY vehicle_type, ROLLUP (period)
    """
    estimates = collect_sorted_rows(series.approx_distinct_makers(spark, any_dir))
    for actual, expected in zip(
        estimates, sort_rows(run_duckdb_query(any_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(actual[3:], expected[3:])
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    exact_sql = f"""
        WITH {COUNT_GROWTH_CTES}
        SELECT vehicle_type, year, list(yoy_growth_pct ORDER BY yoy_growth_pct)
        FROM monthly WHERE yoy_growth_pct IS NOT NULL GROUP BY ALL
    """
    estimates = collect_sorted_rows(series.approx_growth_quantiles(spark, any_dir))
    for actual, (*key, values) in zip(
        estimates, sort_rows(run_duckdb_query(any_dir, exact_sql)), strict=True
    ):
        size = len(values)
        assert actual[:3] == (*key, size)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:]):
            tolerance = 0.005 * size + 1
            min_rank = math.ceil(quantile * size - tolerance)
            max_rank = math.floor(quantile * size + tolerance)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_leading_makers_have_at_least_one_percent_share(spark, any_dir):
    exact_sql = f"""
        SELECT vehicle_type, manufacturer, sum(registrations) AS total,
            sum(sum(registrations)) OVER (PARTITION BY vehicle_type) AS whole
        FROM {ACTIVE_ROWS_SQL} GROUP BY vehicle_type, manufacturer QUALIFY 100 * total >= whole
    """
    actual = collect_sorted_rows(series.approx_leading_makers(spark, any_dir))
    assert actual == sort_rows(run_duckdb_query(any_dir, exact_sql))
