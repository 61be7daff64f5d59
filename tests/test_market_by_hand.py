"""Test market and office metrics against hand-computed results on small inputs."""

from motortally.operators import market, offices
from motortally.operators.growth import compute_ytd_growth
from motortally.operators.rollups import build_year_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import make_count_row, day, make_df, make_timestamp


def counts(spark, *rows):
    return make_df(spark, "monthly_counts", list(rows))


def test_ytd_growth_compares_same_months_of_prior_year(spark):
    monthly_totals = {
        (2022, 2): 40,
        (2022, 3): 10,
        (2023, 1): 5,
        (2023, 2): 25,
        (2023, 4): 45,
    }
    counts_df = counts(
        spark,
        *(
            make_count_row(day(*month), total)
            for month, total in monthly_totals.items()
        ),
    )
    actual = collect_sorted_rows(
        compute_ytd_growth(build_year_rows(counts_df)).where("year(month_start) = 2023")
    )
    assert [row[4:] for row in actual] == [
        (5, None, None),
        (30, 40, -25.0),
        (75, 50, 50.0),
    ]


def test_growth_contributions_sum_to_market_change(spark):
    sales = [
        (2022, "STAYS", 150),
        (2022, "LEAVES", 50),
        (2023, "STAYS", 180),
        (2023, "NEW", 70),
    ]
    counts_df = counts(
        spark, *(make_count_row(day(year, 2), n, maker) for year, maker, n in sales)
    )
    columns = ("manufacturer", "contribution_points", "market_change_pct")
    actual = collect_sorted_rows(
        market.compute_growth_contributions(counts_df), *columns
    )
    assert_same_rows(
        actual, [("LEAVES", -25.0, 25.0), ("NEW", 35.0, 25.0), ("STAYS", 15.0, 25.0)]
    )
    assert round(sum(points for _, points, _ in actual), 9) == 25


def test_market_concentration_with_three_makers(spark):
    sales = {"A": 50, "B": 30, "C": 20, "REFUNDS": -5}
    counts_df = counts(
        spark, *(make_count_row(day(2023, 1), n, maker) for maker, n in sales.items())
    )
    (actual,) = collect_sorted_rows(market.compute_market_concentration(counts_df))
    assert_same_rows([actual[2:]], [(100, 3, 50.0, 2500.0 + 900 + 400, 10_000 / 3800)])


def test_like_for_like_growth_excludes_offices_reporting_only_one_year(spark):
    returns = [(1, 2022, 100), (1, 2023, 90), (2, 2022, 500), (3, 2023, 7)]
    counts_df = counts(
        spark,
        *(make_count_row(day(y, 5), n, office_id=office) for office, y, n in returns),
    )
    (actual,) = collect_sorted_rows(offices.compute_like_for_like_growth(counts_df))
    assert actual[1:] == (day(2023, 5), 1, 90, 100, -10.0)


def test_missing_returns_include_open_gaps_and_flag_unknown_type_returns(spark):
    returns = [
        (1, "2W", 1),
        (1, "2W", 4),
        (1, "Unknown", 2),
        (2, "2W", 6),
        (2, "Unknown", 3),
    ]
    rows = [
        make_count_row(day(2023, m), None, None, office_id=o, vehicle_type=t)
        for o, t, m in returns
    ]
    actual = collect_sorted_rows(offices.find_missing_returns(counts(spark, *rows)))
    assert [
        (*row[:2], *(date.month for date in row[2:5]), *row[5:]) for row in actual
    ] == [
        ("2W", 1, 2, 2, 3, False, True),
        ("2W", 1, 3, 2, 3, False, False),
        ("2W", 1, 5, 5, 6, True, False),
        ("2W", 1, 6, 5, 6, True, False),
    ]


def test_arrival_completeness_accumulates_by_months_of_delay(spark):
    arrivals = [(1, 2, 50), (2, 3, 30), (1, 5, 20), (1, 9, -4)]
    rows = [
        make_count_row(day(2023, m), n, "A", 1, make_timestamp(2023, received))
        for m, received, n in arrivals
    ]
    actual = collect_sorted_rows(
        offices.compute_arrival_completeness(counts(spark, *rows))
    )
    assert [row[1:] for row in actual] == [(1, 80, 80.0), (4, 20, 100.0)]
