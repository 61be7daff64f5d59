from unittest import mock

import pytest

from motortally.operators import summaries
from motortally.operators.growth import monthly_growth
from motortally.operators.reshape import find_month_columns, unpivot_months
from motortally.operators.rollups import build_year_rows, build_year_rows_from_wide
from motortally.operators.selections import MONTHLY, QUARTERLY
from motortally.plans.growth import report_growth_summaries, growth_table, run_growth
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_count_row, day, make_df
from tests.worked_example import build_worked_example_df


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return run_growth(
        build_worked_example_df(spark), str(tmp_path_factory.mktemp("growth"))
    )


def test_yoy_compares_with_same_month_of_previous_year(run):
    yoy_df = run.tables[MONTHLY].where("registrations_last_year IS NOT NULL")
    columns = [
        "month_start",
        "registrations",
        "registrations_last_year",
        "yoy_growth_pct",
    ]
    assert collect_sorted_rows(yoy_df, *columns) == [
        (day(2023, 1), 150, 100, 50.0),
        (day(2023, 2), 10, 0, None),
        (day(2023, 4), 3, 32, 90.62),
        (day(2023, 12), 0, 50, 100.0),
    ]


def test_qoq_compares_only_consecutive_quarters(run):
    qoq_df = run.tables[QUARTERLY].where("registrations_last_quarter IS NOT NULL")
    assert collect_sorted_rows(
        qoq_df, "manufacturer", "year_quarter", "registrations", "qoq_growth_pct"
    ) == [
        ("ALPHA", "2022-Q2", 32, 68.0),
        ("ALPHA", "2023-Q1", 160, 220.0),
        ("ALPHA", "2023-Q2", 3, 98.12),
        ("BETA", "2021-Q2", 20, 75.0),
        ("BETA", "2023-Q2", -5, 106.25),
    ]


def test_job_reports_row_counts_per_stage(run):
    assert run.counts == {
        "wide_rows": 6,
        "long_rows": 20,
        "monthly_rows": 16,
        "quarterly_rows": 12,
    }


def test_summary_reports(spark, run):
    reports = report_growth_summaries(
        build_worked_example_df(spark), run.tables[MONTHLY]
    )
    report_rows = {
        title: [tuple(row.values()) for row in rows] for title, rows in reports.items()
    }
    assert report_rows["profile"] == [
        (6, 20, 16, 12, day(2021, 1), day(2023, 12), 2, 2)
    ]
    assert report_rows["type_summary"] == [
        ("2W", 345, 43.12, 80.21, 151.53),
        ("4W", 195, 24.38, None, 90.62),
    ]
    assert report_rows["top_makers"] == [("ALPHA", 1, 80.21, 153)]
    assert report_rows["yoy_sample"][0] == (
        1,
        "2W",
        "ALPHA",
        day(2023, 1),
        150,
        100,
        50.0,
    )
    assert report_rows["qoq_sample"][0] == (1, "4W", "BETA", "2021-Q2", 20, 80, 75.0)


@pytest.mark.parametrize(
    ("view", "order"),
    [
        (MONTHLY, ["month_start", "vehicle_type", "vehicle_category", "manufacturer"]),
        (
            QUARTERLY,
            ["vehicle_type", "vehicle_category", "manufacturer", "year", "quarter"],
        ),
    ],
)
@pytest.mark.parametrize("writers", ["0", "16"])
def test_output_files_are_sorted(
    spark, odd_dir, output, configure, view, order, writers
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.maxConcurrentOutputFileWriters": writers})
    run_growth(spark.read.parquet(f"{odd_dir}/maker_years.parquet"), output, [view])
    stored_df = growth_table(spark, output, view).read()
    rows_in_file_order = collect_sorted_rows(
        stored_df, "_metadata.file_path", "_metadata.row_index", *order
    )
    assert len({row[0] for row in rows_in_file_order}) > 1
    assert [row[2:] for row in rows_in_file_order] == sorted(
        row[2:] for row in rows_in_file_order
    )


def test_numbered_month_columns_preserve_integer_type(spark, output):
    schema = "manufacturer STRING, vehicle_type STRING, year STRING, month_3 INT, MONTH_4 BIGINT"
    wide_df = make_df(
        spark, schema, [("A", "2W", "2023.0", 8, 2), ("A", "2W", "soon", 1, 1)]
    )
    quarterly_df = run_growth(wide_df, output, [QUARTERLY], signed=True).tables[
        QUARTERLY
    ]
    assert dict(quarterly_df.dtypes)["registrations"] == "bigint"
    assert collect_sorted_rows(quarterly_df, "year_quarter", "qoq_growth_pct") == [
        ("2023-Q1", None),
        ("2023-Q2", -75.0),
    ]


@pytest.mark.parametrize("schema", ["Sept INT, June INT", "JAN INT, month_1 INT"])
def test_missing_or_ambiguous_month_columns_are_rejected(spark, schema):
    with pytest.raises(ValueError, match="month"):
        find_month_columns(make_df(spark, schema, []))


def test_unpivot_accepts_month_columns_of_mixed_types(spark):
    wide_df = make_df(
        spark, "year INT, month INT, FEB BIGINT, Nov STRING", [(2023, 7, 4, "x")]
    )
    long_rows = collect_sorted_rows(
        unpivot_months(wide_df), "month_start", "year_quarter", "registrations"
    )
    assert long_rows == [
        (day(2023, 2), "2023-Q1", 4.0),
        (day(2023, 11), "2023-Q4", 0.0),
    ]


def test_growth_supports_custom_key_and_measure_columns(spark):
    rows = [("a", day(2022, 5, 9), 2.0), ("a", day(2023, 5, 30), 2.5)]
    sales_df = make_df(spark, "shop STRING, month_start DATE, sold DOUBLE", rows)
    growth_df = monthly_growth(build_year_rows(sales_df, ["shop"], "sold"), ["shop"])
    assert collect_sorted_rows(growth_df, "year", "yoy_growth_pct") == [
        (2022, None),
        (2023, 25.0),
    ]


def test_top_makers_breaks_ties_by_name(spark):
    # Summed as doubles, 0.1 + 0.2 would exceed 0.15 + 0.15.
    rows = [
        make_count_row(day(year, month), total, maker)
        for maker, totals in {"B": (2002, 2004), "A": (2003, 2003)}.items()
        for month, current_total in enumerate(totals, 1)
        for year, total in ((2022, 2000), (2023, current_total))
    ]
    top_makers_df = summaries.top_makers(
        monthly_growth(build_year_rows(make_df(spark, "monthly_counts", rows)))
    )
    assert collect_sorted_rows(top_makers_df, "place", "manufacturer", "yoy_mean") == [
        (1, "A", 0.15),
        (2, "B", 0.15),
    ]


def test_near_zero_base_does_not_overflow(spark):
    rows = [("A", "2W", 2022, "1e-30", "1e-310"), ("A", "2W", 2023, "5", "5")]
    schema = (
        "manufacturer STRING, vehicle_type STRING, year INT, jan STRING, feb STRING"
    )
    monthly_df = monthly_growth(build_year_rows_from_wide(make_df(spark, schema, rows)))
    assert summaries.top_makers(monthly_df).first().yoy_mean == pytest.approx(5e32)


def test_row_counts_come_from_writes_without_extra_actions(spark, output):
    wide_df = build_worked_example_df(spark)
    forbidden_actions = dict.fromkeys(
        ("collect", "count"), mock.Mock(side_effect=AssertionError)
    )
    with mock.patch.multiple(type(wide_df), **forbidden_actions):
        result = run_growth(wide_df, output)
    assert result.counts == {
        "wide_rows": wide_df.count(),
        "long_rows": unpivot_months(wide_df).count(),
        **{f"{view.lower()}_rows": df.count() for view, df in result.tables.items()},
    }
