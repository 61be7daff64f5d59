import pytest
from pyspark.sql import functions as F

from motortally.operators import panels
from motortally.operators.running import build_prefix_sums, aggregate_selections
from motortally.operators.selections import (
    MONTHLY,
    QUARTERLY,
    VIEWS,
    Selection,
    apply_selection,
    join_selections,
    filter_by_views,
    selection_to_df,
)
from motortally.operators.tallies import aggregate_growth
from motortally.plans.dashboard import query_selection, store_view
from motortally.plans.growth import run_growth
from motortally.sources.inputs import read_input
from tests.compare import get_physical_plan, collect_sorted_rows, count_scanned_rows
from tests.odd_tables import day, make_df
from tests.worked_example import build_worked_example_df


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return run_growth(
        build_worked_example_df(spark), str(tmp_path_factory.mktemp("views"))
    ).tables


def get_panel_metrics(tables, selection):
    rows = collect_sorted_rows(query_selection(tables[selection.view], selection))
    return {(panel, label): value and round(value, 2) for panel, label, value in rows}


def test_monthly_view_counts_quarter_once_per_month(tables):
    metrics = get_panel_metrics(tables, Selection(MONTHLY))
    assert metrics["total", "all"] == 540
    assert (metrics["avg_yoy", "all"], metrics["avg_qoq", "all"]) == (80.21, 131.23)
    assert (metrics["share", "ALPHA"], metrics["share", "BETA"]) == (63.89, 36.11)
    assert metrics["trend", "2W 2023-01"] == 150
    assert ("top_yoy", "BETA") not in metrics


def test_quarterly_view_has_no_yoy_panels(tables):
    metrics = get_panel_metrics(tables, Selection(QUARTERLY))
    assert (metrics["avg_qoq", "all"], metrics["trend", "2W 2023-Q1"]) == (113.47, 160)
    assert {panel for panel, _ in metrics} == {
        "total",
        "avg_qoq",
        "trend",
        "top_qoq",
        "share",
    }


def test_empty_filter_list_matches_no_rows(tables):
    assert get_panel_metrics(tables, Selection(manufacturers=[])) == {
        ("total", "all"): 0,
        ("avg_yoy", "all"): None,
        ("avg_qoq", "all"): None,
    }


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (day(2023, 1, 15), day(2023, 4), [(day(2023, 2), None), (day(2023, 4), 90.62)]),
        (day(2023, 1), None, [(day(2023, 1), 50.0)]),
        (day(2023, 1, 15), None, []),
        (None, day(2022, 1), [(day(2022, 1), None)]),
    ],
)
def test_date_range_filters_on_month_start_and_preserves_growth(
    tables, start, end, expected
):
    filtered_df = apply_selection(
        tables[MONTHLY], Selection(MONTHLY, ["2W"], None, start, end)
    )
    assert collect_sorted_rows(filtered_df, "month_start", "yoy_growth_pct") == expected


def test_single_selection_prunes_partitions_and_pushes_down_filters(tables):
    selection = Selection(MONTHLY, None, ["ALPHA", "BETA"], day(2023, 1), day(2023, 6))
    plan = get_physical_plan(apply_selection(tables[MONTHLY], selection))
    assert ">= 2023)" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "In(manufacturer, [ALPHA,BETA])" in plan


@pytest.mark.parametrize("view", VIEWS)
def test_apply_selection_matches_join_selections(spark, odd_dir, output, view):
    growth_df = store_view(
        read_input(spark, odd_dir, "monthly_counts"), output, view
    ).read()
    selections_df = filter_by_views(read_input(spark, odd_dir, "view_selections"), view)
    joined_rows = collect_sorted_rows(join_selections(growth_df, selections_df))
    assert joined_rows
    for selection_id, *selection_args in selections_df.collect():
        filtered_rows = collect_sorted_rows(
            apply_selection(growth_df, Selection(*selection_args))
        )
        assert filtered_rows == [
            row[1:] for row in joined_rows if row[0] == selection_id
        ]


def test_non_numeric_growth_values_are_treated_as_null(spark):
    rows = [("A", 1, text) for text in ("10", "N/A", None, "20", "inf")] + [
        ("B", 1, "N/A")
    ]
    input_df = make_df(
        spark, "manufacturer STRING, registrations INT, yoy_growth_pct STRING", rows
    )
    growth_df = input_df.withColumns({"vehicle_type": F.lit("2W"), "year": F.lit(2023)})
    aggregates_df = panels.aggregate_by_maker(
        growth_df, selection_to_df(spark, Selection(QUARTERLY))
    )
    assert collect_sorted_rows(panels.rank_makers(aggregates_df, "yoy")) == [
        (0, "A", 1, 15.0)
    ]


def test_unknown_view_is_rejected():
    with pytest.raises(ValueError, match="view must be"):
        Selection("Weekly")


def test_range_aggregation_uses_one_row_per_maker_and_ignores_out_of_range_values(
    spark,
):
    schema = "manufacturer STRING, month_start DATE, registrations DOUBLE, yoy_growth_pct DOUBLE"
    rows = [
        ("A", day(2015 + n // 5, 1 + n % 5 * 2), float(n), n % 3 or None)
        for n in range(40)
    ]
    rows += [("B", day(2020, 1), 0.1, 1e30), ("B", day(2020, 2), 7.0, 0.01)]
    rows += [("B", day(2020, 3), 1e17, None), ("B", day(2021, 9), -7.0, 0.02)]
    growth_df = make_df(spark, schema, rows)
    growth_df = growth_df.withColumns(
        {"vehicle_type": F.lit("2W"), "year": F.year("month_start")}
    )
    dates = [
        None,
        day(1, 1),
        day(2020, 1, 2),
        day(2020, 2),
        day(2020, 4),
        day(9999, 12, 31),
    ]
    ranges = [
        (MONTHLY, None, None, start, end, None, None)
        for start in dates
        for end in dates
    ]
    years = [None, -(2**31), 2020, 2021, 2**31 - 1]
    ranges += [(QUARTERLY, *[None] * 4, start, end) for start in years for end in years]
    selections_df = make_df(
        spark, "view_selections", [(n, *row) for n, row in enumerate(ranges)]
    )

    prefix_sums_df = build_prefix_sums(growth_df)
    assert collect_sorted_rows(prefix_sums_df.groupBy("manufacturer").count()) == [
        ("A", 1),
        ("B", 3),
    ]
    maker_a_df = aggregate_selections(prefix_sums_df, selections_df).where(
        "manufacturer = 'A'"
    )
    assert set(
        collect_sorted_rows(maker_a_df.groupBy("selection_id").count(), "count")
    ) == {(1,)}
    expected_df = aggregate_growth(
        join_selections(growth_df, selections_df), "selection_id", "manufacturer"
    )
    assert collect_sorted_rows(
        panels.aggregate_by_maker(growth_df, selections_df)
    ) == collect_sorted_rows(expected_df.fillna(0))


def test_single_maker_filter_skips_most_row_groups(
    spark, sample_dir, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    growth_df = store_view(
        read_input(spark, sample_dir, "monthly_counts"), output, MONTHLY
    ).read()
    makers = collect_sorted_rows(growth_df.select("manufacturer").distinct())
    single_maker_df = apply_selection(
        growth_df, Selection(manufacturers=makers[len(makers) // 2])
    )
    assert 0 < count_scanned_rows(single_maker_df) < growth_df.count() / 5
