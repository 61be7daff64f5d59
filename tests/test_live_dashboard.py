from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from motortally.operators.panels import RANKING_SIZE
from motortally.operators.selections import (
    MONTHLY,
    QUARTERLY,
    VIEWS,
    Selection,
    apply_selection,
)
from motortally.plans.dashboard import query_selection, write_views, compute_view_growth
from motortally.plans.growth import run_growth
from motortally.plans.live_dashboard import LiveDashboard
from motortally.queries.dashboard import dashboard_session
from motortally.queries.dashboard_sql import SESSION_ANSWERS
from motortally.sources.inputs import read_input
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.odd_tables import (
    make_count_row,
    day,
    make_df,
    generate_edge_case_tables,
    write_tables,
)
from tests.worked_example import build_worked_example_df
from tests.writes import list_files_recursive


@pytest.mark.parametrize(
    ("counts", "requests"), [(None, 20), (0, 3)], ids=["odd", "empty"]
)
def test_session_log_matches_reference_sql(spark, tmp_path, counts, requests):
    row_limits = {"monthly_counts": counts, "view_selections": requests}
    data_dir = write_tables(
        tmp_path,
        {name: generate_edge_case_tables()[name][:n] for name, n in row_limits.items()},
    )
    log_df = dashboard_session(spark, data_dir)
    assert_matches_sql(log_df.drop("answer_seconds"), data_dir, SESSION_ANSWERS)
    assert min(collect_sorted_rows(log_df, "answer_seconds")) > (0,)


def test_session_reads_each_input_row_once(spark, tmp_path):
    rows = [make_count_row(day(2023, month), month) for month in range(1, 13)]
    data_dir = write_tables(tmp_path, {"monthly_counts": rows})
    counts_df = read_input(spark, data_dir, "monthly_counts")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = counts_df.mapInArrow(count_rows, counts_df.schema)
    with mock.patch(
        "motortally.queries.dashboard._counts", return_value=instrumented_df
    ):
        dashboard_session(spark, data_dir)
    assert rows_read.value == len(rows)


@pytest.mark.parametrize("size", [0, 2, None], ids=["empty", "null keys", "odd"])
def test_written_views_match_individually_computed_views(spark, output, size):
    rows = [
        make_count_row(None, 1),
        make_count_row(day(2023, 1), 1, None),
        make_count_row(day(2023, 1), None, ""),
        *[make_count_row(day(2022, 12), 4)] * 2,
        make_count_row(day(2023, 1), 6),
        make_count_row(day(2023, 12), 10),
    ]
    counts_df = make_df(spark, "monthly_counts", rows[:size])
    tables = write_views(counts_df, output)
    for view in VIEWS:
        stored_df = tables[view].read()
        expected_df = compute_view_growth(counts_df, view)
        assert stored_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            stored_df
        ) == collect_sorted_rows(expected_df)


def test_answers_are_complete_without_reading_or_writing_tables(spark, output):
    tables = run_growth(build_worked_example_df(spark), output).tables
    selection = Selection(MONTHLY, ["2W", "4W"], None, day(2022, 1, 15), day(2023, 12))
    expected_metrics = collect_sorted_rows(query_selection(tables[MONTHLY], selection))
    expected_details = collect_sorted_rows(apply_selection(tables[MONTHLY], selection))
    forbid_writes = mock.patch.object(
        DataFrameWriter, "__init__", side_effect=AssertionError
    )
    with LiveDashboard(tables) as session, forbid_writes:
        for path in list_files_recursive(output, "*.parquet"):
            path.write_bytes(b"deliberately corrupted for the test")
        assert collect_sorted_rows(session.choices("manufacturer")) == [
            ("ALPHA",),
            ("BETA",),
        ]
        assert session.overview()["manufacturer"] == 2
        default_selection = session.default_selection(QUARTERLY)
        assert (default_selection.start_year, default_selection.end_year) == (
            2021,
            2023,
        )
        assert session.answer(default_selection).tiles.total_text == "540"
        answer = session.answer(selection)
        tiles = answer.tiles
        shares = collect_sorted_rows(answer.shares, "manufacturer", "share_pct")
        actual_metrics = [("total", "all", float(tiles.total_registrations))]
        actual_metrics += [
            ("trend", label, float(total)) for label, total in answer.trend.items()
        ]
        actual_metrics += [("share", *share) for share in shares]
        for metric, top_makers in answer.rankings.items():
            actual_metrics.append((f"avg_{metric}", "all", tiles[f"{metric}_mean"]))
            actual_metrics += [(f"top_{metric}", *entry) for entry in top_makers]
        assert_same_rows(actual_metrics, expected_metrics)
        assert collect_sorted_rows(
            answer.details
        ) == expected_details and tiles.detail_rows == len(expected_details)


@pytest.mark.parametrize("view", VIEWS)
def test_answer_aggregates_running_totals_once(spark, view):
    counts_df = make_df(spark, "monthly_counts", [make_count_row(day(2023, 1), 1)])
    df_class = type(counts_df)
    with LiveDashboard({view: compute_view_growth(counts_df, view)}) as session:
        with mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy:
            session.answer(Selection(view))
        plans = [
            get_physical_plan(call.args[0], "simple")
            for call in collect_spy.call_args_list
        ]
    assert len(plans) == 2 and sum("qoq_hundredths" in plan for plan in plans) == 1


def test_rankings_break_ties_by_name_and_skip_makers_with_null_growth(spark):
    tied_makers = [f"M{i:02}" for i in range(2 * RANKING_SIZE)]
    rows = [
        make_count_row(day(2022, 10), 10, name)
        for name in ("Z", "", None, *tied_makers)
    ]
    rows += [
        make_count_row(day(2023, 1), 10, name) for name in ("NEW", None, *tied_makers)
    ]
    rows += [
        *[make_count_row(day(2023, 1), 15, "Z")] * 2,
        make_count_row(day(2023, 1), None, ""),
    ]
    growth_df = compute_view_growth(
        make_df(spark, "monthly_counts", [*rows, make_count_row(None, 1)]), MONTHLY
    )
    with LiveDashboard({MONTHLY: growth_df}) as session:
        full_answer = session.answer(Selection())
        empty_answer = session.answer(Selection(manufacturers=[]))
    zero_growth = [(name, 0.0) for name in tied_makers[: RANKING_SIZE - 2]]
    assert full_answer.rankings == {
        "yoy": [],
        "qoq": [("Z", 200.0), ("", 100.0), *zero_growth],
    }
    assert (full_answer.tiles.leader, empty_answer.tiles.leader) == ("Z", None)
    assert (
        empty_answer.rankings == {"yoy": [], "qoq": []}
        and empty_answer.tiles.total_registrations == 0
    )
