"""Test that the resent-files stream's initial load buffers no rows and supports lookups by file ID."""

import re
from unittest import mock

import pytest

from motortally.sinks.revised import UpsertTable
from motortally.sinks.table import Table
from motortally.sources.inputs import read_input, stream_input
from motortally.streaming import resends
from motortally.streaming.resends import live_quarterly_table, start_resent_files_stream
from tests.compare import (
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    get_shuffle_stats,
)
from tests.odd_tables import (
    make_count_row,
    day,
    make_timestamp,
    write_rows,
    write_tables,
)


def run_stream(spark, tmp_path, output, initial_rows, resent_rows=()):
    """Load ``initial_rows``, then stream ``resent_rows`` if there are any."""
    counts_df = read_input(
        spark,
        write_tables(tmp_path, {"monthly_counts": initial_rows}),
        "monthly_counts",
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    if resent_rows:
        write_rows(landing_dir / "0.parquet", "resent_counts", resent_rows)
    stream_df = stream_input(spark, str(landing_dir), "resent_counts")
    start_resent_files_stream(counts_df, stream_df, output).awaitTermination()


def test_initial_load_skips_bucket_sort_and_supports_pruning_by_file_id(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("motortally.sinks.clustered.ROW_GROUP_BYTES", 16 << 10)
    unsorted_rows = [
        make_count_row(day(2020, 1), n, "A", n * 7919 % 10_000) for n in range(20_000)
    ]
    with mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        run_stream(spark, tmp_path, output, unsorted_rows)
    table, written_df = replace_spy.call_args.args
    assert (
        "Sort [bucket" not in get_physical_plan(written_df, "simple")
        and not table.partition_by
    )
    single_file_df = table.read().where("file_id = 5000")
    assert collect_sorted_rows(single_file_df, "registrations") == [(5000,), (15_000,)]
    assert (
        count_scanned_rows(single_file_df.select("registrations"))
        < len(unsorted_rows) / 10
    )


@pytest.mark.parametrize(
    "limit", [0, resends.MAX_UNSHUFFLED_BUCKETS], ids=["bucketed", "flat"]
)
def test_both_layouts_retract_edge_case_rows(
    spark, tmp_path, output, monkeypatch, limit
):
    monkeypatch.setattr(resends, "MAX_UNSHUFFLED_BUCKETS", limit)
    initial_rows = [
        make_count_row(day(2020, 1), 99, "A", 1, make_timestamp(2020)),
        *[make_count_row(day(2020, 1), 5, "A", 1, make_timestamp(2021))] * 2,
        make_count_row(day(2020, 4), 7, "A", 2, make_timestamp(2021)),
        make_count_row(day(2020, 4), 7, "GONE", 3, make_timestamp(2021)),
        make_count_row(day(2020, 4), None, "", 4, make_timestamp(2021)),
        make_count_row(None, 7, "A", 4, make_timestamp(2021)),
    ]
    resent_rows = [
        make_count_row(day(2020, 4), 15, "A", 2, make_timestamp(2021)),
        make_count_row(day(2020, 4), 7, None, 3, make_timestamp(2022)),
        make_count_row(day(2020, 4), 7, "STALE", 4, make_timestamp(2020)),
    ]
    run_stream(spark, tmp_path, output, initial_rows, resent_rows)
    columns = "manufacturer", "year_quarter", "registrations", "qoq_growth_pct"
    assert collect_sorted_rows(
        live_quarterly_table(spark, output).read(), *columns
    ) == [
        ("", "2020-Q2", 0, None),
        ("A", "2020-Q1", 10, None),
        ("A", "2020-Q2", 15, 50.0),
    ]


def test_initial_load_shuffles_yearly_rows_and_scales_partition_count(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("motortally.session.ROWS_PER_TASK", 12)
    num_makers = spark.sparkContext.defaultParallelism + 3
    initial_rows = [
        make_count_row(day(2020, n), n, f"M{m}")
        for m in range(num_makers)
        for n in range(1, 13)
    ]
    with mock.patch.object(UpsertTable, "revise", autospec=True) as revise_mock:
        run_stream(spark, tmp_path, output, initial_rows)
    _, initial_df = revise_mock.call_args.args
    partition_counts = re.findall(
        r"manufacturer#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(initial_df, "simple"),
    )
    assert partition_counts == [str(num_makers)]
    assert [count for _, count in get_shuffle_stats(initial_df)] == [
        num_makers,
        num_makers,
    ]


@pytest.mark.parametrize(
    "limit", [0, resends.MAX_UNSHUFFLED_BUCKETS], ids=["bucketed", "flat"]
)
@pytest.mark.parametrize("size", [0, 2, None], ids=["empty", "null keys", "odd"])
def test_initial_load_omits_quarters_without_source_rows(
    spark, tmp_path, output, monkeypatch, limit, size
):
    monkeypatch.setattr(resends, "MAX_UNSHUFFLED_BUCKETS", limit)
    initial_rows = [
        make_count_row(None, 1, "A"),
        make_count_row(day(2020, 1), 1, None),
        *[make_count_row(day(2019, 12), 4, "A")] * 2,
        make_count_row(day(2020, 3), 12, "A"),
        make_count_row(day(2020, 7), 5, "A"),
        make_count_row(day(2020, 10), None, "A"),
    ]
    run_stream(spark, tmp_path, output, initial_rows[:size])
    columns = "year_quarter", "registrations", "source_rows", "qoq_growth_pct"
    expected = [
        ("2019-Q4", 8, 2, None),
        ("2020-Q1", 12, 1, 50.0),
        ("2020-Q3", 5, 1, None),
        ("2020-Q4", 0, 1, 100.0),
    ]
    stored_df = live_quarterly_table(spark, output).read()
    assert collect_sorted_rows(stored_df, *columns) == (
        expected if size is None else []
    )
