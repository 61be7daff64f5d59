"""Test that each stream matches its batch job over three edge-case input files, with mid-batch failures."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from motortally.operators.cleaning import clean_and_pivot
from motortally.operators.columns import infer_column_roles
from motortally.operators.market import with_share
from motortally.operators.rollups import filter_complete_facts
from motortally.operators.selections import MONTHLY, QUARTERLY
from motortally.operators.versions import resolve_versions
from motortally.plans.dashboard import compute_view_growth
from motortally.sinks.table import Table
from motortally.sources.inputs import read_input, stream_input
from motortally.streaming import resends
from motortally.streaming.cleaning import live_cleaned_table, start_cleaning
from motortally.streaming.growth import live_growth_table, start_monthly_growth
from motortally.streaming.resends import live_quarterly_table, start_resent_files_stream
from motortally.streaming.shares import live_share_table, start_market_share
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import (
    make_count_row,
    day,
    make_df,
    make_timestamp,
    generate_edge_case_tables,
    write_rows,
)
from tests.stops import stop_after_commit, stop_before_commit
from tests.writes import rows_written


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def check_stream(spark, landing, output):
    def assert_stream_matches_batch(input_name, start_query, table, batch_job):
        rows = generate_edge_case_tables()[input_name]
        stream_df = stream_input(spark, str(landing), input_name)
        table_name = table.path.rpartition("/")[2]
        for file_index, inject_failure in enumerate(
            [None, stop_before_commit, stop_after_commit]
        ):
            write_rows(
                landing / f"{file_index}.parquet", input_name, rows[file_index::3]
            )
            if inject_failure:
                with inject_failure(table_name), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    start_query(stream_df, output).awaitTermination()
            start_query(stream_df, output).awaitTermination()
            expected_df = batch_job(spark.read.parquet(str(landing)))
            assert_same_rows(
                collect_sorted_rows(table.read(), *expected_df.columns),
                collect_sorted_rows(expected_df),
            )

    return assert_stream_matches_batch


def test_cleaning_stream_matches_batch(spark, output, check_stream):
    def batch_job(df):
        return clean_and_pivot(df, infer_column_roles(df))

    check_stream(
        "combined_rows", start_cleaning, live_cleaned_table(spark, output), batch_job
    )


def test_monthly_growth_stream_matches_batch(spark, output, check_stream):
    table = live_growth_table(spark, output)
    check_stream(
        "monthly_counts",
        start_monthly_growth,
        table,
        lambda df: compute_view_growth(df, MONTHLY),
    )


def test_market_share_stream_matches_batch(spark, output, check_stream):
    def batch_job(df):
        facts_df = filter_complete_facts(df).withColumn("year", F.year("month_start"))
        maker_totals_df = facts_df.groupBy("vehicle_type", "year", "manufacturer").agg(
            F.zeroifnull(F.sum("registrations")).alias("registrations"),
            F.max("received_at").alias("last_received_at"),
        )
        return with_share(maker_totals_df, ["vehicle_type", "year"])

    check_stream(
        "monthly_counts", start_market_share, live_share_table(spark, output), batch_job
    )


def test_resent_files_stream_matches_batch(
    spark, odd_dir, output, check_stream, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loaded_df = read_input(spark, odd_dir, "monthly_counts")
    check_stream(
        "resent_counts",
        lambda resent_df, output_dir: start_resent_files_stream(
            loaded_df, resent_df, output_dir
        ),
        live_quarterly_table(spark, output),
        lambda resent_df: compute_view_growth(
            resolve_versions(loaded_df, resent_df).merged, QUARTERLY
        ),
    )


def build_five_year_returns(num_makers):
    """Build five years of monthly count rows, with one row per maker and month."""
    months = [day(year, month) for year in range(2019, 2024) for month in range(1, 13)]
    return [
        make_count_row(month, 10 + (file_id + maker_id) % 7, f"M{maker_id}", file_id)
        for file_id, month in enumerate(months)
        for maker_id in range(num_makers)
    ]


def test_late_data_writes_only_affected_growth_rows(spark, landing, output):
    stream_df = stream_input(spark, str(landing), "monthly_counts")
    table = live_growth_table(spark, output)
    write_rows(landing / "0.parquet", "monthly_counts", build_five_year_returns(300))
    start_monthly_growth(stream_df, output).awaitTermination()
    late_rows = [
        make_count_row(day(2020, 6), 10, f"M{maker_id}")
        for maker_id in range(0, 300, 10)
    ]
    write_rows(landing / "1.parquet", "monthly_counts", late_rows)
    with rows_written(output) as count_written, mock.patch.object(
        Table, "read"
    ) as mock_read:
        start_monthly_growth(stream_df, output).awaitTermination()
    assert (count_written(), mock_read.call_count) == (30 * 9, 0)
    expected_df = compute_view_growth(spark.read.parquet(str(landing)), MONTHLY)
    assert (
        collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)
        and expected_df.count() == 18_000
    )


def test_late_data_rewrites_shares_only_for_affected_market(spark, landing, output):
    def with_vehicle_type(vehicle_type, rows):
        return [(*row[:2], vehicle_type, *row[3:]) for row in rows]

    stream_df = stream_input(spark, str(landing), "monthly_counts")
    vehicle_types = "2W 3W 4W Unknown".split()
    initial_rows = [
        row
        for vtype in vehicle_types
        for row in with_vehicle_type(vtype, build_five_year_returns(20))
    ]
    write_rows(landing / "0.parquet", "monthly_counts", initial_rows)
    start_market_share(stream_df, output).awaitTermination()
    before = set(collect_sorted_rows(live_share_table(spark, output).read()))
    late_rows = with_vehicle_type("3W", [make_count_row(day(2020, 6), 10, "M3")])
    write_rows(landing / "1.parquet", "monthly_counts", late_rows)
    with rows_written(output) as count_written:
        start_market_share(stream_df, output).awaitTermination()
    after = set(collect_sorted_rows(live_share_table(spark, output).read()))
    assert (count_written(), len(after - before), len(after)) == (20, 20, 400)


def test_resent_file_writes_only_its_rows_and_changed_quarters(spark, landing, output):
    stream_df = stream_input(spark, str(landing), "resent_counts")
    row_omitted_from_resend = make_count_row(day(2020, 6), 1, "GONE", 17)
    loaded_df = make_df(
        spark,
        "monthly_counts",
        [*build_five_year_returns(100), row_omitted_from_resend],
    )
    start_resent_files_stream(loaded_df, stream_df, output).awaitTermination()
    resent_rows = [
        (*row[:-1], make_timestamp(2025))
        for row in build_five_year_returns(100)
        if row[0] == 17
    ]
    resent_rows[:5] = [(*row[:-2], 99, row[-1]) for row in resent_rows[:5]]
    write_rows(landing / "0.parquet", "resent_counts", resent_rows)
    with rows_written(output) as count_written:
        start_resent_files_stream(loaded_df, stream_df, output).awaitTermination()
    assert count_written() == 100 + 5 * 2 + 1
    merged_df = resolve_versions(loaded_df, spark.read.parquet(str(landing))).merged
    expected_df = compute_view_growth(merged_df, QUARTERLY)
    stored_df = live_quarterly_table(spark, output).read()
    assert collect_sorted_rows(stored_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_micro_batch_does_not_rescan_facts_or_resend_history(spark, landing, output):
    def make_file_versions(file_ids, year):
        return [
            make_count_row(day(2020, 1), year, "A", file_id, make_timestamp(year))
            for file_id in file_ids
        ]

    stream_df = stream_input(spark, str(landing), "resent_counts")
    loaded_df = make_df(spark, "monthly_counts", make_file_versions(range(40), 2020))
    history = make_file_versions(range(40), 2021) + make_file_versions(range(40), 2022)
    write_rows(landing / "0.parquet", "resent_counts", history)
    start_resent_files_stream(loaded_df, stream_df, output).awaitTermination()
    write_rows(landing / "1.parquet", "resent_counts", make_file_versions([7], 2023))
    with mock.patch.object(
        resends, "version_changes", wraps=resends.version_changes
    ) as version_changes_spy:
        start_resent_files_stream(
            loaded_df.limit(0), stream_df, output
        ).awaitTermination()
    originals_df, previous_df, _ = version_changes_spy.call_args.args
    assert originals_df.count() == previous_df.count() < 20
    totals = collect_sorted_rows(
        live_quarterly_table(spark, output).read(), "registrations"
    )
    assert totals == [(39 * 2022 + 2023,)]
