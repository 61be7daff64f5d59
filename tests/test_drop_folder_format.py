"""Tests for the drop folder as a batch and streaming source. All input files are synthetic."""

import os
import time
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from motortally.formats import arrivals
from motortally.formats.arrivals import (
    ENTRIES_PER_SNAPSHOT,
    FileSourceLog,
    IngestOptions,
)
from motortally.formats.listing import FileStatus
from motortally.formats.registry import register_formats
from motortally.functions.file_tags import extract_file_tags, parse_file_tags
from motortally.sinks.table import Table
from motortally.sources.drop_folder import list_drop_folder
from motortally.sources.returns import read_returns, scan_returns
from motortally.streaming.workbooks import ingested_table, start_folder_ingest
from tests.books import build_workbook
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.odd_tables import FILE_NAMES, make_df
from tests.stops import stop_before_commit

FILE_SIZES = st.dictionaries(st.sampled_from("abcd"), st.integers(0, 2))


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "returns [2023] 100%"
    folder.mkdir()
    return folder


def save(folder, *names):
    for name in names:
        (folder / name).write_bytes(
            build_workbook({"Data": [["Maker"], [name]], "Notes": [["N"], [1]]})
        )


def test_file_tags_match_between_python_and_spark(spark):
    names = [*FILE_NAMES, "", "2Ｗ ٢٠٢٣ OKT", "12019202 marjan", "3w2W"]
    names_df = make_df(spark, "name STRING", [(name,) for name in names])
    actual = collect_sorted_rows(names_df.withColumns(extract_file_tags(F.col("name"))))
    assert actual == sorted((name, *parse_file_tags(name).values()) for name in names)


def test_filter_pushdown_prunes_files_before_opening_them(spark, folder):
    save(
        folder, *[f"{name}.xlsx" for name in FILE_NAMES], "_3W_2023.xlsx", "2W_2023.csv"
    )
    (folder / "2W_2023_empty.xlsx").touch()
    full_scan_df = register_formats(spark).read.format("drop_folder").load(str(folder))
    assert (
        full_scan_df.where("year = 2024").count() == 1
        and full_scan_df.count() == len(FILE_NAMES) + 2
    )
    files_df = spark.createDataFrame(full_scan_df.toArrow())
    for condition in (
        "year = 2023 AND vehicle_type IN ('2W', '3W')",
        "year NOT IN (2022, 2024) AND size > 0 AND file_path NOT LIKE '4W%'",
        "NOT month <=> 1 AND year IS NOT NULL AND year <= 2023",
    ):
        scan_df = scan_returns(spark, str(folder), condition)
        # With no post-scan filter in the plan, the rows are exactly the files that were opened.
        assert "Filter (" not in get_physical_plan(scan_df, "simple")
        assert (
            collect_sorted_rows(scan_df, "file_path")
            == collect_sorted_rows(files_df.where(condition), "file_path")
            != []
        )


def test_scan_can_be_reused_with_different_filters(spark, folder):
    save(folder, "2W_2022.xlsx", "2W_2023.xlsx", "4W_2023.xlsx")
    scan_df = scan_returns(spark, str(folder), "vehicle_type = '2W'")
    union_df = scan_df.where("year = 2022").union(scan_df.where("year = 2023"))
    assert (
        collect_sorted_rows(union_df, "year")
        == collect_sorted_rows(scan_df, "year")
        == [(2022,), (2023,)]
    )
    notes_df = read_returns(spark, str(folder), "year = 2022", sheet="Notes")
    assert collect_sorted_rows(notes_df) == [
        ("2W_2022.xlsx", 2, "2W", 2022, None, ["n"], ["1"])
    ]


def test_source_log_replays_batches_and_detects_backdated_and_modified_files(tmp_path):
    new_file = FileStatus("a", 9, 0)
    old_file = FileStatus("b", 1, 5)
    modified_file = FileStatus("a", 9, 7)
    log = FileSourceLog(tmp_path.as_uri())
    for listing in ([new_file], [new_file], [modified_file, old_file]):
        log.note(listing, IngestOptions(files_per_batch=1))
    restarted_log = FileSourceLog(tmp_path.as_uri())
    restarted_log.note([modified_file, old_file])
    assert [restarted_log.between(n, n + 1) for n in range(3)] == [
        [new_file],
        [old_file],
        [modified_file],
    ]
    assert (restarted_log.length, restarted_log.between(0, 3)) == (
        3,
        [modified_file, old_file],
    )


def test_restart_reads_snapshot_instead_of_full_log(tmp_path):
    log = FileSourceLog(tmp_path.as_uri())
    num_polls = 4 * ENTRIES_PER_SNAPSHOT + 3
    for poll in range(num_polls):
        listing = [
            FileStatus(f"{n}.xlsx", n, 1) for n in range(max(poll - 9, 0), poll + 1)
        ]
        log.note(listing)
    with mock.patch.object(FileSourceLog, "_read", side_effect=log._read) as mock_read:
        restarted_log = FileSourceLog(tmp_path.as_uri())
    restarted_log.note(listing)
    assert (restarted_log.length, mock_read.call_count) == (num_polls, 1 + 3)
    assert len(list(tmp_path.glob("*.snapshot"))) == 1


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(FILE_SIZES, st.booleans())))
def test_log_replay_matches_folder_state_across_changes_and_restarts(
    tmp_path_factory, polls
):
    uri = tmp_path_factory.mktemp("log").as_uri()
    listing = []
    with mock.patch.object(arrivals, "ENTRIES_PER_SNAPSHOT", 3):
        log = FileSourceLog(uri)
        for sizes, should_restart in polls:
            log = FileSourceLog(uri) if should_restart else log
            listing = sorted(FileStatus(name, 1, size) for name, size in sizes.items())
            log.note(listing, IngestOptions(files_per_batch=1, follow_deletions=True))
        log.note(listing, IngestOptions(follow_deletions=True))
    assert [file for file in log.between(0, log.length) if not file.has_left] == listing


def test_batch_respects_byte_limit_and_defers_recently_modified_files():
    small = FileStatus("a", 1, 4)
    medium = FileStatus("b", 2, 6)
    large = FileStatus("c", 3, 99)
    assert IngestOptions(bytes_per_batch=10).admitted([large, medium, small]) == [
        small,
        medium,
    ]
    assert IngestOptions(bytes_per_batch=10).admitted([large]) == [large]
    recent, future_dated = (
        FileStatus("d", int((time.time() + offset) * 1e6), 1) for offset in (0, 86_400)
    )
    assert IngestOptions(settle_seconds=60).admitted([recent, future_dated, small]) == [
        small,
        future_dated,
    ]
    with pytest.raises(ValueError, match="negative"):
        IngestOptions(files_per_batch=-1)


def test_stream_propagates_deletions_and_keeps_file_being_overwritten(
    spark, folder, output
):
    options = {"follow_deletions": True, "settle_seconds": 3600}
    save(folder, "kept.xlsx", "replaced.xlsx", "withdrawn.xlsx")
    for path in folder.iterdir():
        os.utime(path, (0, 0))
    start_folder_ingest(spark, str(folder), output, **options)
    (folder / "withdrawn.xlsx").unlink()
    (folder / "replaced.xlsx").write_bytes(b"PK")
    with stop_before_commit("ingested_rows"), pytest.raises(StreamingQueryException):
        start_folder_ingest(spark, str(folder), output, **options)
    start_folder_ingest(spark, str(folder), output, **options)
    table = ingested_table(spark, output)
    expected = [("kept.xlsx",), ("replaced.xlsx",)]
    assert (
        collect_sorted_rows(table.read(), "file_path")
        == collect_sorted_rows(table.files(), "file_path")
        == expected
    )


def test_recursive_listing_runs_once_on_executors(spark, folder):
    names = ["_top.xlsx", "north/2023/deep.xlsx", "north/a.csv", "south.xlsx/b.xlsx"]
    for subfolder in ("north/2023", "south.xlsx", "empty"):
        (folder / subfolder).mkdir(parents=True)
    save(folder, *names)
    recursive_df, top_level_df = (
        list_drop_folder(spark, str(folder), recursive) for recursive in (True, False)
    )
    assert "LocalTableScan" not in get_physical_plan(recursive_df)
    save(folder, "later.xlsx")
    assert collect_sorted_rows(recursive_df, "file_path", "size") == [
        (n, (folder / n).stat().st_size) for n in names
    ]
    assert collect_sorted_rows(top_level_df, "file_path") == [("_top.xlsx",)]
    assert collect_sorted_rows(list_drop_folder(spark, str(folder / "empty"))) == []


def test_running_stream_ingests_hidden_and_slowly_copied_files_once(
    spark, folder, output
):
    table = ingested_table(spark, output)
    query = start_folder_ingest(spark, str(folder), output, "200 milliseconds")

    def write_and_ingest(name, content):
        (folder / "copying").write_bytes(content)
        os.utime(folder / "copying", (0, 0))
        with mock.patch.object(
            Table, "read", side_effect=AssertionError("read stored rows")
        ):
            (folder / "copying").replace(folder / name)
            # Wait twice: the first call may return after a poll that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        return collect_sorted_rows(table.read(), "file_path"), collect_sorted_rows(
            table.unreadable(), "file_path"
        )

    try:
        workbook_bytes = build_workbook({"Data": [["Maker"], ["A"]]})
        hidden_file = ".4W.xlsx"
        slow_file = "_2W_2023.xlsx"
        assert write_and_ingest(slow_file, b"") == ([], [(slow_file,)])
        assert write_and_ingest(slow_file, workbook_bytes) == ([(slow_file,)], [])
        assert write_and_ingest(hidden_file, workbook_bytes) == (
            [(hidden_file,), (slow_file,)],
            [],
        )
    finally:
        query.stop()
