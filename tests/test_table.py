from pathlib import Path

import pytest
from pyspark.sql import functions as F

from motortally.sinks.table import Table
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_df
from tests.stops import Stopped, simulate_previous_run, stop_before_commit


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "year INT, name STRING", list(values))


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_replace_preserves_snapshot_for_existing_readers(
    spark, output, rows, partition_by
):
    table = Table(spark, output, *partition_by)
    snapshot_df = table.replace(rows((2022, "a"))).read()
    snapshot_folders = table.folders()
    table.replace(rows((2023, "b")))
    assert collect_sorted_rows(Table(spark, output).read()) == [(2023, "b")]
    assert collect_sorted_rows(snapshot_df) == [(2022, "a")]
    assert table.unused_folders() == snapshot_folders
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA|CONFLICTING_DIRECTORY"):
        spark.read.parquet(output)


def test_cleanup_removes_only_stale_writes_from_current_run(spark, output, rows):
    table = Table(spark, output, "year")
    with simulate_previous_run():
        previous_run_folders = table.replace(rows((2022, "a"))).folders()
    user_file = Path(output, "version-notes.txt")
    user_file.write_text("a user's own file")
    table.replace(rows((2022, "b"), (2023, "c")))
    for name in "defg":
        replaced_folders = table.folders()[-1:]
        table.replace_partitions([(2023,)], rows((2023, name)))
    assert (
        sorted(table.unused_folders())
        == sorted(previous_run_folders + replaced_folders)
        and user_file.exists()
    )
    assert collect_sorted_rows(table.read()) == [(2022, "b"), (2023, "g")]
    assert collect_sorted_rows(table.read([(2022,)])) == [(2022, "b")]


def test_replace_partitions_overwrites_only_specified_partitions(spark, output, rows):
    table = Table(spark, output, "year").replace(
        rows((202, "a"), (2022, "b"), (2023, "c"))
    )
    unchanged_folders = [
        folder for folder in table.folders() if folder.endswith("=2022")
    ]
    table.replace_partitions([(202,), (2023,)], rows((2023, "d")))
    assert collect_sorted_rows(table.read()) == [(2022, "b"), (2023, "d")]
    assert table.folders()[:1] == unchanged_folders


def test_appends_keep_folder_count_bounded_and_can_be_compacted(spark, output, rows):
    table = Table(spark, output)
    table.create_if_absent(rows().schema)
    for batch_id in range(20):
        table.append(rows((batch_id, "a")), batch_id=batch_id)
        assert len(table.folders() + table.unused_folders()) <= 7
    table.compact()
    assert (len(table.folders()), table.notes()) == (1, {"batch_id": 19})
    assert collect_sorted_rows(table.read()) == [(i, "a") for i in range(20)]


def test_uncommitted_write_is_not_visible(spark, output, rows):
    table = Table(spark, output)
    with stop_before_commit("output"), pytest.raises(Stopped):
        table.replace(rows((2022, "a")))
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="no finished table"):
        table.read()


def test_failed_write_preserves_existing_rows(spark, output, rows):
    table = Table(spark, output).replace(rows((2022, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn(
                "name", F.raise_error("made-up failure").cast("int")
            )
        )
    assert collect_sorted_rows(table.read()) == [(2022, "a")]


def test_empty_table_preserves_schema(spark, output, rows):
    stored_df = Table(spark, output, "year").replace(rows()).read()
    assert (stored_df.dtypes, stored_df.count()) == (
        [("year", "int"), ("name", "string")],
        0,
    )


def test_append_rejects_schema_mismatch(spark, output, rows):
    table = Table(spark, output).replace(rows((2022, "a")))
    with pytest.raises(ValueError, match="do not have the columns"):
        table.append(rows((2023, "b")).drop("name"))
