"""Appending workbooks exactly once. The stops and the senders are made up for the tests."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StructType

from motortally.cli import main
from motortally.formats import staging
from motortally.formats.registry import register_formats
from motortally.formats.staging import StagedStreamWriter
from motortally.formats.xlsx import WorkbookWriter, XlsxFormat
from motortally.sources.inputs import stream_input
from motortally.sources.workbook_tables import read_workbook_table
from motortally.sources.xlsx import read_sheets
from motortally.streaming import corrections
from motortally.streaming.corrections import corrections_folder, start_corrections
from tests.compare import collect_sorted_rows
from tests.odd_tables import write_rows
from tests.stops import Stopped
from tests.writes import list_files_recursive

ID_SCHEMA = StructType().add("id", LongType())


class FailAfterCommitWriter(StagedStreamWriter):
    """Stops when a batch is published, before Spark has noted that."""

    def commit(self, messages, batchId):
        super().commit(messages, batchId)
        raise RuntimeError("Stopped")


class FailAfterCommitDataSource(XlsxFormat):
    @classmethod
    def name(cls):
        return "stopping_xlsx"

    def streamWriter(self, schema, overwrite):
        return FailAfterCommitWriter(**vars(super().streamWriter(schema, overwrite)))


def read_published_rows(folder):
    """Per workbook directly in the folder, its rows below the header."""
    return {
        path: [cells for _, cells in read_sheets(path.read_bytes(), 1)[0].rows][1:]
        for path in Path(folder).glob("*.xlsx")
    }


def read_published_ids(folder):
    return sorted(
        int(row[0]) for rows in read_published_rows(folder).values() for row in rows
    )


def write_staged_batch(writer, ids):
    with mock.patch.object(TaskContext, "get") as task:
        task().partitionId.return_value = 0
        return writer.write(iter([pa.record_batch({"id": list(ids)})]))


def make_keyed_writer(folder, key):
    return WorkbookWriter(
        {"path": folder, "writeKey": key, "maxRows": "1"}, ID_SCHEMA, False
    )


@pytest.mark.parametrize("moved", range(4))
@pytest.mark.parametrize("is_aborted", [False, True])
def test_a_keyed_write_takes_effect_once_wherever_its_commit_stops(
    output, moved, is_aborted
):
    publish = staging._publish

    def publish_some(store, folder, drafts):
        publish(store, folder, drafts[:moved])
        raise Stopped

    first, again, other = (
        make_keyed_writer(output, key) for key in ("May", "May", "June")
    )
    messages = [write_staged_batch(first, [1, 2, 3])]
    with mock.patch.object(staging, "_publish", publish_some), pytest.raises(Stopped):
        first.commit(messages)
    if is_aborted:
        first.abort(messages)
    again.commit([write_staged_batch(again, [3, 2, 1])])
    other.commit([write_staged_batch(other, [4])])
    assert (
        read_published_ids(output) == [1, 2, 3, 4]
        and len(list_files_recursive(output, "*.xlsx")) == 4
    )


def test_a_failed_batch_leaves_nothing_and_does_not_use_up_its_key(output):
    def instance():
        return XlsxFormat({"path": output, "checkpointLocation": "state"}).streamWriter(
            ID_SCHEMA, False
        )

    instance().abort([None, write_staged_batch(instance(), [1])], 0)
    assert list_files_recursive(output) == set()
    instance().commit([write_staged_batch(instance(), [1, 2])], 0)
    instance().commit([], 1)
    assert read_published_ids(output) == [1, 2]
    with pytest.raises(ValueError, match="checkpointLocation"):
        XlsxFormat({"path": output}).streamWriter(ID_SCHEMA, False)


def test_a_stream_appends_each_batch_once_or_makes_it_an_edition(
    spark, tmp_path, output
):
    def run(rows, folder, kind="xlsx", mode="append"):
        writer = rows.writeStream.trigger(availableNow=True)
        writer.start(
            folder, kind, mode, checkpointLocation=f"{folder}-state"
        ).awaitTermination()

    register_formats(spark).dataSource.register(FailAfterCommitDataSource)
    landing = str(tmp_path / "landing")
    totals = str(tmp_path / "totals")
    spark.range(0, 4, 1, 2).write.parquet(landing)
    stream = (
        spark.readStream.schema(ID_SCHEMA)
        .option("maxFilesPerTrigger", 2)
        .parquet(landing)
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run(stream, output, "stopping_xlsx")
    assert read_published_ids(output) == list(range(4))
    spark.range(4, 6, 1, 1).write.parquet(landing, "append")
    run(stream, output)
    assert read_published_ids(output) == list(range(6)) and not list(
        Path(output).glob("_staging*")
    )

    run(stream.selectExpr("sum(id) AS id"), totals, mode="complete")
    assert read_published_ids(f"{totals}/edition-00000001") == [6]
    assert collect_sorted_rows(
        read_workbook_table(spark, totals, schema=ID_SCHEMA)
    ) == [(15,)]


def test_each_sender_gets_its_rejected_rows_once(spark, tmp_path, output):
    def land(file_id, *lines):
        rows = [
            (file_id, n, serial, "ALPHA", region, "PRIVATE", count, None, "2W", 2023, 1)
            for n, (region, serial, count) in enumerate(lines, 2)
        ]
        write_rows(landing / f"{file_id}.parquet", "combined_rows", rows)

    def send_on():
        found = read_published_rows(corrections_folder(output))
        for path in found:
            path.rename(tmp_path / path.name)
        return {
            path.name.rsplit("_", 2)[0]: [(row[6], row[-1]) for row in rows]
            for path, rows in found.items()
        }

    def append_and_stop(*arguments):
        append(*arguments)
        raise Stopped

    landing = tmp_path / "landing"
    append = corrections.append_workbooks
    landing.mkdir()
    land(
        1,
        ("North", "1", "5"),
        ("North", "2", "N/A"),
        (None, "3", "0"),
        ("North", "Total", "5"),
    )
    stream = stream_input(spark, str(landing), "combined_rows")
    stop = mock.patch.object(corrections, "append_workbooks", append_and_stop)
    with stop, pytest.raises(StreamingQueryException, match="Stopped"):
        start_corrections(stream, output).awaitTermination()
    assert send_on() == {
        "region_name_North": [("N/A", "bad_count"), ("5", "bad_serial")],
        "rows": [("0", "not_positive")],
    }
    land(2, ("South", "1", "1,234"), ("North", "1", "7"))
    main(["follow", "corrections", str(landing), output])
    assert send_on() == {"region_name_South": [("1,234", "bad_count")]}
