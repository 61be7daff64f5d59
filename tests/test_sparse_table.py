"""Reading a table that was stored by name. The headers are made up for the tests."""

from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import parquet

from motortally.cli import main
from motortally.formats.sparse import SparseParquetFormat
from motortally.sinks.sparse import write_sparse_table
from motortally.sinks.table import Table
from motortally.sources.sparse import read_sparse_table, read_sparse_cells
from tests.books import build_workbook
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_df

ROWS_SCHEMA = "column_names ARRAY<STRING>, row_no INT, cells ARRAY<STRING>"


def store_rows(df, path):
    return write_sparse_table(df, df.selectExpr("column_names AS names"), path)


def test_round_trip_preserves_special_column_names_and_empty_rows(spark, output):
    rows = [
        (["a", "a.b", "cells", "raw_row_no", "row_no", "é`"], 1, list("uvwxyz")),
        (["a.b"], 2, [""]),
        (["a.b"], 2, [""]),
        ([], None, []),
    ]
    df = make_df(spark, ROWS_SCHEMA, rows)
    table = store_rows(df.repartitionByRange(3, "row_no"), output)
    loaded_df = read_sparse_table(table)
    assert loaded_df.dtypes == df.dtypes and collect_sorted_rows(
        loaded_df
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(read_sparse_cells(table, ["row_no", "a", "b"])) == [
        (1, "a", "u"),
        (1, "row_no", "y"),
    ]
    assert collect_sorted_rows(read_sparse_table(table, [])) == []
    with pytest.raises(ValueError, match="stored by name"):
        read_sparse_table(Table(spark, f"{output}/other"))


def test_reading_rare_column_skips_files_without_it(spark, output):
    df = spark.range(0, 4000, 1, 4).selectExpr(
        "array('maker', 'rare ' || id) AS column_names",
        "int(id) AS row_no",
        "array('ALPHA', string(id)) AS cells",
    )
    table = store_rows(df, output)
    assert collect_sorted_rows(read_sparse_table(table)) == collect_sorted_rows(df)

    source = SparseParquetFormat({"path": table.folders()[0], "names": '["rare 1234"]'})
    reader = source.reader(df.schema.toNullable())
    original_iter_batches = parquet.ParquetFile.iter_batches
    with mock.patch.object(
        parquet.ParquetFile, "iter_batches", autospec=True
    ) as mock_iter_batches:
        mock_iter_batches.side_effect = original_iter_batches
        batches = [
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        ]
    assert [row["cells"] for batch in batches for row in batch.to_pylist()] == [
        ["1234"]
    ]
    assert (
        mock_iter_batches.call_count == 1
        and sum(len(partition.files) for partition in reader.partitions()) >= 8
    )


def test_cells_command_filters_by_column_name(spark, tmp_path, output):
    for file_name, header in (("2W_2023.xlsx", "Total"), ("3W_2023.xlsx", " Totl")):
        (tmp_path / file_name).write_bytes(
            build_workbook({"Data": [["Maker", header], ["ALPHA", 5]]})
        )
    main(["combine", str(tmp_path), output])
    main(["cells", output, "--names", "Totl"])
    cells_df = Table(spark, f"{output}/combined_cells").read()
    assert collect_sorted_rows(cells_df, "file_path", "column_name", "cell") == [
        ("3W_2023.xlsx", "totl", "5")
    ]


def test_writer_task_writes_single_file_with_bounded_memory(output):
    row = {
        "column_names": ["maker", "note"],
        "row_no": 2,
        "cells": ["ALPHA", "x" * 1000],
    }
    batch = pa.RecordBatch.from_pylist([row] * 1000)
    allocated_bytes = []

    def generate_batches():
        for _ in range(100):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield batch.take(list(range(len(batch))))

    writer = SparseParquetFormat({"path": output}).writer(None, overwrite=False)
    [(_, content)] = writer.files(generate_batches())
    assert max(allocated_bytes) - allocated_bytes[0] < 50 * batch.nbytes
    arrow_table = parquet.read_table(pa.BufferReader(content))
    assert arrow_table.group_by(arrow_table.column_names).aggregate(
        [([], "count_all")]
    ).to_pylist() == [
        {"row_no": 2, "maker": "ALPHA", "note": "x" * 1000, "count_all": 100_000}
    ]
