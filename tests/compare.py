"""Helpers for comparing results regardless of row order, with DuckDB as a reference engine."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from motortally.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal in any order, allowing a small tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as text, or the final adaptive plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows scanned after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a plan and return the column names and row count of each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    stats = []
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), row_count))
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return stats


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    with _connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with _connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection
