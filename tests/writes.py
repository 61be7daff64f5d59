"""Helpers for inspecting a job's output files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyarrow import parquet


def list_files_recursive(folder: str | Path, pattern: str = "*") -> set[Path]:
    return {path for path in Path(folder).rglob(pattern) if path.is_file()}


@contextmanager
def rows_written(folder: str) -> Iterator[Callable[[], int]]:
    """Yield a function that counts rows in Parquet files created since entering the context."""
    existing_files = list_files_recursive(folder, "*.parquet")
    yield lambda: sum(
        parquet.read_metadata(path).num_rows
        for path in list_files_recursive(folder, "*.parquet") - existing_files
    )
