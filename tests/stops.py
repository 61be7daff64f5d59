"""Fault injection helpers that simulate a crash just before or just after a table commit."""

from unittest import mock

from motortally.filesystem import VersionedDirectories
from motortally.sinks.table import Table


class Stopped(Exception):
    pass


def simulate_previous_run():
    """Return a context manager whose writes are treated as coming from a previous process."""
    return mock.patch.dict(VersionedDirectories._made, clear=True)


def stop_before_commit(table_name: str):
    return _fail_at_commit(table_name, committed=False)


def stop_after_commit(table_name: str):
    return _fail_at_commit(table_name, committed=True)


def _fail_at_commit(table_name: str, committed: bool):
    original_commit = Table._commit

    def failing_commit(table: Table, *args) -> None:
        is_target_table = table.path.endswith(f"/{table_name}")
        if committed or not is_target_table:
            original_commit(table, *args)
        if is_target_table:
            raise Stopped(table_name)

    return mock.patch.object(Table, "_commit", failing_commit)
