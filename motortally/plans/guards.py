"""Input validation that aborts a run before a bad or empty delivery overwrites existing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.plans.reporting import log, observe_counts
from motortally.session import materialize
from motortally.sinks.table import Table
from motortally.sources.workbooks import FIRST_SHEET, read_blocks, unreadable_files

# Maximum unreadable files listed in an error message. The error's ``delivery`` has the full list.
MAX_LISTED_FILES = 20


@dataclass(frozen=True)
class Delivery:
    """The parsed workbooks of one run, with total and unreadable file counts."""

    blocks: DataFrame
    file_count: int
    unreadable_count: int

    @classmethod
    def of_files(
        cls, files: DataFrame, sheet: int | str | None = FIRST_SHEET
    ) -> Delivery:
        blocks = read_blocks(files.select("file_path", "file_bytes"), sheet)
        return cls.of_blocks(blocks, all_sheets=sheet is None)

    @classmethod
    def of_blocks(cls, blocks: DataFrame, all_sheets: bool = False) -> Delivery:
        """Materialize the blocks for reuse and count files in the same pass. Writes no output."""
        is_first_block = F.col("block_no") == 0
        if all_sheets:
            is_first_block &= F.zeroifnull("sheet_no") <= FIRST_SHEET
        blocks, get_counts = observe_counts(
            blocks,
            file_count=F.count_if(is_first_block),
            unreadable_count=F.count("problem"),
        )
        return cls(materialize(blocks), **get_counts())

    @property
    def unreadable(self) -> DataFrame:
        return unreadable_files(self.blocks)

    def require_files(self, strict: bool = False) -> Delivery:
        """Raise if the delivery has no workbooks or, in ``strict`` mode, any unreadable file."""
        if not self.file_count:
            raise NoInputFilesError(
                "no .xlsx file lies directly in the drop folder", self
            )
        if strict and self.unreadable_count:
            raise UnreadableFilesError("a strict run needs every file", self)
        return self

    def store_unreadable(self, output: str) -> None:
        table = Table(self.blocks.sparkSession, f"{output}/unreadable_files")
        table.replace(self.unreadable)
        log.info(
            "%d unreadable files are listed in %s", self.unreadable_count, table.path
        )


class RunAbortedError(Exception):
    """Raised when a run aborts before writing. ``reason`` is an error code for schedulers."""

    reason: str

    def __init__(self, message: str, delivery: Delivery | None = None):
        if delivery and delivery.unreadable_count:
            listed_files = delivery.unreadable.orderBy("file_path").take(
                MAX_LISTED_FILES
            )
            message += f"; {delivery.unreadable_count} of {delivery.file_count} files cannot be read:"
            message += "".join(f"\n  {path}: {error}" for path, error in listed_files)
        super().__init__(f"refused ({self.reason}): {message}")
        self.delivery = delivery


class NoInputFilesError(RunAbortedError, FileNotFoundError):
    reason = "no_input"


class UnreadableFilesError(RunAbortedError, ValueError):
    reason = "unreadable"


class NoValidRowsError(RunAbortedError, ValueError):
    reason = "no_rows"
