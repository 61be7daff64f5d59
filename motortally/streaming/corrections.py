"""Export rejected rows from the raw stream as workbooks for their senders to correct.

The folder is an append-only outbox: each micro-batch adds its own workbooks without modifying
others, and downstream consumers may remove them. Replaying a batch after a restart writes no
duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motortally.operators.cleaning import get_rejected_rows
from motortally.operators.columns import infer_column_roles
from motortally.sinks.workbooks import append_workbooks
from motortally.streaming.upkeep import start_foreach_batch

CORRECTIONS_SHEET = "Corrections"


def corrections_folder(output: str) -> str:
    return f"{output}/corrections"


def start_corrections(
    combined: DataFrame,
    output: str,
    sender: Sequence[str] = ("region_name",),
    thousands: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the rows that ``start_cleaning`` drops, with their raw values and a ``reason`` column.

    Each workbook holds rows from one micro-batch and one value of the ``sender`` columns, as shown
    in its file name. Rows without a sender go to separate workbooks, and a batch with no rejected
    rows writes none.
    """
    rejected_df = get_rejected_rows(combined, infer_column_roles(combined), thousands)
    folder = corrections_folder(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_workbooks(
            batch_df, folder, CORRECTIONS_SHEET, f"batch {batch_id}", sender
        )

    return start_foreach_batch(
        rejected_df, f"{folder}/_stream", process_batch, interval
    )
