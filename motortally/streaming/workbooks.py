"""Ingest workbooks as they arrive in the drop folder.

Each micro-batch appends the rows of its own files without reading stored data. If a file arrives
again, for example because it was first seen empty or partially copied, its new rows replace the old
ones, so only the latest version of each file counts. Rows are retained after a file is removed from
the folder, unless ``follow_deletions`` is enabled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motortally.formats.arrivals import IngestOptions
from motortally.session import materialize
from motortally.sinks.file_rows import FileRowStore
from motortally.sources.returns import stream_returns
from motortally.sources.workbooks import read_blocks
from motortally.streaming.upkeep import (
    is_batch_committed,
    start_table_stream,
    get_checkpoint_folder,
)


def ingested_table(spark: SparkSession, output: str) -> FileRowStore:
    """Return the store holding the tagged rows, the file ledger and the unreadable file list."""
    return FileRowStore(spark, f"{output}/ingested_rows")


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Poll ``folder`` every ``interval``. ``options`` are passed to ``IngestOptions``.

    Without an interval, process all files that have stopped changing and return the stopped query.
    """
    store = ingested_table(spark, output)
    ingest_options = IngestOptions(**options)
    blocks_df = stream_returns(
        spark, folder, f"{get_checkpoint_folder(store.table)}/arrivals", ingest_options
    )
    trigger_interval = interval or "100 milliseconds"
    query = _start(
        blocks_df,
        lambda batch_df: batch_df,
        store,
        trigger_interval,
        ingest_options.follow_deletions,
    )
    if not interval:
        # With a Python data source, the availableNow trigger would stop after a single batch.
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def start_workbook_ingest(
    files_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of binary workbook files. ``file_path`` must be unique within each batch."""
    sized_df = files_df.withColumn("size", F.length("file_bytes").cast("long"))
    return _start(
        sized_df, read_blocks, ingested_table(files_df.sparkSession, output), interval
    )


def _start(
    stream_df: DataFrame,
    parse_blocks: Callable[[DataFrame], DataFrame],
    store: FileRowStore,
    interval: str | None,
    follow_deletions: bool = False,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(store.table, batch_id):
            return
        blocks_df = materialize(parse_blocks(batch_df))
        deleted_df = None
        if follow_deletions:
            blocks_df, deleted_df = blocks_df.where(
                "size IS NOT NULL"
            ), blocks_df.where("size IS NULL")
        store.store(blocks_df, deleted_df, batch_id=batch_id)

    return start_table_stream(
        stream_df, store.create_if_absent().table, process_batch, interval
    )
