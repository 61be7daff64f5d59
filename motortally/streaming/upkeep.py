"""Exactly-once streaming writes to a stored table.

Each micro-batch commits its rows together with its batch ID, so a batch replayed after a restart is
detected and skipped. The checkpoint (offsets and state) is stored inside the table directory,
since batch IDs are only meaningful relative to it.

Late data is always accepted, so there is no watermark and the state store keeps one entry per
output key. ``build_session`` configures off-heap RocksDB state with changelog checkpointing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motortally.session import scratch_scope
from motortally.sinks.revised import UpsertTable
from motortally.sinks.table import Table


def is_batch_committed(table: Table | UpsertTable, batch_id: int) -> bool:
    """Return whether this batch has already been committed to the table."""
    return table.notes().get("batch_id", -1) >= batch_id


def get_checkpoint_folder(table: Table | UpsertTable) -> str:
    return f"{table.path}/_stream"


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: UpsertTable,
    keys: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Sync ``table`` with a streaming aggregation, upserting only the rows each batch updates.

    Running totals are kept in Spark's keyed state store, so batches never read the table.
    """
    table.create_if_absent(aggregated_df.schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # The rows are already committed, but the batch must run to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.revise(batch_df, batch_id=batch_id)

    return start_table_stream(aggregated_df, table, process_batch, interval)


def start_table_stream(
    stream_df: DataFrame,
    table: Table | UpsertTable,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``start_foreach_batch`` with the checkpoint stored inside ``table``."""
    return start_foreach_batch(
        stream_df, get_checkpoint_folder(table), process_batch, interval
    )


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` every ``interval``, or if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(process_batch)
    )
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )
