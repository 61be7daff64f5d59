"""Incrementally update yearly market shares from a stream of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motortally.operators.market import with_share
from motortally.operators.rollups import filter_complete_facts
from motortally.session import materialize
from motortally.sinks.table import BUCKET_COLUMN, Table, hash_bucket
from motortally.streaming.upkeep import is_batch_committed, start_table_stream

MARKET_KEY = ("vehicle_type", "year")
# Use far more buckets than vehicle types so that each market gets its own partition.
_TYPE_BUCKETS = 1024


def live_share_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/live_market_share", "year", BUCKET_COLUMN)


def start_market_share(
    counts: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the manufacturer volumes and recompute shares in affected markets.

    A new count changes every share for its vehicle type and year. Other markets are not read or
    written.
    """
    volumes_df = filter_complete_facts(counts).select(
        "vehicle_type",
        F.year("month_start").alias("year"),
        "manufacturer",
        F.coalesce("registrations", F.lit(0)).alias("registrations"),
        F.col("received_at").alias("last_received_at"),
        hash_bucket(["vehicle_type"], _TYPE_BUCKETS),
    )
    agg_exprs = [
        F.sum("registrations").alias("registrations"),
        F.max("last_received_at").alias("last_received_at"),
    ]
    table = live_share_table(counts.sparkSession, output)
    table.create_if_absent(volumes_df.withColumn("share_pct", F.lit(0.0)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        partitions = table.partitions_of(batch_df)
        stored_df = table.read(partitions).drop("share_pct")
        totals_df = (
            stored_df.unionByName(batch_df)
            .groupBy(*MARKET_KEY, BUCKET_COLUMN, "manufacturer")
            .agg(*agg_exprs)
        )
        shares_df = with_share(materialize(totals_df), MARKET_KEY)
        table.replace_partitions(partitions, shares_df, batch_id=batch_id)

    return start_table_stream(volumes_df, table, process_batch, interval)
