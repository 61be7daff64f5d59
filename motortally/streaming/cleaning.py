"""Incrementally update the cleaned monthly pivot table from a stream of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motortally.operators.cleaning import clean_and_pivot, pivot_key
from motortally.operators.columns import infer_column_roles
from motortally.sinks.revised import UpsertTable
from motortally.streaming.upkeep import start_upsert_stream


def live_cleaned_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/live_cleaned")


def start_cleaning(
    combined: DataFrame,
    output: str,
    thousands: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the batch job's cleaning and pivot logic as a streaming aggregation.

    Each micro-batch upserts one row per manufacturer, year, type and category that it contains.
    """
    cleaned_df = clean_and_pivot(combined, infer_column_roles(combined), thousands)
    table = live_cleaned_table(combined.sparkSession, output)
    return start_upsert_stream(cleaned_df, table, pivot_key(combined), interval)
