"""Keeping the monthly growth table current while counts stream in.

A count changes its own quarter, the next quarter's QoQ and the YoY of the month a year later. It is
therefore added to three entries of the state store, each of which holds everything that one
quarter's rows need. Spark sums the counts inside each task first, so a series with a third of all
rows sends a few entries per task, and hands on only the entries that a batch has touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motortally.functions.numbers import growth_pct
from motortally.operators.reshape import with_calendar_columns
from motortally.operators.rollups import filter_complete_facts
from motortally.schemas import MONTHLY_COLUMNS, order_keys_finest_first, get_series_key
from motortally.sinks.revised import UpsertTable
from motortally.streaming.upkeep import start_upsert_stream

# Offsets, in quarters, from a count's own quarter to the state entries that depend on it.
_OWN, _NEXT_QUARTER, _NEXT_YEAR = _REACH = 0, 1, 4


def live_growth_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/live_monthly_growth")


def start_monthly_growth(
    counts: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the rows affected by each micro-batch: at most nine per series and month in it."""
    table = live_growth_table(counts.sparkSession, output)
    keys = [*order_keys_finest_first(get_series_key(counts)), "month_start"]
    return start_upsert_stream(
        _compute_growth_rows(_build_quarter_entries(counts)), table, keys, interval
    )


def _build_quarter_entries(counts: DataFrame) -> DataFrame:
    """Aggregate monthly, prior-year monthly and prior-quarter totals per series and quarter."""

    def monthly_totals(offset: int) -> Column:
        sum_exprs = (
            f"sum(if(reach = {offset} AND place = {month_idx}, amount, NULL))"
            for month_idx in range(3)
        )
        return F.expr(f"array({', '.join(sum_exprs)})")

    quarter_index = F.year("month_start") * 4 + F.quarter("month_start") - 1
    prev_quarter_total = F.sum(F.when(F.col("reach") == _NEXT_QUARTER, F.col("amount")))
    exploded_df = filter_complete_facts(counts).select(
        *get_series_key(counts),
        quarter_index.alias("own_quarter"),
        ((F.month("month_start") - 1) % 3).alias("place"),
        F.zeroifnull("registrations").alias("amount"),
        F.explode(F.lit(list(_REACH))).alias("reach"),
    )
    return exploded_df.groupBy(
        *get_series_key(counts), F.expr("own_quarter + reach AS quarter_index")
    ).agg(
        monthly_totals(_OWN).alias("totals"),
        monthly_totals(_NEXT_YEAR).alias("totals_last_year"),
        prev_quarter_total.alias("registrations_last_quarter"),
    )


def _compute_growth_rows(entries_df: DataFrame) -> DataFrame:
    """Return one row per month with data. Entries with only prior-period totals yield no rows."""
    monthly_df = entries_df.select(
        "*", F.posexplode("totals").alias("place", "registrations")
    )
    monthly_df = monthly_df.where("registrations IS NOT NULL").withColumns(
        {
            "year": F.shiftright("quarter_index", 2),
            "month": F.expr("pmod(quarter_index, 4) * 3 + place + 1"),
            "registrations_last_year": F.expr("totals_last_year[place]"),
        }
    )
    quarter_total = F.expr(
        " + ".join(f"zeroifnull(totals[{month_idx}])" for month_idx in range(3))
    )
    growth_cols = {
        "yoy_growth_pct": growth_pct(
            F.col("registrations"), F.col("registrations_last_year")
        ),
        "qoq_growth_pct": growth_pct(
            quarter_total, F.col("registrations_last_quarter")
        ),
    }
    growth_df = with_calendar_columns(monthly_df).withColumns(growth_cols)
    return growth_df.select(*get_series_key(entries_df), *MONTHLY_COLUMNS)
