"""Office-level growth, and completeness metrics for late and missing returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motortally.functions.file_tags import UNKNOWN_TYPE
from motortally.functions.numbers import growth_pct, share_pct
from motortally.functions.periods import month_index
from motortally.operators.growth import monthly_growth, with_last_year
from motortally.operators.joins import join_lookup
from motortally.operators.rollups import (
    filter_complete_facts,
    merge_year_rows,
    build_year_rows,
)
from motortally.schemas import order_keys_finest_first, get_series_key

# An office submits one return per vehicle type and month.
RETURN_KEY = ("vehicle_type", "office_id")


def compare_office_to_market(facts_df: DataFrame) -> DataFrame:
    """Compare each office's total and YoY growth with the whole market's, per series and month."""
    keys = get_series_key(facts_df)
    office_keys = [*keys, "office_id"]
    offices_df = build_year_rows(facts_df, office_keys)
    market_df = with_last_year(
        merge_year_rows(offices_df, keys), keys
    ).withColumnsRenamed({"totals": "market", "totals_last_year": "market_last_year"})
    # Every row has a match. A left join adds no filter to either side, so both reuse one scan.
    joined_df = join_lookup(
        offices_df, market_df, [*order_keys_finest_first(keys), "year"], "left"
    )
    total = F.expr("market[month - 1]")
    last_year_total = F.expr("market_last_year[month - 1]")
    return monthly_growth(joined_df, office_keys).select(
        "office_id",
        *keys,
        "month_start",
        "registrations",
        "yoy_growth_pct",
        total.alias("market_registrations"),
        growth_pct(total, last_year_total).alias("market_yoy_pct"),
    )


def compute_like_for_like_growth(facts_df: DataFrame) -> DataFrame:
    """Compute the signed YoY change per type and month over offices that reported in both years.

    Unlike overall growth, this is not distorted by late returns or newly opened offices.
    """
    offices_df = monthly_growth(
        build_year_rows(filter_complete_facts(facts_df), RETURN_KEY), RETURN_KEY
    )
    total = F.sum("registrations")
    last_year_total = F.sum("registrations_last_year")
    return (
        offices_df.where("registrations_last_year IS NOT NULL")
        .groupBy("vehicle_type", "month_start")
        .agg(
            F.count("*").alias("offices_compared"),
            total.alias("registrations"),
            last_year_total.alias("registrations_last_year"),
            growth_pct(total, last_year_total, signed=True).alias("change_pct"),
        )
    )


def find_missing_returns(facts_df: DataFrame) -> DataFrame:
    """Find the months with no return for each office and vehicle type, after its first return.

    ``gap_start`` and ``gap_end`` bound the run of consecutive missing months. ``is_open`` is true
    if the gap extends to the latest month reported by any office. ``has_untyped_return`` flags
    months in which the office submitted a return of unknown type, which may be the missing one.
    """
    returns_df = facts_df.select(*RETURN_KEY, "month_start").dropna().distinct()
    is_typed = F.col("vehicle_type") != UNKNOWN_TYPE
    untyped_df = returns_df.where(~is_typed).select(
        "office_id", "month_start", F.lit(True).alias("came")
    )
    latest_month = F.lit(facts_df.agg(F.max("month_start")).first()[0])
    next_reported = F.lead("month_start").over(
        Window.partitionBy(*RETURN_KEY).orderBy("month_start")
    )
    gaps_df = returns_df.where(is_typed).select(
        *RETURN_KEY,
        F.add_months("month_start", 1).alias("gap_start"),
        F.coalesce(F.add_months(next_reported, -1), latest_month).alias("gap_end"),
        next_reported.isNull().alias("is_open"),
    )
    missing_months = F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 MONTH"))
    return (
        gaps_df.where("gap_start <= gap_end")
        .withColumn("month_start", F.explode(missing_months))
        .join(untyped_df, ["office_id", "month_start"], "left")
        .withColumn("has_untyped_return", F.col("came").isNotNull())
        .select(
            *RETURN_KEY,
            "month_start",
            "gap_start",
            "gap_end",
            "is_open",
            "has_untyped_return",
        )
    )


def compute_arrival_completeness(facts_df: DataFrame) -> DataFrame:
    """Compute the cumulative share of registrations received, by vehicle type and months of delay.

    This indicates how much the latest totals and their growth are understated. The shares are
    biased upward because late data for recent months has yet to arrive. Only positive counts are
    used.
    """
    delay_months = month_index(F.col("received_at")) - month_index(F.col("month_start"))
    delays_df = (
        filter_complete_facts(facts_df)
        .where("registrations > 0")
        .groupBy("vehicle_type", delay_months.alias("months_after"))
        .agg(F.sum("registrations").alias("registrations"))
    )
    # Window partitions stay small: each vehicle type has one row per distinct delay in months.
    type_window = Window.partitionBy("vehicle_type")
    total = F.sum("registrations")
    arrived_pct = share_pct(
        total.over(type_window.orderBy("months_after")), total.over(type_window)
    )
    return delays_df.withColumn("arrived_pct", arrived_pct)
