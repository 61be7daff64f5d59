"""Market share, concentration and growth metrics for manufacturers and their markets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motortally.functions.numbers import growth_pct, share_pct
from motortally.functions.periods import format_quarter
from motortally.operators.growth import previous_period_value
from motortally.operators.joins import join_lookup
from motortally.operators.rollups import filter_complete_facts, quarterly_rollup
from motortally.operators.tallies import mean_growth, aggregate_growth

MARKET_MAKER_KEY = ("vehicle_type", "manufacturer")


def with_market_total(makers_df: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Add ``market_total``, the sum of ``registrations`` grouped by ``market_keys``.

    The totals are aggregated and joined back; a window would put a whole market into one task.
    """
    totals_df = makers_df.groupBy(*market_keys).agg(
        F.sum("registrations").alias("market_total")
    )
    return join_lookup(makers_df, totals_df, list(market_keys))


def with_share(makers_df: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Add ``share_pct``, each row's percentage of its market; null if the market sums to 0."""
    share = share_pct(F.col("registrations"), F.col("market_total"))
    return with_market_total(makers_df, market_keys).select(
        *makers_df.columns, share.alias("share_pct")
    )


def compute_quarterly_share(facts_df: DataFrame) -> DataFrame:
    """Compute each manufacturer's share, rank and prior-quarter share per vehicle type and quarter.

    Ranks are computed over a market's distinct totals rather than its manufacturers. This keeps
    window partitions small: the absolute values of k distinct integers sum to at least
    (k^2 - 1) / 4.
    """
    market_keys = ["vehicle_type", "year", "quarter"]
    makers_df = quarterly_rollup(filter_complete_facts(facts_df), MARKET_MAKER_KEY)
    rank_window = Window.partitionBy(*market_keys).orderBy(F.desc("registrations"))
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.col("registrations")
    tie_count = F.col("count")
    ranks_df = (
        makers_df.groupBy(*market_keys, "registrations")
        .count()
        .select(
            *market_keys,
            "registrations",
            share_pct(total, F.sum(total * tie_count).over(market_window)).alias(
                "share_pct"
            ),
            (F.sum(tie_count).over(rank_window) - tie_count + 1)
            .cast("int")
            .alias("place"),
        )
    )
    ranked_df = join_lookup(makers_df, ranks_df, [*market_keys, "registrations"])
    previous_share = previous_period_value(
        "share_pct", MARKET_MAKER_KEY, F.col("quarter_index")
    )
    return ranked_df.withColumn(
        "quarter_index", F.col("year") * 4 + F.col("quarter")
    ).select(
        *MARKET_MAKER_KEY,
        "year_quarter",
        "registrations",
        "share_pct",
        "place",
        previous_share.alias("share_last_quarter_pct"),
    )


def compute_market_concentration(facts_df: DataFrame) -> DataFrame:
    """Compute market concentration per vehicle type and quarter, using only positive totals.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of the squared percentage shares.
    ``effective_makers`` is the number of equally sized manufacturers that gives the same index.
    """
    total = F.col("registrations").cast("double")
    effective_makers = F.sum(total) ** 2 / F.sum(total * total)
    return (
        quarterly_rollup(filter_complete_facts(facts_df), MARKET_MAKER_KEY)
        .where("registrations > 0")
        .groupBy("vehicle_type", "year_quarter")
        .agg(
            F.sum("registrations").alias("registrations"),
            F.count("*").alias("maker_count"),
            share_pct(F.max(total), F.sum(total)).alias("leader_share_pct"),
            (100.0**2 / effective_makers).alias("hhi"),
            effective_makers.alias("effective_makers"),
        )
    )


def compute_growth_by_type(monthly_df: DataFrame) -> DataFrame:
    """Compute market YoY growth and the unweighted mean series YoY per vehicle type and month."""
    markets_df = aggregate_growth(
        monthly_df, "vehicle_type", "month_start", "year", "month"
    ).withColumn(
        "last_year",
        previous_period_value(
            "registrations", ["vehicle_type", "month"], F.col("year")
        ),
    )
    return markets_df.select(
        "vehicle_type",
        "month_start",
        "registrations",
        F.col("row_count").alias("series_count"),
        F.col("last_year").alias("registrations_last_year"),
        growth_pct(F.col("registrations"), F.col("last_year")).alias("market_yoy_pct"),
        mean_growth("yoy").alias("series_yoy_mean"),
    )


def compute_growth_contributions(facts_df: DataFrame) -> DataFrame:
    """Break down each vehicle type's quarterly YoY change by manufacturer.

    ``contribution_points`` sum to the signed ``market_change_pct``. A manufacturer that entered or
    left the market counts as zero in the missing quarter. Unlike a growth rate, a contribution is
    not inflated by a small base. Quarters without a positive prior-year market total are excluded.
    """
    market_keys = ["vehicle_type", "year", "quarter"]
    # Emit each total twice: as the value for its own year and as the baseline for the next.
    stacked_df = quarterly_rollup(
        filter_complete_facts(facts_df), MARKET_MAKER_KEY
    ).selectExpr(
        *MARKET_MAKER_KEY,
        "quarter",
        "stack(2, year, registrations, NULL, year + 1, NULL, registrations) AS (year, now, base)",
    )
    makers_df = stacked_df.groupBy(*market_keys, "manufacturer").agg(
        F.sum("now").alias("now"), F.sum("base").alias("base")
    )
    markets_df = makers_df.groupBy(*market_keys).agg(
        F.sum("now").alias("market_now"), F.sum("base").alias("market_base")
    )
    current = F.zeroifnull("now")
    base = F.zeroifnull("base")
    market_base = F.col("market_base")
    comparable_df = markets_df.where(
        F.col("market_now").isNotNull() & (market_base > 0)
    )
    return join_lookup(makers_df, comparable_df, market_keys).select(
        *MARKET_MAKER_KEY,
        format_quarter(F.col("year"), F.col("quarter")).alias("year_quarter"),
        current.alias("registrations"),
        base.alias("registrations_last_year"),
        share_pct(current - base, market_base).alias("contribution_points"),
        growth_pct(F.col("market_now"), market_base, signed=True).alias(
            "market_change_pct"
        ),
    )
