"""Market-level statistics computed from mergeable sketches and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.functions.periods import format_quarter
from motortally.operators.market import MARKET_MAKER_KEY, with_market_total
from motortally.operators.rollups import filter_complete_facts

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
LEADING_SHARE_PCT = 1


def estimate_distinct_makers(facts: DataFrame) -> DataFrame:
    """Estimate distinct active manufacturers and (office, manufacturer) pairs per type and quarter.

    Rows labelled ``all`` are built by merging the quarterly sketches, so facts are scanned once.
    """
    quarterly_sketches = (
        _filter_active_facts(facts)
        .groupBy(
            "vehicle_type",
            F.year("month_start").alias("year"),
            F.quarter("month_start").alias("quarter"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("manufacturer"), HLL_BITS).alias("makers"),
            F.hll_sketch_agg(F.xxhash64("office_id", "manufacturer"), HLL_BITS).alias(
                "pairs"
            ),
        )
    )
    period_labels = F.array(
        format_quarter(F.col("year"), F.col("quarter")), F.lit("all")
    )
    return (
        quarterly_sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("vehicle_type", "period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("makers")).alias("maker_count"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("office_maker_count"),
        )
    )


def estimate_growth_quantiles(monthly_df: DataFrame) -> DataFrame:
    """Estimate YoY quantiles per type and year; small baselines distort these less than a mean."""
    quantiles = F.percentile_approx(
        "yoy_growth_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        monthly_df.where("yoy_growth_pct IS NOT NULL")
        .groupBy("vehicle_type", "year")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_leading_makers(
    facts: DataFrame, min_share_pct: float = LEADING_SHARE_PCT
) -> DataFrame:
    """Return manufacturers with at least ``min_share_pct`` of their vehicle type's market.

    Totals are exact: partial aggregation already reduces each task to one row per manufacturer,
    so a frequent-items sketch would save little.
    """
    maker_totals = (
        _filter_active_facts(facts)
        .groupBy(*MARKET_MAKER_KEY)
        .agg(F.sum("registrations").alias("registrations"))
    )
    return (
        with_market_total(maker_totals, ["vehicle_type"])
        .where(F.col("registrations") >= F.col("market_total") / 100 * min_share_pct)
        .select(
            *MARKET_MAKER_KEY,
            F.col("registrations").alias("estimated_registrations"),
            F.col("market_total").alias("type_total"),
        )
    )


def _filter_active_facts(facts: DataFrame) -> DataFrame:
    return filter_complete_facts(facts).where("registrations > 0")
