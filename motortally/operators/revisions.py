"""Revision history of monthly totals and growth as late and re-sent returns arrive."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motortally.functions.numbers import growth_pct
from motortally.operators.joins import prefilter_by_keys
from motortally.operators.rollups import filter_complete_facts, drop_null_rows
from motortally.schemas import order_keys_finest_first, get_series_key
from motortally.session import repartition_by_keys, materialize

_VERSION_KEY = ["file_id", "received_at", "resent"]


def build_revision_history(loaded_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the current and prior-year totals per series and month.

    Each row is valid from ``valid_from`` until ``valid_to`` (exclusive), which is null for the
    current row. Totals are not recomputed per timestamp: each fact adds its count when its version
    arrives and retracts it when that version is superseded, and running sums of these deltas give
    every state. A window partition holds one row per change to a single series and month, or to the
    same month of the prior year.
    """
    keys = get_series_key(loaded_df)
    partition_keys = ["month_start", *order_keys_finest_first(keys), "month"]
    deltas_df = _compute_deltas(loaded_df, resent_df).selectExpr(
        *keys,
        "month",
        "valid_from",
        """stack(2, month_start, amount, sources, 0L, 0L,
            add_months(month_start, 12), 0L, 0L, amount, sources)
            AS (month_start, amount, sources, earlier_amount, earlier_sources)""",
    )
    history_window = Window.partitionBy(partition_keys).orderBy("valid_from")

    def running_total(amount_col: str, row_count_col: str) -> Column:
        return F.when(
            F.sum(row_count_col).over(history_window) > 0,
            F.sum(amount_col).over(history_window),
        )

    state = F.struct(
        running_total("amount", "sources").alias("now"),
        running_total("earlier_amount", "earlier_sources").alias("earlier"),
    )
    total = F.col("state.now")
    last_year_total = F.col("state.earlier")
    # Deltas with the same timestamp have equal running sums, so only the first counts as a change.
    return (
        deltas_df.withColumn("state", state)
        .withColumn(
            "changes", ~F.col("state").eqNullSafe(F.lag("state").over(history_window))
        )
        .where("changes")
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .where(total.isNotNull())
        .select(
            *keys,
            "month_start",
            "valid_from",
            "valid_to",
            total.alias("registrations"),
            last_year_total.alias("registrations_last_year"),
            growth_pct(total, last_year_total).alias("yoy_growth_pct"),
        )
    )


def get_snapshot_as_of(history_df: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the totals and growth valid at ``as_of``, including data received at exactly that time."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_valid = (F.col("valid_from") <= as_of_ts) & F.coalesce(
        F.col("valid_to") > as_of_ts, F.lit(True)
    )
    return history_df.where(is_valid).drop("valid_from", "valid_to")


def _compute_deltas(loaded_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Compute the net change in total and row count per series, month and timestamp.

    Only rows from superseded versions are joined. The single full shuffle partitions by series and
    ``month`` of the year, which also co-locates each month with the same month of the next year.
    """
    keys = get_series_key(loaded_df)
    facts_df = loaded_df.withColumn("resent", F.lit(False))
    facts_df = facts_df.unionByName(resent_df.withColumn("resent", F.lit(True)))
    # On a ``received_at`` tie, the re-sent version immediately supersedes the loaded one.
    version_window = Window.partitionBy("file_id").orderBy("received_at", "resent")
    superseded_df = materialize(
        facts_df.select(_VERSION_KEY)
        .distinct()
        .withColumn("replaced_at", F.lead("received_at").over(version_window))
        .dropna()
    )

    def to_deltas(df: DataFrame, timestamp_col: str, sign: int) -> DataFrame:
        return df.select(
            *keys,
            "month_start",
            F.month("month_start").alias("month"),
            F.col(timestamp_col).alias("valid_from"),
            (sign * F.zeroifnull("registrations")).alias("amount"),
            F.lit(sign).alias("sources"),
        )

    inserts_df = drop_null_rows(filter_complete_facts(facts_df), _VERSION_KEY)
    retractions_df = prefilter_by_keys(inserts_df, superseded_df, _VERSION_KEY).join(
        superseded_df, _VERSION_KEY
    )
    deltas_df = to_deltas(inserts_df, "received_at", 1).union(
        to_deltas(retractions_df, "replaced_at", -1)
    )
    return (
        repartition_by_keys(deltas_df, [*keys, "month"], facts_df.count())
        .groupBy(*keys, "month", "month_start", "valid_from")
        .agg(F.sum("amount").alias("amount"), F.sum("sources").alias("sources"))
        .where("amount != 0 OR sources != 0")
    )
