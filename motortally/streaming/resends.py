"""Incrementally update quarterly totals and growth from a stream of re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motortally.functions.numbers import growth_pct
from motortally.functions.periods import format_quarter
from motortally.operators.growth import previous_period_value
from motortally.operators.rollups import SOURCE_ROWS, drop_null_rows, get_distinct_years
from motortally.operators.versions import (
    get_latest_versions,
    filter_to_delivered_files,
    version_changes,
)
from motortally.plans.late_files import choose_bucket_count
from motortally.plans.reporting import observe_counts
from motortally.schemas import get_series_key
from motortally.session import repartition_by_keys, materialize
from motortally.sinks.clustered import ReturnsTable
from motortally.sinks.revised import TOMBSTONE_COLUMN, UpsertTable
from motortally.sinks.table import BUCKET_COLUMN, Table, hash_bucket
from motortally.streaming.upkeep import is_batch_committed, start_table_stream

# Up to this many buckets, the initial load is written without a shuffle or sort.
MAX_UNSHUFFLED_BUCKETS = 16

_MEASURES = ("registrations", SOURCE_ROWS)
_QUARTERS = range(1, 5)


def live_quarterly_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/live_quarterly_growth", "year")


def start_resent_files_stream(
    loaded: DataFrame, resent: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Build the quarterly table from ``loaded``, then apply re-sent files as replacement versions.

    A file can be too large for one state store entry, so its contributions to each quarter are
    stored in tables that support lookup by file ID: ``loaded_files`` is written once, and
    ``resent_files`` holds the current re-sent versions. Each micro-batch looks up its files there,
    subtracts the retracted rows and adds the new ones. It writes only its own files' rows, the
    quarters whose totals changed, and the quarters that follow them. ``loaded`` is read only on
    the first run.
    """
    spark = loaded.sparkSession
    quarterly_table = live_quarterly_table(spark, output)
    loaded_table = Table(spark, f"{output}/loaded_files", BUCKET_COLUMN)
    resent_table = UpsertTable(spark, f"{output}/resent_files", BUCKET_COLUMN)
    if not quarterly_table.notes().get("is_loaded"):
        row_count = _store_initial_contributions(loaded, loaded_table.path)
        initial_df = _build_upsert_rows(
            _aggregate_initial_quarters(loaded_table.read(), row_count)
        )
        quarterly_table.create_if_absent(
            initial_df.drop(TOMBSTONE_COLUMN).schema, _get_quarter_key(initial_df)
        )
        quarterly_table.revise(initial_df, is_loaded=True)
    contributions_df = _compute_contributions(resent, loaded_table.notes()["buckets"])
    resent_table.create_if_absent(contributions_df.schema, [BUCKET_COLUMN, "file_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(resent_table, batch_id):
            return
        partitions = loaded_table.partitions_of(batch_df)
        prior_resent_df = resent_table.read().where(
            F.col(BUCKET_COLUMN).isin([bucket for (bucket,) in partitions])
        )
        loaded_df = loaded_table.read(
            None if loaded_table.notes().get("is_flat") else partitions
        )
        existing_dfs = (
            filter_to_delivered_files(df, batch_df)
            for df in (loaded_df, prior_resent_df)
        )
        changes_df = version_changes(*existing_dfs, batch_df)
        # Commit the quarterly table first: its deltas depend on the pre-batch file versions.
        if not is_batch_committed(quarterly_table, batch_id):
            quarterly_table.revise(
                _apply_quarter_deltas(quarterly_table, changes_df), batch_id=batch_id
            )
        current_versions_df = changes_df.where("resent AND stands").select(
            batch_df.columns
        )
        resent_table.revise(_cluster_by_file(current_versions_df), batch_id=batch_id)

    return start_table_stream(
        contributions_df, quarterly_table, process_batch, interval
    )


def _store_initial_contributions(loaded: DataFrame, path: str) -> int:
    """Write the quarterly contributions of each file's latest version and return the row count.

    Counts compress so well that a task would spill if it sorted its entire input. Rows are
    therefore sorted into buckets only after a shuffle, and only when there are too many row groups
    for a lookup to check.
    """
    spark = loaded.sparkSession
    buckets = choose_bucket_count(loaded)
    # This count is only used to size tasks, so overcounting from a stage retry is harmless.
    df, get_metrics = observe_counts(
        _compute_contributions(get_latest_versions(loaded), buckets), size=F.count("*")
    )
    if buckets > MAX_UNSHUFFLED_BUCKETS:
        Table(spark, path, BUCKET_COLUMN).replace(_cluster_by_file(df), buckets=buckets)
    else:
        ReturnsTable(spark, path).replace(df, buckets=buckets, is_flat=True)
    return get_metrics()["size"]


def _compute_contributions(counts: DataFrame, buckets: int) -> DataFrame:
    """Return each row's contribution to its quarter.

    Rows without a series key are kept because they still identify a file version.
    """
    return counts.select(
        "file_id",
        "received_at",
        *get_series_key(counts),
        F.year("month_start").alias("year"),
        F.quarter("month_start").alias("quarter"),
        F.zeroifnull("registrations").alias("registrations"),
        F.lit(1).alias(SOURCE_ROWS),
        hash_bucket(["file_id"], buckets),
    )


def _cluster_by_file(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
        BUCKET_COLUMN, "file_id"
    )


def _get_quarter_key(rows: DataFrame) -> list[str]:
    return [*get_series_key(rows), "year", "quarter"]


def _aggregate_quarters(rows: DataFrame) -> DataFrame:
    """Sum per series and quarter. ``source_rows`` distinguishes empty quarters from zero totals."""
    agg_exprs = [
        *[F.sum(name).alias(name) for name in _MEASURES],
        F.max("changed").alias("changed"),
    ]
    return (
        drop_null_rows(rows, _get_quarter_key(rows))
        .groupBy(_get_quarter_key(rows))
        .agg(*agg_exprs)
    )


def _aggregate_initial_quarters(rows: DataFrame, size: int) -> DataFrame:
    """Like ``_aggregate_quarters`` for a full table of ``size`` rows, with all marked ``changed``.

    Quarters are pivoted into one row per year for the aggregation and shuffle, so each task holds
    up to four times fewer keys. They are then unpivoted and sorted in a number of tasks that
    scales with ``size``.
    """
    keys = get_series_key(rows)
    agg_exprs = []
    stack_args = []
    for quarter in _QUARTERS:
        in_quarter = F.col("quarter") == quarter
        quarter_cols = {
            f"{name}_{quarter}": F.when(in_quarter, F.col(name)) for name in _MEASURES
        }
        agg_exprs += [
            F.sum(amount).alias(name) for name, amount in quarter_cols.items()
        ]
        stack_args += [F.lit(quarter), *quarter_cols]
    yearly_df = (
        drop_null_rows(rows, _get_quarter_key(rows))
        .groupBy(*keys, "year")
        .agg(*agg_exprs)
    )
    unpivot_expr = F.stack(F.lit(len(_QUARTERS)), *stack_args).alias(
        "quarter", *_MEASURES
    )
    quarterly_df = repartition_by_keys(yearly_df, keys, size).select(
        *keys, "year", unpivot_expr
    )
    return drop_null_rows(quarterly_df, [SOURCE_ROWS]).withColumn(
        "changed", F.lit(True)
    )


def _apply_quarter_deltas(
    quarterly_table: UpsertTable, changes_df: DataFrame
) -> DataFrame:
    """Apply added and retracted rows, returning upserts for the affected and following quarters."""
    signed_measures = {name: F.col("sign") * F.col(name) for name in _MEASURES}
    deltas_df = _aggregate_quarters(
        changes_df.withColumns({**signed_measures, "changed": F.lit(True)})
    )
    # Most rows of a re-sent file are unchanged from the previous version and cancel out here.
    deltas_df = materialize(deltas_df.where("registrations != 0 OR source_rows != 0"))
    lookup_keys_df = deltas_df.withColumn(
        "near", F.expr("explode(sequence(quarter - 2, quarter))")
    )
    lookup_keys_df = lookup_keys_df.selectExpr(
        *get_series_key(deltas_df),
        "year + shiftright(near, 2) AS year",
        "pmod(near, 4) + 1 AS quarter",
    )
    stored_df = quarterly_table.look_up(lookup_keys_df).where(
        F.col("year").isin(get_distinct_years(lookup_keys_df))
    )
    combined_df = (
        stored_df.withColumn("changed", F.lit(False))
        .select(deltas_df.columns)
        .union(deltas_df)
    )
    return _build_upsert_rows(
        _aggregate_quarters(combined_df.repartition(*get_series_key(combined_df)))
    )


def _build_upsert_rows(quarterly_df: DataFrame) -> DataFrame:
    """Return each ``changed`` quarter and the next with QoQ growth, tombstoning empty quarters."""
    year = F.col("year")
    quarter = F.col("quarter")
    total = F.col("registrations")
    is_empty = F.col(SOURCE_ROWS) == 0
    keys = get_series_key(quarterly_df)
    index = F.col("quarter_index")
    lag_cols = {
        "registrations_last_quarter": previous_period_value(
            "registrations", keys, index
        ),
        "follows_change": previous_period_value("changed", keys, index),
    }
    output_cols = {
        "year_quarter": format_quarter(year, quarter),
        "qoq_growth_pct": growth_pct(total, F.col("registrations_last_quarter")),
        TOMBSTONE_COLUMN: is_empty,
    }
    base_cols = {
        "quarter_index": year * 4 + quarter,
        "registrations": F.when(~is_empty, total),
    }
    affected_df = (
        quarterly_df.withColumns(base_cols)
        .withColumns(lag_cols)
        .where("changed OR follows_change")
    )
    return affected_df.withColumns(output_cols).drop(
        "quarter_index", "changed", "follows_change"
    )
