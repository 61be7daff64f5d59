"""Incremental updates of the facts and growth tables from late-arriving and re-sent files.

Cost scales with the size of the delivery, not of the tables. The jobs read only the affected files
and series, and write only the new file versions and revised months. Each table is committed
atomically, and the jobs are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.operators.growth import (
    build_before_after_totals,
    get_growth_changes,
    monthly_growth,
    get_revised_months,
    get_years_to_recompute,
)
from motortally.operators.revisions import build_revision_history
from motortally.operators.rollups import SOURCE_ROWS, build_year_rows_with_counts
from motortally.operators.versions import (
    get_latest_versions,
    filter_to_delivered_files,
    resolve_versions,
)
from motortally.schemas import order_keys_finest_first, get_series_key
from motortally.session import materialize
from motortally.sinks.revised import TOMBSTONE_COLUMN, UpsertTable
from motortally.sinks.table import BUCKET_COLUMN, Table, hash_bucket

# Target rows per hash bucket, and the minimum number of buckets.
ROWS_PER_BUCKET = 50_000_000
MIN_BUCKETS = 4


class IncompleteDeliveryError(RuntimeError):
    """Raised when an interrupted run has left the growth and facts tables out of sync."""


def choose_bucket_count(facts: DataFrame) -> int:
    return max(MIN_BUCKETS, facts.count() // ROWS_PER_BUCKET)


def facts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the facts table, which is upserted by file. Each file maps to a single bucket."""
    return UpsertTable(spark, f"{output}/facts", BUCKET_COLUMN)


def current_growth_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the monthly growth table for the stored facts, with ``source_rows`` per month."""
    return UpsertTable(spark, f"{output}/current_growth", "year")


def write_facts(
    facts: DataFrame, output: str, num_buckets: int | None = None
) -> UpsertTable:
    """Write each file's latest version, so that later deliveries affect only their own files."""
    num_buckets = num_buckets or choose_bucket_count(facts)
    table = facts_table(facts.sparkSession, output)
    bucketed_df = _with_bucket(get_latest_versions(facts), num_buckets).hint(
        "rebalance", BUCKET_COLUMN
    )
    return table.replace(bucketed_df, [BUCKET_COLUMN, "file_id"], buckets=num_buckets)


def read_facts(table: UpsertTable) -> DataFrame:
    return table.read().drop(BUCKET_COLUMN)


def upsert_files(table: UpsertTable, resent: DataFrame, **metadata) -> UpsertTable:
    """Upsert the delivered files, fully replacing older versions and inserting new files."""
    accepted_df = resolve_versions(
        *align_with_stored_versions(table, resent)
    ).accepted.hint("rebalance", BUCKET_COLUMN)
    table.revise(accepted_df.sortWithinPartitions(BUCKET_COLUMN, "file_id"), **metadata)
    return table


def align_with_stored_versions(
    table: UpsertTable, resent: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored versions of the delivered files, and the delivery with the same schema."""
    resent = _with_bucket(resent, table.notes()["buckets"])
    bucket_ids = [
        bucket for (bucket,) in table.layers.partitions_of(resent.select(BUCKET_COLUMN))
    ]
    return (
        filter_to_delivered_files(
            table.read().where(F.col(BUCKET_COLUMN).isin(bucket_ids)), resent
        ),
        resent,
    )


def write_current_growth(facts: DataFrame, output: str) -> UpsertTable:
    """Write ``current_growth``, the table that ``refresh_growth`` updates incrementally."""
    monthly_df = monthly_growth(
        build_year_rows_with_counts(facts.withColumn(SOURCE_ROWS, F.lit(1)))
    )
    monthly_df = monthly_df.withColumn(SOURCE_ROWS, F.expr(f"{SOURCE_ROWS}[month - 1]"))
    keys = ["year", *order_keys_finest_first(get_series_key(facts)), "month"]
    return current_growth_table(facts.sparkSession, output).replace(monthly_df, keys)


def refresh_growth(
    table: UpsertTable, loaded: DataFrame, resent: DataFrame, resuming: bool = False
) -> DataFrame:
    """Apply ``resent`` to the table written by ``write_current_growth`` and return the changes.

    Only accepted and retracted rows are aggregated and added to the stored totals, so ``loaded``
    only needs to contain the files in ``resent``. Each changed count writes at most seven rows.
    The delta is committed with a digest so that it is not applied twice. When ``resuming``, any
    delivery other than the last one applied raises ``IncompleteDeliveryError``.
    """
    delta_df = materialize(resolve_versions(loaded, resent).difference)
    digest_expr = F.sum(F.xxhash64(*delta_df.columns).cast("decimal(38, 0)")).cast(
        "string"
    )
    delivery_digest, changed_years = delta_df.agg(
        digest_expr, F.collect_set(F.year("month_start"))
    ).first()
    if table.notes().get("delivery") == delivery_digest:
        changed_years = []
    elif resuming:
        raise IncompleteDeliveryError(
            f"a run on {table.path} was stopped; repeat it with its own input"
        )
    affected_years, required_years = get_years_to_recompute(changed_years)

    year = F.col("year")
    sign = F.col("sign")
    series_key = list(get_series_key(loaded))
    signed_df = delta_df.withColumns(
        {"registrations": sign * F.col("registrations"), SOURCE_ROWS: sign}
    )
    stored_df = table.read().where(year.isin(required_years))
    stored_df = stored_df.join(
        delta_df.select(series_key).distinct(), series_key, "left_semi"
    )
    before_after_df = build_before_after_totals(
        build_year_rows_with_counts(stored_df), build_year_rows_with_counts(signed_df)
    )
    before_after_df = materialize(
        before_after_df.where(year.isin(affected_years) & F.col("revised"))
    )
    if not before_after_df.isEmpty():
        updates_df = get_revised_months(before_after_df).withColumn(
            TOMBSTONE_COLUMN, F.isnull("registrations")
        )
        table.revise(updates_df, delivery=delivery_digest)
    return get_growth_changes(before_after_df)


def run_initial_load(facts: DataFrame, output: str) -> None:
    """Write ``facts`` and ``current_growth``, which ``apply_late_files`` keeps up to date."""
    write_current_growth(read_facts(write_facts(facts, output)), output)


def apply_late_files(resent: DataFrame, output: str) -> DataFrame:
    """Apply one delivery to both tables from ``run_initial_load`` and return the changed months.

    Growth is updated first because its delta is computed against the pre-delivery facts. If the
    job is interrupted, rerun it with the same delivery. Until both tables have it, any other
    delivery raises ``IncompleteDeliveryError``, since its delta would be based on stale facts.
    """
    spark = resent.sparkSession
    facts = facts_table(spark, output)
    growth = current_growth_table(spark, output)
    resuming = growth.notes().get("delivery") != facts.notes().get("delivery")
    changes = refresh_growth(
        growth, *align_with_stored_versions(facts, resent), resuming
    )
    upsert_files(facts, resent, delivery=growth.notes().get("delivery"))
    return changes


def history_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/growth_history")


def write_history(loaded: DataFrame, resent: DataFrame, output: str) -> Table:
    """Write ``growth_history``, which ``get_snapshot_as_of`` uses for point-in-time queries."""
    return history_table(loaded.sparkSession, output).replace(
        build_revision_history(loaded, resent)
    )


def _with_bucket(facts: DataFrame, num_buckets: int) -> DataFrame:
    return facts.select("*", hash_bucket(["file_id"], num_buckets))
