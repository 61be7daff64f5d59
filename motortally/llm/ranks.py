"""Distributed, gapless ranking within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motortally.llm.corpus import get_shuffle_partitions
from motortally.session import materialize

STRIPES_PER_PARTITION = 4
# A key is skewed if it has more than CROWD rows and more than 1 / MAX_CROWDS of all rows.
CROWD, MAX_CROWDS = 10_000, 4096


def rank_within_group(
    df: DataFrame, group_col: str, key_cols: Sequence[str], crowd: int = CROWD
) -> DataFrame:
    """Add a zero-based ``rank`` per non-null ``group_col``, ordered by a hash of ``key_cols``.

    Each group is split into stripes (hash ranges) by the leading bits of that hash. Rows are
    numbered within their stripe and offset by the sizes of the preceding stripes. This shuffles the
    rows once, spreads each group across all tasks, and keeps ranks independent of the stripe count.
    Rows with equal keys get consecutive ranks. Skewed keys rank last in their group and are also
    spread across all tasks. ``df`` is evaluated more than once and must be deterministic.
    """
    striped_df, stripe_counts = assign_stripes(df, group_col, key_cols, crowd)
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("stripe"))
    stripe_offsets = stripe_counts.select(
        "stripe", group_col, (running_total - F.col("count")).alias("first_rank")
    )
    row_number = F.row_number().over(
        Window.partitionBy("stripe", group_col).orderBy("draw", *key_cols)
    )
    return (
        striped_df.withColumn("rank", row_number - 1)
        .join(stripe_offsets, ["stripe", group_col])
        .select(*df.columns, (F.col("first_rank") + F.col("rank")).alias("rank"))
    )


def assign_stripes(
    df: DataFrame, group_col: str, key_cols: Sequence[str], crowd: int = CROWD
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with ``draw`` (key hash) and ``stripe``, and row counts by stripe and group."""
    stripe_bits = (STRIPES_PER_PARTITION * get_shuffle_partitions(df)).bit_length() - 1
    striped_df = df.withColumn("draw", F.xxhash64(F.lit("rank"), *key_cols))
    striped_df = striped_df.withColumn("stripe", F.shiftright("draw", 64 - stripe_bits))
    stripe_counts = materialize(striped_df.groupBy("stripe", group_col).count())
    skewed_hashes = _find_skewed_hashes(striped_df, stripe_counts, group_col, crowd)
    if not skewed_hashes:
        return striped_df, stripe_counts

    # Hashing cannot split equal keys, so salt them. Materialize so retries see the same salts.
    skew_index = F.array_position(
        F.lit(skewed_hashes).cast("array<long>"), F.col("draw")
    )
    salt = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - stripe_bits
    )
    stripe = F.when(
        skew_index > 0, F.shiftleft(skew_index, stripe_bits) + salt
    ).otherwise(F.col("stripe"))
    striped_df = materialize(striped_df.withColumn("stripe", stripe))
    return striped_df, striped_df.groupBy("stripe", group_col).count()


def _find_skewed_hashes(
    striped_df: DataFrame, stripe_counts: DataFrame, group_col: str, crowd: int
) -> list[int]:
    """Return the hashes of skewed keys, of which there are fewer than ``MAX_CROWDS``.

    ``striped_df`` is scanned only if a stripe is large enough to contain a skewed key.
    """
    total_rows, max_stripe_rows = stripe_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    threshold = max(crowd, total_rows // MAX_CROWDS)
    if max_stripe_rows <= threshold:
        return []
    skewed_df = (
        striped_df.groupBy(group_col, "draw").count().where(F.col("count") > threshold)
    )
    return sorted({row.draw for row in skewed_df.collect()})
