"""Row numbering and top-N ranking without shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motortally.session import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits,
# and the partition ID in the upper bits.
_INDEX_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "s_no"
) -> DataFrame:
    """Add a consecutive 1-based row number ordered by ``order_by``, which must be a unique key.

    Rows are materialized with their index within each range partition, so losing an executor cannot
    renumber them. Only one count per partition is collected, to compute the partition offsets.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    return indexed_df.withColumn(
        output_col,
        _partition_offset(indexed_df, partition_id, F.count("*")) + row_index,
    )


def with_first_serial(groups_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``first_serial``, the 1-based starting row number of each group of ``size`` rows.

    This is a running sum in ``order_by`` order within each range partition, plus its offset.
    """
    partitioned_df = (
        materialize(groups_df)
        .orderBy(*order_by)
        .withColumn("range_no", F.spark_partition_id())
    )
    partitioned_df = materialize(partitioned_df)
    size = F.zeroifnull("size")
    preceding_rows = (
        F.sum(size).over(Window.partitionBy("range_no").orderBy(*order_by)) - size
    )
    offset = _partition_offset(partitioned_df, F.col("range_no"), F.sum(size))
    return partitioned_df.withColumn("first_serial", offset + preceding_rows).drop(
        "range_no"
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with their 1-based rank in ``place``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_n_rows_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the window group limit before the shuffle, so even a large group shuffles only
    ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def _partition_offset(df: DataFrame, partition_id: Column, size_agg: Column) -> Column:
    sizes = dict(df.groupBy(partition_id).agg(size_agg).collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return F.expr("array(" + ", ".join(f"{offset}L" for offset in offsets) + ")")[
        partition_id
    ]
