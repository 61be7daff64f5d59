"""Helpers for joining large DataFrames to lookup tables when the join keys are skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At this row count, a table with a few numeric columns takes about 20 MB.
MAX_BROADCAST_ROWS = 500_000
# Maximum Bloom filter size in 64-bit words. Two million keys give a 3% false positive rate.
SIEVE_WORDS = 1 << 18


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, an aggregate with one row per key.

    The lookup is broadcast only if the caller has measured it to be ``small`` or Spark chooses to.
    Otherwise adaptive query execution (AQE) splits skewed partitions across tasks. AQE can only do
    so when both sides of the join read directly from a shuffle, whereas an aggregate would reuse
    its existing partitioning. The lookup is therefore first repartitioned by a hash of its key.
    """
    if small:
        return rows.join(F.broadcast(lookup), on, how)
    keys = [on] if isinstance(on, str) else on
    return rows.join(lookup.repartition(F.xxhash64(*keys)), on, how)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, on: str | list[str]
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter of the keys in ``wanted``, without shuffling ``rows``.

    All matching rows are kept, plus a few false positives. Use this to reduce the input of a
    selective exact join. Each key sets three bits in one word of the filter, whose size is bounded
    regardless of the number of keys.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = [
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions
    ]
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = wanted.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
