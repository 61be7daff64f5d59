"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Bit i of a fingerprint is set if it is set in more than half of the text's shingle hashes (Charikar
2002). Text is split on ASCII whitespace with A-Z lowercased, and each shingle is hashed as the
XXH64 of its space-joined words. A text shorter than the shingle size is a single shingle. A null
text or one with no words has fingerprint 0 and is matched like any other.

To find fingerprints within Hamming distance d, each is split into only d // 2 + 1 segments, so at
least one segment of a matching pair differs by at most one bit. Each segment is indexed once per
bit with that bit as a wildcard, equal variants are joined, and the full distance is verified.
These long segments produce far fewer false-positive candidates than the d + 1 short segments that
exact matching would require.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from motortally.llm.corpus import nest_input_columns, select_id_and_text, row_key
from motortally.operators.components import connected_components
from motortally.operators.joins import join_lookup
from motortally.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Skew threshold: segment buckets with more fingerprints than this are not compared pairwise.
CROWD = 256

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text, reinterpreted as a signed long."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        results = [
            _compute_fingerprints(text_slice, shingle_size)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(results))

    return fingerprint_udf(F.coalesce(text, F.lit("")))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Rows
    with a null id are matched like any other; a group with only null ids has a null component id.
    """
    grouped_df = _assign_components(documents_df, shingle_size, max_distance)
    component_ids_df = grouped_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(grouped_df, component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all of its columns unchanged.

    The row with the smallest id is kept (nulls last), with ties broken by a row hash. Rows with
    the same id and text are deduplicated map-side, before any text is shuffled.
    """
    grouped_df = _assign_components(documents_df, shingle_size, max_distance)
    representatives_df = grouped_df.groupBy("root").agg(
        F.min(_dedup_sort_key(F.col("doc_key"))).alias("precedence")
    )
    rows_df = nest_input_columns(documents_df, precedence=_dedup_sort_key(row_key()))
    if not grouped_df.groupBy("doc_id", "doc_key").count().where("count > 1").isEmpty():
        tiebreak_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        rows_df = rows_df.groupBy("precedence").agg(
            F.min_by("row", tiebreak_hash).alias("row")
        )
    return rows_df.join(
        representatives_df.select("precedence"), "precedence", "left_semi"
    ).select("row.*")


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = CROWD
) -> DataFrame:
    """Return all (``high``, ``low``) pairs of distinct fingerprints within ``max_distance`` bits.

    A pair may appear more than once. ``crowd`` is the skew threshold and only affects the query
    plan: ``fingerprint`` values in a skewed segment bucket are matched through their common
    Hamming neighbours, whose number is bounded.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the distance must be from 0 to 4 bits")
    segments_df = _explode_segments(
        fingerprints_df.select("fingerprint").distinct(), max_distance // 2 + 1
    )
    skewed_keys_df = (
        segments_df.groupBy("segment", "bits").count().where(F.col("count") > crowd)
    )
    segments_df = materialize(
        join_lookup(segments_df, skewed_keys_df, ["segment", "bits"], "left")
    )
    unskewed_df = segments_df.where("count IS NULL")
    skewed_df = segments_df.where("count IS NOT NULL")
    pairs_df = _match_segment_variants(unskewed_df, segments_df)
    if not skewed_df.isEmpty():
        pairs_df = pairs_df.union(_match_segment_variants(skewed_df, unskewed_df))
        pairs_df = pairs_df.union(_match_by_bit_flips(skewed_df, max_distance))
    hamming_distance = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return pairs_df.where(hamming_distance.between(1, max_distance)).select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )


def _assign_components(
    documents_df: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and ``root``, the smallest fingerprint in its component.

    The graph is built on distinct fingerprints, so exact duplicates collapse into a single node.
    """
    fingerprint = simhash(F.col("text"), shingle_size).alias("fingerprint")
    texts_df = select_id_and_text(documents_df)
    fingerprints_df = materialize(
        texts_df.select("doc_id", row_key().alias("doc_key"), fingerprint)
    )
    roots_df = connected_components(
        find_near_duplicate_pairs(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    root = F.coalesce("root", "fingerprint")
    return fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", root
    )


def _dedup_sort_key(doc_key: Column) -> Column:
    """Build the sort key for rows within a group.

    It includes the id because a hash alone would collide across billions of rows.
    """
    doc_id = F.col("doc_id").cast("long")
    fields = {
        "nameless": doc_id.isNull(),
        "doc_id": F.zeroifnull(doc_id),
        "doc_key": doc_key,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _explode_segments(fingerprints_df: DataFrame, count: int) -> DataFrame:
    def extract_segment(index: int) -> Column:
        start_bit = 64 * index // count
        end_bit = 64 * (index + 1) // count
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - end_bit), 64 - end_bit + start_bit
        )
        width = F.lit(end_bit - start_bit).alias("width")
        return F.struct(F.lit(index).alias("segment"), bits.alias("bits"), width)

    return fingerprints_df.select(
        "fingerprint", F.inline(F.array(*map(extract_segment, range(count))))
    )


def _match_segment_variants(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Find pairs with a segment that is equal or differs in a single bit that is set on the left.

    The value of the masked bit determines which side of the join emits a variant. Equal segments
    therefore match only once, on the variant without a wildcard, instead of on every variant.
    """

    def explode_variants(
        segments_df: DataFrame, masked_bit_value: int, output_col: str
    ) -> DataFrame:
        masked_segment = F.expr(
            "if(wildcard < 0, bits, bits & ~shiftleft(1L, wildcard))"
        )
        return (
            segments_df.withColumn(
                "wildcard", F.explode(F.sequence(F.lit(-1), F.col("width") - 1))
            )
            .where(
                f"wildcard < 0 OR (shiftright(bits, wildcard) & 1) = {masked_bit_value}"
            )
            .select(F.xxhash64("segment", "wildcard", masked_segment), "fingerprint")
            .toDF("variant", output_col)
        )

    return _shuffle_join(
        explode_variants(left_df, 1, "one"),
        explode_variants(right_df, 0, "other"),
        "variant",
    )


def _match_by_bit_flips(skewed_df: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs with a meet-in-the-middle join: each side flips up to half of the allowed bits."""
    fingerprints_df = skewed_df.select("fingerprint").distinct()

    def explode_neighbours(radius: int, output_col: str) -> DataFrame:
        flips = [
            bits for size in range(radius + 1) for bits in combinations(range(64), size)
        ]
        masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
        exploded_df = fingerprints_df.toDF(output_col).withColumn(
            "mask", F.explode(F.lit(masks.view(np.int64)))
        )
        return exploded_df.select(
            F.col(output_col).bitwiseXOR(F.col("mask")).alias("middle"), output_col
        )

    left_radius = max_distance // 2
    pairs_df = _shuffle_join(
        explode_neighbours(left_radius, "one"),
        explode_neighbours(max_distance - left_radius, "other"),
        "middle",
    )
    return pairs_df.where(F.col("one") < F.col("other"))


def _shuffle_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Sort-merge join two exploded DataFrames and drop the join key.

    Spark estimates each side's size from its source file before the explode, so without the hint
    it would broadcast a table that is a hundred times larger than estimated.
    """
    return left_df.join(right_df.hint("merge"), key).drop(key)


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_size + 1, 1)
    )
    shingle_lengths = np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
    flat_words = words.values.take(
        concat_ranges(
            concat_ranges(words.offsets[:-1], shingle_counts), shingle_lengths
        )
    )
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(shingle_lengths), flat_words
    )
    shingles = pc.binary_join(word_lists, pa.scalar(b" ")).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
