"""Fuzzy matching of manufacturer names, so spelling variants do not split a series or its share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from motortally.functions.text import WHITE_SPACE, trimmed
from motortally.operators.components import connected_components
from motortally.operators.joins import join_lookup
from motortally.operators.market import with_share
from motortally.operators.rollups import filter_complete_facts
from motortally.session import materialize


def normalize_name(name: Column) -> Column:
    """Normalize a name to upper-case Unicode NFC, trim it and collapse internal whitespace."""
    return F.regexp_replace(
        trimmed(_normalize_nfc_upper(name)), f"[{WHITE_SPACE}]+", " "
    )


def group_spellings(facts: DataFrame) -> DataFrame:
    """Return each distinct manufacturer with its group's standard name, size and registrations.

    Two names share an edge if their normalized forms are within Levenshtein distance 1, and each
    connected component is a group. The standard name is the member with the most rows; ties go to
    the name that sorts first.
    """
    name_stats = materialize(
        facts.where("manufacturer IS NOT NULL")
        .groupBy("manufacturer")
        .agg(
            F.count("*").alias("uses"),
            F.zeroifnull(F.sum("registrations")).alias("volume"),
        )
        .withColumn("plain", normalize_name(F.col("manufacturer")))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = name_stats.groupBy("plain").agg(F.min("node").alias("node"))
    group_lookup = nodes.join(
        connected_components(find_one_edit_edges(nodes)), "node", "left"
    ).select("plain", F.coalesce("root", "node").alias("group_id"))
    members = materialize(
        join_lookup(name_stats, group_lookup, "plain").drop("plain", "node")
    )
    most_frequent = F.min(F.struct((-F.col("uses")).alias("rarity"), "manufacturer"))
    groups = members.groupBy("group_id").agg(
        most_frequent["manufacturer"].alias("standard_name"),
        F.count("*").alias("group_size"),
        F.sum("volume").alias("group_registrations"),
    )
    return join_lookup(members, groups, "group_id").select(
        "manufacturer", "standard_name", "group_size", "group_registrations"
    )


def compute_share_by_standard_name(facts: DataFrame, spellings: DataFrame) -> DataFrame:
    """Compute yearly market share per type, merging the variants found by ``group_spellings``.

    Facts are pre-aggregated by spelling, so the name lookup joins totals rather than raw rows.
    """
    market_keys = ["vehicle_type", "year"]
    total = F.zeroifnull(F.sum("registrations")).alias("registrations")
    facts_with_year = filter_complete_facts(facts).withColumn(
        "year", F.year("month_start")
    )
    spelling_totals = facts_with_year.groupBy(*market_keys, "manufacturer").agg(total)
    maker_totals = (
        spelling_totals.join(
            spellings.select("manufacturer", "standard_name"), "manufacturer"
        )
        .groupBy(*market_keys, "standard_name")
        .agg(F.count("*").alias("spellings"), total)
    )
    return with_share(materialize(maker_totals), market_keys)


def find_one_edit_edges(nodes: DataFrame) -> DataFrame:
    """Return edges (``high``, ``low``) connecting all distinct ``plain`` strings one edit apart.

    Each string is split into a prefix and a suffix at every character boundary and around every
    character. Two strings are one edit apart if and only if they share a split, which avoids
    pairwise comparison: each is linked to the minimum ``node`` with that split. Strings sharing a
    split differ in one character, so the alphabet size bounds each window partition.
    """
    min_node = F.min("node").over(Window.partitionBy("first_half", "second_half"))
    return (
        _compute_split_hashes(nodes)
        .select("node", min_node)
        .toDF("high", "low")
        .where("high > low")
    )


def _compute_split_hashes(nodes: DataFrame) -> DataFrame:
    """Compute both halves of a 128-bit hash per split of each ``node``, in time linear in length.

    Each character is hashed with its position, counted from the start in a prefix and from the end
    in a suffix. A split's hash is the XOR of these, so it can be derived from the previous split's
    hash by updating one character.
    """
    characters = F.array_append(F.regexp_extract_all("plain", F.lit("(?s)."), 0), "")
    nodes_with_length = nodes.repartition("node").withColumn("size", F.length("plain"))
    chars_df = nodes_with_length.select(
        "node", "size", F.posexplode(characters).alias("place", "character")
    )
    node_window = Window.partitionBy("node").orderBy("place")
    running_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_hashes, deletion_hashes = [], []
    for hash_col in ("first_half", "second_half"):
        prefix_hash = F.xxhash64(F.lit(hash_col), "place", "character")
        suffix_hash = F.xxhash64(
            F.lit(hash_col), F.col("place") - F.col("size") - 1, "character"
        )
        delta = prefix_hash.bitwiseXOR(suffix_hash)
        rolling_hash = (
            F.bit_xor(suffix_hash)
            .over(full_window)
            .bitwiseXOR(F.bit_xor(delta).over(running_window))
        )
        chars_df = chars_df.withColumn(hash_col, rolling_hash)
        boundary_hashes.append(F.col(hash_col).bitwiseXOR(delta).alias(hash_col))
        deletion_hashes.append(F.col(hash_col).bitwiseXOR(prefix_hash).alias(hash_col))
    split_count = F.when(F.col("place") < F.col("size"), 2).otherwise(1)
    splits = F.slice(
        F.array(F.struct(*boundary_hashes), F.struct(*deletion_hashes)), 1, split_count
    )
    return chars_df.select("node", F.inline(splits))


@F.pandas_udf(StringType())
def _normalize_nfc_upper(names: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalization. This UDF runs per distinct name, not per row.
    return names.str.normalize("NFC").str.upper()
