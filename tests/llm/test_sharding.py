from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from motortally.llm.queries import shard_placement
from motortally.llm.ranks import rank_within_group, assign_stripes
from motortally.llm.sharding import (
    Shard,
    add_shard,
    assign_shards,
    locate_shard,
    build_uniform_topology,
    write_shards,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import make_edge_case_rows

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *trees):
    shard_columns = [
        locate_shard(F.col("id"), tree)["shard"].alias(str(n))
        for n, tree in enumerate(trees)
    ]
    return collect_sorted_rows(
        spark.range(NUM_KEYS, numPartitions=2).select(shard_columns)
    )


def assert_contiguous_positions(pairs):
    sizes = Counter(group for group, _ in pairs)
    assert pairs == [
        (group, position) for group in sorted(sizes) for position in range(sizes[group])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        replace(shard, weight=shard.number % 4)
        for shard in build_uniform_topology(11, 2, 2)
    ]
    sizes = Counter(shard_id for (shard_id,) in collect_shard_assignments(spark, tree))
    total_weight = sum(s.weight for s in tree)
    for shard in tree:
        assert sizes[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.1
        )


def test_increasing_shard_weight_moves_rows_only_toward_its_branch(spark):
    tree = build_uniform_topology(40)
    reweighted_tree = [replace(tree[0], weight=3), *tree[1:]]
    moves = {
        (tree[a], tree[b])
        for a, b in collect_shard_assignments(spark, tree, reweighted_tree)
        if a != b
    }
    assert moves
    for source, target in moves:
        assert target.region == tree[0].region
        assert target.rack == tree[0].rack or source.region != target.region
        assert target == tree[0] or source.rack != target.rack


@pytest.mark.parametrize("count", [1, 7, 40])
def test_add_shard_moves_only_a_proportional_share_to_the_new_shard(spark, count):
    tree = build_uniform_topology(count)
    expanded_tree = add_shard(tree, "region-0", "rack-0")
    assignments = collect_shard_assignments(
        spark, tree, expanded_tree, add_shard(expanded_tree, "region-9", "rack-99")
    )
    assert all(b in (a, count) and c in (b, count + 1) for a, b, c in assignments)
    assert sum(a != b for a, b, _ in assignments) == pytest.approx(
        NUM_KEYS / (count + 1), rel=0.15
    )


def test_ranks_are_contiguous_and_independent_of_partitioning(spark, configure):
    df = spark.range(3000).withColumn("kind", F.greatest(F.col("id") % 9, F.lit(5)))
    ranked_rows = collect_sorted_rows(
        rank_within_group(df, "kind", ["id"]), "kind", "rank", "id"
    )
    assert_contiguous_positions([row[:2] for row in ranked_rows])
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(rank_within_group(df, "kind", ["id"]), "kind", "rank", "id")
        == ranked_rows
    )


def test_skewed_keys_are_spread_across_stripes_with_deterministic_ranks(
    spark, configure
):
    key = F.expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END")
    df = spark.range(6000).select(key.alias("key"), (F.col("id") % 2).alias("kind"))
    _, stripe_sizes_df = assign_stripes(df, "kind", ["key"], crowd=100)
    assert max(collect_sorted_rows(stripe_sizes_df, "count")) < (100,)
    ranked_rows = collect_sorted_rows(
        rank_within_group(df, "kind", ["key"], crowd=100), "kind", "rank", "key"
    )
    assert_contiguous_positions([row[:2] for row in ranked_rows])
    assert Counter((key, kind) for kind, _, key in ranked_rows) == Counter(
        collect_sorted_rows(df)
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    reranked_df = rank_within_group(df.coalesce(1), "kind", ["key"], crowd=100)
    assert collect_sorted_rows(reranked_df, "kind", "rank", "key") == ranked_rows


def test_hot_key_rows_get_contiguous_slots_on_one_shard(spark):
    df = spark.range(36_000).select(F.greatest("id", F.lit(12_000)).alias("doc_id"))
    assignments = collect_sorted_rows(
        assign_shards(df, build_uniform_topology(3)), "shard", "slot", "doc_id"
    )
    assert len(assignments) == 36_000
    assert_contiguous_positions([row[:2] for row in assignments])
    assert len({shard for shard, _, doc_id in assignments if doc_id == 12_000}) == 1


def test_query_avoids_python_udfs_and_assigns_contiguous_slots(spark, sample_dir):
    placement_df = shard_placement(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        placement_df
    ) and "SinglePartition" not in get_physical_plan(placement_df)
    rows = collect_sorted_rows(placement_df, "shard", "slot", "grown_shard")
    assert_contiguous_positions([row[:2] for row in rows])
    assert {new_shard for shard, _, new_shard in rows if new_shard != shard} == {40}


def test_write_shards_round_trips_edge_case_rows(spark, awkward, nothing, output):
    write_shards(awkward, build_uniform_topology(3), output)
    stored_df = spark.read.parquet(output)
    assert collect_sorted_rows(
        stored_df, "doc_id", "text", "rank"
    ) == collect_sorted_rows(awkward, "doc_id", "text", "rank")
    assert_contiguous_positions(collect_sorted_rows(stored_df, "shard", "slot"))
    assert len(set(collect_sorted_rows(stored_df, "doc_id", "shard"))) == len(
        {row[0] for row in make_edge_case_rows()}
    )
    assert assign_shards(nothing, build_uniform_topology(3)).count() == 0


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_topology(spark, tree):
    with pytest.raises(ValueError):
        locate_shard(F.lit(1), tree)


def test_placement_matches_reference_tree_traversal(spark):
    tree = [
        replace(shard, weight=1.0 + shard.number % 3)
        for shard in build_uniform_topology(45)
    ]
    levels = [
        lambda s: f"{s.region}#0",
        lambda s: f"{s.region}/{s.rack}",
        lambda s: str(s.number),
    ]

    def reference_locate_shard(key):
        seed, candidates = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42), tree
        for get_node_name in levels:
            scores = {}
            for name in set(map(get_node_name, candidates)):
                uniform = (
                    (xxhash.xxh64_intdigest(name.encode(), seed) >> 11) + 1
                ) / 2**53
                weight = sum(
                    shard.weight for shard in candidates if get_node_name(shard) == name
                )
                scores[name] = -math.log(uniform) / weight
            candidates = [
                shard
                for shard in candidates
                if get_node_name(shard) == min(scores, key=scores.get)
            ]
        return key, candidates[0].number

    placement_df = spark.range(500).select(
        "id", locate_shard(F.col("id"), tree)["shard"]
    )
    assert collect_sorted_rows(placement_df) == list(
        map(reference_locate_shard, range(500))
    )
