"""Assign rows to shards with hierarchical weighted rendezvous hashing, in native Spark expressions.

At each level (region, rack, shard), every child gets an exponentially distributed score from a
hash of the row key and the child's name, divided by its subtree weight. The lowest score is
selected (the straw buckets of Weil et al., "CRUSH", 2006). Selection probability is proportional
to weight, and a child's score is independent of its siblings. Changing weights therefore only
moves rows into or out of the affected subtrees, and the cost per row is the sum of the three
fan-outs rather than the number of shards.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.llm.corpus import nest_input_columns
from motortally.llm.ranks import rank_within_group
from motortally.llm.shingles import bind_once

_NODE_FIELDS = "name: STRING, weight: DOUBLE"
_SHARDS_SCHEMA = (
    f"ARRAY<STRUCT<{_NODE_FIELDS}, region: STRING, rack: STRING, shard: INT>>"
)
_RACKS_SCHEMA = f"ARRAY<STRUCT<{_NODE_FIELDS}, children: {_SHARDS_SCHEMA}>>"
_REGIONS_SCHEMA = f"ARRAY<STRUCT<{_NODE_FIELDS}, children: {_RACKS_SCHEMA}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. Weight 0 drains it. See ``add_shard`` for ``expansion``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0


def build_uniform_topology(
    num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Build equally weighted shards 0 to ``num_shards - 1``, filling racks and regions in order."""
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def add_shard(
    shards: Sequence[Shard], region: str, rack: str, weight: float = 1.0
) -> list[Shard]:
    """Return the topology with one more shard. Rows move only to the new shard.

    Simply increasing a region's weight would spread the rows it gains across all of its racks, so
    the added weight is scored as a separate top-level node: a new expansion of its region.
    """
    number = max(shard.number for shard in shards) + 1
    expansion = max(
        (shard.expansion + 1 for shard in shards if shard.region == region), default=0
    )
    return [*shards, Shard(number, region, rack, weight, expansion)]


def locate_shard(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the (``region``, ``rack``, ``shard``) struct for a key. Null is a valid key."""
    region = _select_by_rendezvous_hash(
        key,
        F.from_json(F.lit(json.dumps(_build_topology_tree(shards))), _REGIONS_SCHEMA),
    )
    rack = _select_by_rendezvous_hash(key, region["children"])
    return _select_by_rendezvous_hash(key, rack["children"]).dropFields(
        "name", "weight"
    )


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, replacing any that already exist.

    The shard depends only on the key and the topology, so rows with equal or null keys are
    co-located. Slots are consecutive from 0 within each shard, in a deterministic pseudo-random
    order, and duplicate rows get distinct slots. No task holds an entire shard.
    """
    output_cols = ("region", "rack", "shard", "slot")
    assigned_df = nest_input_columns(
        df, *output_cols, home=locate_shard(F.col(key), shards)
    )
    assigned_df = assigned_df.select(
        "row", "home.*", F.xxhash64(F.to_json("row")).alias("content")
    )
    ranked_df = rank_within_group(assigned_df, "shard", ["content"])
    return ranked_df.select(
        "row.*", "region", "rack", "shard", F.col("rank").alias("slot")
    )


def write_shards(
    df: DataFrame, shards: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``region=/rack=/shard=``. ``path`` must not already exist."""
    assign_shards(df, shards, key).write.partitionBy("region", "rack", "shard").parquet(
        path
    )


def _select_by_rendezvous_hash(key: Column, children: Column) -> Column:
    def compute_score(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1
        ) / float(2**53)
        return -F.ln(uniform) / child["weight"]

    def select_lowest_score(nodes: Column) -> Column:
        scores = F.transform(
            nodes, lambda node, index: F.struct(compute_score(node), index.alias("at"))
        )
        return F.get(nodes, F.array_min(scores)["at"])

    return bind_once(children, select_lowest_score)


def _build_topology_tree(shards: Sequence[Shard]) -> list[dict]:
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must be unique")
    active_shards = [shard for shard in shards if shard.weight > 0]
    if not active_shards or not all(0 <= shard.weight < math.inf for shard in shards):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    level_key_fns = [
        lambda s: f"{s.region}#{s.expansion}",
        lambda s: f"{s.region}/{s.rack}",
    ]
    return _build_subtrees(active_shards, level_key_fns)


def _build_subtrees(
    shards: Sequence[Shard], level_key_fns: Sequence[Callable[[Shard], str]]
) -> list[dict]:
    if not level_key_fns:
        return [
            dict(
                name=str(s.number),
                weight=s.weight,
                region=s.region,
                rack=s.rack,
                shard=s.number,
            )
            for s in shards
        ]
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[level_key_fns[0](shard)].append(shard)
    return [
        dict(
            name=name,
            weight=sum(s.weight for s in group),
            children=_build_subtrees(group, level_key_fns[1:]),
        )
        for name, group in shards_by_node.items()
    ]
