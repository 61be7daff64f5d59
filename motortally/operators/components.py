"""Connected components of a graph, used to group transitively linked names.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n
nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.operators.joins import join_lookup
from motortally.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges with ``high`` > ``low``.

    The root is the component's smallest node and has no row of its own.
    """
    links = materialize(links.distinct())
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = (
        links.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    joined = join_lookup(links, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(links, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = links.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.where("unsettled").isEmpty()
