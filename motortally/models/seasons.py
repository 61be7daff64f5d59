"""Cluster series by seasonal profile to distinguish seasonality from real change.

Runs k-means on all profiles. A single initialization can converge to a poor local optimum, so
many restarts run together: each iteration is one Spark aggregation over all unconverged restarts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.operators.rollups import build_year_rows
from motortally.schemas import get_series_key
from motortally.session import materialize

NUM_CLUSTERS = 4
NUM_RESTARTS = 30
# A restart converges once an iteration cuts its sum of squared distances by less than this ratio.
TOLERANCE = 0.002

_MONTH_INDICES = range(12)
_Centroids = list[list[float]]


class _Clustering(NamedTuple):
    """State of one restart: ``centres`` assign the profiles, and ``cost`` is based on ``means``."""

    centres: _Centroids
    means: _Centroids
    cost: float


def build_seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Return each series' monthly averages, normalized to sum to 1.

    Only series with a positive total for every calendar month are included.
    """
    keys = get_series_key(facts)
    mean_exprs = [
        f"avg(if(totals[{i}] > 0, totals[{i}], NULL))" for i in _MONTH_INDICES
    ]
    return (
        build_year_rows(facts)
        .groupBy(*keys)
        .agg(F.expr(f"array({', '.join(mean_exprs)})").alias("means"))
        .withColumn("whole", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x))
        .where("whole IS NOT NULL")
        .select(
            *keys,
            F.transform("means", lambda mean: mean / F.col("whole")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` and the ``squared_distance`` to that cluster's mean profile."""
    profiles = materialize(profiles)
    active = [
        _Clustering(centroids, centroids, math.inf)
        for centroids in _init_centroids(profiles, num_clusters, seed)
    ]
    if not active:
        return profiles.withColumns(
            {"cluster_id": F.lit(0), "squared_distance": F.lit(0.0)}
        )

    finished = []
    while active:
        updates, active = (
            zip(active, _advance(profiles, [run.means for run in active])),
            [],
        )
        for previous, current in updates:
            if len(current.means) < len(previous.means):
                finished.append(previous)
            elif current.cost >= previous.cost * (1 - TOLERANCE):
                finished.append(current)
            else:
                active.append(current)

    best = min(finished, key=lambda run: run.cost)
    return (
        _with_distances(profiles, [best.centres])
        .withColumn(
            "own_mean", _centroids_literal([best.means])[0][F.col("cluster_id")]
        )
        .withColumn("squared_distance", F.expr(_squared_distance_sql("own_mean")))
        .select(*profiles.columns, "cluster_id", "squared_distance")
    )


def _init_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[_Centroids]:
    """Initialize the centroids of every restart with k-means++.

    Profiles are sampled in proportion to their squared distance from the nearest chosen centroid.
    Maximizing weight divided by an exponential variate gives that sample with just an aggregation.
    """
    centroid_sets = [[] for _ in range(NUM_RESTARTS)]
    for centroid_index in range(num_clusters):
        row_hash = F.xxhash64(
            *profiles.columns, "start", F.lit(centroid_index), F.lit(seed)
        )
        exp_variate = -F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / float(2**52))
        priority = F.coalesce(F.array_min("distances"), F.lit(1.0)) / exp_variate
        sampled_rows = (
            _with_distances(profiles, centroid_sets)
            .groupBy("start")
            .agg(
                F.max(priority).alias("priority"),
                F.max_by("profile", priority).alias("profile"),
            )
            .where("priority > 0")
            .collect()
        )
        for row in sampled_rows:
            centroid_sets[row.start].append(row.profile)
    return [centroids for centroids in centroid_sets if centroids]


def _advance(
    profiles: DataFrame, centroid_sets: Sequence[_Centroids]
) -> list[_Clustering]:
    """Run one k-means iteration for every restart, dropping empty clusters."""
    means = ", ".join(f"avg(profile[{i}])" for i in _MONTH_INDICES)
    variance = " + ".join(f"var_pop(profile[{i}])" for i in _MONTH_INDICES)
    cluster_stats = (
        _with_distances(profiles, centroid_sets)
        .groupBy("start", "cluster_id")
        .agg(
            F.expr(f"array({means}) AS mean"),
            F.expr(f"count(*) * ({variance}) AS cost"),
        )
    )
    clusterings = []
    for restart, rows in groupby(
        sorted(cluster_stats.collect()), key=lambda row: row.start
    ):
        _, cluster_ids, means, costs = zip(*rows)
        clusterings.append(
            _Clustering(
                [centroid_sets[restart][n] for n in cluster_ids],
                list(means),
                sum(costs),
            )
        )
    return clusterings


def _with_distances(
    profiles: DataFrame, centroid_sets: Sequence[_Centroids]
) -> DataFrame:
    """Return one row per profile and restart, with ``distances`` and the nearest ``cluster_id``."""
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return (
        profiles.select(
            "*",
            F.posexplode(_centroids_literal(centroid_sets)).alias("start", "centres"),
        )
        .withColumn(
            "distances",
            F.expr(f"transform(centres, c -> {_squared_distance_sql('c')})"),
        )
        .withColumn("cluster_id", nearest.cast("int"))
    )


def _squared_distance_sql(centroid_col: str) -> str:
    return " + ".join(
        f"pow(profile[{i}] - {centroid_col}[{i}], 2)" for i in _MONTH_INDICES
    )


def _centroids_literal(centroid_sets: Sequence[_Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(centroid_sets)), "ARRAY<ARRAY<ARRAY<DOUBLE>>>")
