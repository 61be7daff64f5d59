"""Approximate Euclidean nearest-neighbour search using one-bit codes and their error bounds.

The cells of a ``VectorIndex`` are split into shards of bounded size, so a skewed cell spans many
shards. Queries are shuffled to shards, and each task holds one shard in memory while streaming its
queries in batches. It estimates all distances from the codes, then computes exact distances only
for candidates whose lower bound could still beat the query's k-th best.

1. Each query probes its *home shard*, one shard of its nearest cell. The k-th distance found there
   becomes its search radius (the ``reach`` column).
2. It then probes the remaining shards of the cells that intersect that radius. The geometric test
   is exact, so pruning the rest costs no recall. Well-clustered data allows more pruning.

In high dimensions the search radius intersects nearly every cell, although a neighbour rarely lies
directly across a cell boundary. A search can therefore prune cells whose boundary is further than
a fraction of the radius, the search *depth*. ``tune_search_depth`` estimates the depth needed for
a target recall.

A search collects neither queries nor vectors to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from motortally.llm.bit_codes import BinaryCodes, estimate_distances
from motortally.llm.vector_index import (
    Quantizer,
    VectorIndex,
    as_matrix,
    build_index_for_dimension,
    filter_valid_vectors,
)
from motortally.session import materialize

DEFAULT_K = 10
# Standard errors between an estimate and its lower bound. A vector exactly at the k-th distance
# is missed about once in 160 times, and nearer ones less often. Infinity makes the search exact.
CONFIDENCE = 2.5
# Target size of a shard's vectors as doubles. A task needs about four times this much memory.
SHARD_BYTES = 32 << 20
# Maximum number of queries sampled to tune the search depth.
DEPTH_SAMPLE_SIZE = 500

_PAIRS_PER_BATCH = 1 << 18
# Candidates per requested neighbour that are scored exactly first, to seed the pruning threshold.
_SEED_CANDIDATE_FACTOR = 3
# Floating-point tolerance for comparing a bound with a distance.
_TOLERANCE_FACTOR = 1 + 1e-6
_HITS_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"


class _CellShardLayout(NamedTuple):
    """Cell ``c`` has ``shards[c]`` shards, numbered from ``first_shard[c]``."""

    first_shard: np.ndarray
    shards: np.ndarray
    radius: np.ndarray


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = DEFAULT_K,
    confidence: float = CONFIDENCE,
    skip_own_id: bool = True,
    shard_bytes: int = SHARD_BYTES,
    depth: float = 1.0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact distance).
    ``queries`` needs ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the
    smaller id, and all candidates are returned if there are fewer than ``k``. A query is dropped if
    its id is null, or its vector is null, zero, non-finite or of a different dimension than the
    index. Queries are deduplicated by id, keeping the smallest vector; duplicate index rows are
    each returned. At a ``depth`` of 1, no cell that could contain a neighbour is pruned.
    """
    if not 0 < depth <= 1:
        raise ValueError("the depth must be above 0 and at most 1")
    if k < 1 or not confidence >= 0:
        raise ValueError(
            "k must be at least 1, and the confidence must not be negative"
        )
    quantizer = index.quantizer
    cells = _plan_cell_shards(index, shard_bytes)
    num_shards = int(cells.shards.sum())
    search = partial(
        _IndexShard, quantizer=quantizer, k=k, confidence=confidence, skip=skip_own_id
    )

    def probe_shards(query_df: DataFrame, at_home: bool) -> DataFrame:
        route = partial(
            _route_queries,
            quantizer=quantizer,
            cells=cells,
            at_home=at_home,
            depth=depth,
        )
        probes_df = query_df.mapInArrow(
            route, StructType([*query_df.schema]).add("shard", "integer")
        )
        combined_df = _assign_index_shards(index, cells).unionByName(
            probes_df, allowMissingColumns=True
        )
        # Index rows have a null reach, so they sort before the queries in each partition.
        partitioned_df = combined_df.repartitionById(
            max(num_shards, 1), "shard"
        ).sortWithinPartitions("reach")
        return partitioned_df.mapInArrow(
            partial(_search_shard, search=search), _HITS_SCHEMA
        )

    query_df = filter_valid_vectors(queries, quantizer.dimension)
    query_df = materialize(
        query_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    hits_df = probe_shards(query_df.withColumn("reach", F.lit(np.inf)), at_home=True)
    if num_shards > 1:
        hits_df = materialize(hits_df)
        search_radius = F.when(F.count("*") == k, F.max("score")).alias("reach")
        radii_df = hits_df.groupBy(F.col("query_id").alias("vec_id")).agg(search_radius)
        bounded_query_df = query_df.join(radii_df, "vec_id", "left").fillna(
            np.inf, ["reach"]
        )
        hits_df = hits_df.union(probe_shards(bounded_query_df, at_home=False))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def knn_self_join(
    embeddings: DataFrame, is_query: Column, k: int = DEFAULT_K
) -> DataFrame:
    """Index a table and run ``find_nearest_neighbours`` for the rows whose id matches ``is_query``.

    Distance is undefined across dimensions, so each query dimension is indexed and searched
    separately. An empty table, or a query that is the only vector of its dimension, yields no rows.
    """
    dims_df = filter_valid_vectors(embeddings).groupBy(
        F.size("vector").alias("dimension")
    )
    dims_df = dims_df.agg(
        F.count("*").alias("size"), F.bool_or(is_query).alias("is_asked")
    )
    query_dims = (
        dims_df.where("is_asked AND size > 1").select("dimension", "size").collect()
    )
    indexes = (
        build_index_for_dimension(embeddings, *row) for row in query_dims or [(1, 0)]
    )
    results = (
        find_nearest_neighbours(index, embeddings.where(is_query), k)
        for index in indexes
    )
    return reduce(lambda acc, df: acc.union(df), results)


def tune_search_depth(
    index: VectorIndex,
    queries: DataFrame,
    target_recall: float,
    k: int = DEFAULT_K,
    skip_own_id: bool = True,
    sample_size: int = DEPTH_SAMPLE_SIZE,
) -> float:
    """Estimate the depth at which the probed cells contain ``target_recall`` of the true neighbours.

    Runs an exact search for the ``sample_size`` valid queries with the smallest id hashes.
    Returns 1 if there are no queries or neighbours.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("the recall must be above 0 and at most 1")
    quantizer = index.quantizer
    sample_df = (
        filter_valid_vectors(queries, quantizer.dimension)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
    )
    sample_df = materialize(
        sample_df.groupBy("vec_id").agg(F.min("vector").alias("embedding"))
    )
    exact_df = materialize(
        find_nearest_neighbours(index, sample_df, k, np.inf, skip_own_id)
    )
    pairs_df = exact_df.join(index.rows.select("vec_id", "cell"), "vec_id")
    pairs_df = pairs_df.groupBy("query_id", "rank", "score").agg(
        F.min("cell").alias("cell")
    )
    pairs = pairs_df.toArrow()
    query_table = sample_df.toArrow().sort_by("vec_id")
    if not len(pairs):
        return 1.0

    query_idx = np.searchsorted(
        query_table["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    cell = pairs["cell"].to_numpy()
    search_radius = np.zeros(len(query_table))
    np.maximum.at(search_radius, query_idx, pairs["score"].to_numpy())
    sq_dists = quantizer.squared_distances(
        as_matrix(query_table["embedding"], quantizer.dimension)
    )
    nearest_cell = sq_dists.argmin(axis=1)[query_idx]
    centroid_dists = quantizer.gaps()
    excess = sq_dists[query_idx, cell] - sq_dists[query_idx, nearest_cell]
    max_excess = 2 * search_radius[query_idx] * centroid_dists[nearest_cell, cell]
    required_depths = np.divide(
        excess, max_excess, out=np.zeros(len(pairs)), where=max_excess > 0
    )
    return float(
        np.quantile(required_depths, target_recall, method="higher").clip(1e-9, 1)
    )


def recall(found_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of ``exact_df`` neighbours present in ``found_df``, or 1 if there are none.

    A search with infinite confidence returns the exact neighbours.
    """
    pairs_df = exact_df.select("query_id", "vec_id")
    num_expected = pairs_df.count()
    return (
        pairs_df.intersectAll(found_df.select(pairs_df.columns)).count() / num_expected
        if num_expected
        else 1.0
    )


def _plan_cell_shards(index: VectorIndex, shard_bytes: int) -> _CellShardLayout:
    """Compute the shard layout, collecting only one row per cell to the driver."""
    sizes, radius = np.zeros((2, len(index.quantizer.centres)))
    for cell, size, max_radius in (
        index.rows.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
    ):
        sizes[cell], radius[cell] = size, max_radius
    shard_counts = np.ceil(
        sizes * 8 * index.quantizer.rotation.shape[1] / shard_bytes
    ).astype(np.int32)
    return _CellShardLayout(
        lengths_to_offsets(shard_counts)[:-1].astype(np.int32), shard_counts, radius
    )


def _assign_index_shards(index: VectorIndex, cells: _CellShardLayout) -> DataFrame:
    first_shard, num_shards = (
        F.lit(values)[F.col("cell")] for values in (cells.first_shard, cells.shards)
    )
    return index.rows.withColumn(
        "shard", first_shard + F.pmod(F.hash("vec_id", "code"), num_shards)
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    quantizer: Quantizer,
    cells: _CellShardLayout,
    at_home: bool,
    depth: float,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard to probe: the home shard if ``at_home``, else the others."""
    chunk_size = max(
        _PAIRS_PER_BATCH // quantizer.dimension // max(int(cells.shards.sum()), 1), 1
    )
    centroid_dists = quantizer.gaps()
    for batch in batches:
        for start in range(0, len(batch) if cells.shards.any() else 0, chunk_size):
            queries = batch.slice(start, chunk_size)
            sq_dists = quantizer.squared_distances(
                as_matrix(queries["vector"], quantizer.dimension)
            )
            nearest_cell = np.where(cells.shards > 0, sq_dists, np.inf).argmin(axis=1)
            home_shard = (
                cells.first_shard[nearest_cell]
                + queries["vec_id"].to_numpy() % cells.shards[nearest_cell]
            )
            query_idx, shard = np.arange(len(queries)), home_shard
            if not at_home:
                search_radius = queries["reach"].to_numpy()[:, None]
                query_idx, cell = np.nonzero(
                    _should_probe_cells(
                        sq_dists, centroid_dists, cells.radius, search_radius, depth
                    )
                )
                shard = concat_ranges(cells.first_shard[cell], cells.shards[cell])
                query_idx = np.repeat(query_idx, cells.shards[cell])
                query_idx, shard = (
                    column[shard != home_shard[query_idx]]
                    for column in (query_idx, shard)
                )
            yield queries.take(query_idx).append_column(
                "shard", pa.array(shard, pa.int32())
            )


def _should_probe_cells(
    sq_dists: np.ndarray,
    centroid_dists: np.ndarray,
    cell_radius: np.ndarray,
    search_radius: np.ndarray,
    depth: float = 1.0,
) -> np.ndarray:
    """Return a query-by-cell mask of the cells to probe.

    The search radius must intersect both the cell's bounding ball and the cell's half-space, which
    is bounded by the hyperplane halfway between its centroid and the query's nearest centroid.
    """
    outside_ball = np.sqrt(sq_dists) > (search_radius + cell_radius) * _TOLERANCE_FACTOR
    min_sq_dist = sq_dists.min(axis=1, keepdims=True)
    centroid_dist = centroid_dists[sq_dists.argmin(axis=1)].clip(1e-300)
    outside_half_space = (
        sq_dists
        > (min_sq_dist + 2 * depth * search_radius * centroid_dist) * _TOLERANCE_FACTOR
    )
    return ~(outside_ball | outside_half_space)


def _search_shard(
    batches: Iterator[pa.RecordBatch], search: partial
) -> Iterator[pa.RecordBatch]:
    index_batches, shard = [], None
    for batch in batches:
        num_index_rows = batch["reach"].null_count
        index_batches += [batch.slice(0, num_index_rows)] if num_index_rows else []
        if num_index_rows < len(batch) and index_batches:
            shard = search(pa.Table.from_batches(index_batches))
            index_batches = []
        if shard:
            chunk_size = max(
                _PAIRS_PER_BATCH // max(len(shard.ids), shard.vectors.shape[1]), 1
            )
            for start in range(num_index_rows, len(batch), chunk_size):
                yield shard.nearest(batch.slice(start, chunk_size))


class _IndexShard:
    """An in-memory subset of one cell's index rows, sorted by id."""

    def __init__(
        self,
        rows: pa.Table,
        quantizer: Quantizer,
        k: int,
        confidence: float,
        skip: bool,
    ):
        self.k = k
        self.confidence = confidence
        self.skip_own_id = skip
        self.centre = quantizer.centres[rows["cell"][0].as_py()]
        self.rotation = quantizer.rotation
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors = as_matrix(rows["vector"], quantizer.dimension)
        words = to_flat_bytes(rows["code"])[0].view("<u8").reshape(len(rows), -1)
        codes = BinaryCodes(
            words, rows["radius"].to_numpy(), rows["alignment"].to_numpy().astype(float)
        )
        keep_idx = _limit_duplicate_vectors(ids, vectors, k)
        self.ids = ids[keep_idx]
        self.vectors = vectors[keep_idx]
        self.codes = codes.take(keep_idx)

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return up to k nearest neighbours in this shard within each query's search radius."""
        query_ids = queries["vec_id"].to_numpy()
        search_radius = queries["reach"].to_numpy()
        query_vectors = as_matrix(queries["vector"], self.vectors.shape[1])
        query_idx, row_idx = np.nonzero(
            self.shortlist(query_ids, query_vectors, search_radius)
        )
        scores = self._distances(query_vectors, query_idx, row_idx)
        order = np.lexsort((row_idx, scores, query_idx))
        query_idx = query_idx[order]
        row_idx = row_idx[order]
        scores = scores[order]
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        is_top_k = (ranks < self.k) & (scores <= search_radius[query_idx])
        columns = [
            query_ids[query_idx[is_top_k]],
            self.ids[row_idx[is_top_k]],
            scores[is_top_k],
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def shortlist(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        search_radius: np.ndarray,
    ) -> np.ndarray:
        """Return a query-by-row mask of the candidates that their lower bound does not rule out."""
        estimate, error = estimate_distances(
            query_vectors - self.centre, self.codes, self.rotation
        )
        is_self_match = (query_ids[:, None] == self.ids) & self.skip_own_id
        num_seeds = _SEED_CANDIDATE_FACTOR * self.k
        if num_seeds < len(self.ids):
            row_idx = np.argpartition(estimate, num_seeds, axis=1)[
                :, :num_seeds
            ].ravel()
            query_idx = np.repeat(np.arange(len(query_ids)), num_seeds)
            scores = np.where(
                is_self_match[query_idx, row_idx],
                np.inf,
                self._distances(query_vectors, query_idx, row_idx),
            )
            search_radius = np.minimum(
                search_radius, np.sort(scores.reshape(-1, num_seeds))[:, self.k - 1]
            )
        if np.isinf(self.confidence):
            return ~is_self_match
        return (
            ~(
                estimate - self.confidence * error
                > _TOLERANCE_FACTOR * search_radius[:, None] ** 2
            )
            & ~is_self_match
        )

    def _distances(
        self, query_vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        sq_dists = np.empty(len(query_idx))
        chunk_size = _PAIRS_PER_BATCH // query_vectors.shape[1]
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            sq_dists[chunk] = np.square(
                query_vectors[query_idx[chunk]] - self.vectors[row_idx[chunk]]
            ).sum(1)
        return np.sqrt(sq_dists)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices to keep: those of the k + 1 smallest ids per distinct vector.

    The remaining duplicates can never be in any query's top k.
    """
    vector_keys = vectors.view(f"V{vectors.strides[0]}").ravel()
    order = np.argsort(vector_keys, kind="stable")
    group_starts = find_run_starts(vector_keys[order])
    id_run_numbers = lengths_to_offsets(ids[order][1:] != ids[order][:-1])
    dense_ranks = id_run_numbers - np.repeat(
        id_run_numbers[group_starts], np.diff(np.append(group_starts, len(ids)))
    )
    return np.sort(order[dense_ranks <= k])
