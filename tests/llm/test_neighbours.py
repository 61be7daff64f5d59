from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from motortally.llm import neighbours
from motortally.llm.bit_codes import encode, estimate_distances, random_rotation
from motortally.llm.neighbours import (
    CONFIDENCE,
    tune_search_depth,
    find_nearest_neighbours,
    knn_self_join,
    recall,
)
from motortally.llm.queries import nearest_vectors
from motortally.llm.queries_sql import EXACT_NEAREST_VECTORS
from motortally.llm.vector_index import Quantizer, build_index, load_index, save_index
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import run_corpus_query, make_df

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def make_embeddings_df(spark, matrix, first_id=0):
    return make_df(spark, enumerate(matrix.tolist(), first_id), VECTORS_SCHEMA)


def clustered(n_rows, dimension, n_clusters):
    rng = np.random.default_rng(n_rows)
    centroids = 100 + 4 * rng.standard_normal((n_clusters, dimension))
    points = centroids[rng.integers(n_clusters, size=n_rows)] + rng.standard_normal(
        (n_rows, dimension)
    )
    return points.astype(np.float32).astype(float)


def brute_force_knn(matrix, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[query_id]).sum(axis=1))
        ranked_ids = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize("dimension", [3, 64, 200])
def test_distance_estimates_are_unbiased_and_within_error_bound(dimension):
    rng, errors = np.random.default_rng(0), []
    # Use highly anisotropic data so the sign bits are only informative after the rotation.
    vectors, queries = np.split(rng.exponential(size=(220, dimension)) ** 3, [200])
    exact_sq_distances = np.square(queries[:, None] - vectors).sum(axis=2)
    for seed in range(60):
        rotation = random_rotation(dimension, seed)
        codes = encode(vectors, rotation)
        estimate, error = estimate_distances(queries, codes, rotation)
        errors.append((estimate - exact_sq_distances) / error)
    assert codes.words.nbytes == 200 * 8 * math.ceil(dimension / 64)
    assert abs(np.mean(errors)) < 0.1 and np.mean(np.array(errors) > CONFIDENCE) < 0.01


@pytest.mark.parametrize("clusters", [1, 12])
def test_recall_across_multiple_cells_and_shards(spark, clusters):
    matrix = clustered(6000, 48, clusters)
    vectors_df = make_embeddings_df(spark, matrix)
    index = build_index(vectors_df, cell_rows=1000)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    assert index.rows.count() == 6000 and len(index.quantizer.centres) == 6
    exact_df = find_nearest_neighbours(
        index, queries_df, confidence=math.inf, shard_bytes=500_000
    ).cache()
    assert_same_rows(
        collect_sorted_rows(exact_df), brute_force_knn(matrix, range(0, 6000, 50))
    )
    assert (
        recall(
            find_nearest_neighbours(index, queries_df, shard_bytes=500_000), exact_df
        )
        >= 0.99
    )
    exact_df.unpersist()


def test_distance_bounds_prune_rerank_candidates_and_probed_cells(spark):
    matrix = clustered(4000, 256, 8)
    index = build_index(make_embeddings_df(spark, matrix))
    shard = neighbours._IndexShard(
        index.rows.toArrow(), index.quantizer, 10, CONFIDENCE, True
    )
    candidate_mask = shard.shortlist(np.arange(40), matrix[:40], np.full(40, np.inf))
    hits = [
        candidate_mask[query_id, vec_id]
        for query_id, _, vec_id, _ in brute_force_knn(matrix, range(40))
    ]
    assert np.mean(hits) >= 0.99 and candidate_mask.mean() < 0.15

    centroids = np.array([[0.0], [10.0], [30.0]])
    centroid_distances = np.abs(centroids - centroids.T)
    sq_distances = np.square(np.array([[1.0], [4.0]]) - centroids.T)
    probe_mask = neighbours._should_probe_cells(
        sq_distances, centroid_distances, np.array([5, 9, 9]), np.array([[3.9], [1.0]])
    )
    assert probe_mask.tolist() == [[True, False, False], [True, True, False]]


def test_tuned_depth_prunes_most_cells_and_keeps_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(1)
    # Unclustered points in a 10-dimensional subspace of the 48-dimensional space.
    matrix = rng.standard_normal((4000, 10)) @ rng.standard_normal((10, 48))
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_embeddings_df(spark, matrix)
    index = build_index(vectors_df, cell_rows=170)
    depth = tune_search_depth(index, vectors_df.where("vec_id % 20 = 1"), 0.93)
    result_df = find_nearest_neighbours(
        index, vectors_df.where("vec_id % 20 = 0"), depth=depth
    )
    expected = list(brute_force_knn(matrix, range(0, 4000, 20)))
    hits = set(collect_sorted_rows(result_df, "query_id", "vec_id")) & {
        (row[0], row[2]) for row in expected
    }
    assert len(hits) >= 0.92 * len(expected)

    sq_distances = index.quantizer.squared_distances(matrix[::20])
    cell_radius = np.inf
    kth_distances = np.array([[score] for _, rank, _, score in expected if rank == 10])
    tuned_probes, full_depth_probes = (
        neighbours._should_probe_cells(
            sq_distances,
            index.quantizer.gaps(),
            cell_radius,
            kth_distances,
            search_depth,
        ).sum()
        for search_depth in (depth, 1.0)
    )
    assert tuned_probes < full_depth_probes / 2


def test_skewed_cell_is_split_across_shards_and_ties_break_by_id(spark):
    matrix = clustered(1500, 16, 3)
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, matrix)
    index = build_index(vectors_df, cell_rows=500)
    sharded_df = neighbours._assign_index_shards(
        index, neighbours._plan_cell_shards(index, 150_000)
    )
    assert max(collect_sorted_rows(sharded_df.groupBy("shard").count(), "count")) < (
        400,
    )
    result_df = find_nearest_neighbours(
        index, vectors_df.where("vec_id % 60 = 0"), shard_bytes=150_000
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_knn(matrix, range(0, 1500, 60))
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (-1, [1.0, 3e38]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
    ]
    rows += [(1, [1.0, -1.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    schema = VECTORS_SCHEMA + ", vector STRING, cell STRING, reach STRING, rank STRING"
    vectors_df = make_df(spark, [(*row, *"abcd") for row in rows], schema)
    index = build_index(vectors_df)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    actual = collect_sorted_rows(find_nearest_neighbours(index, vectors_df))
    assert {row[0] for row in actual} == {-1, 0, 1, 2}
    assert [row[1:] for row in actual if row[0] == 0] == [
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 2, 1.0),
        (4, -1, float(np.float32(3e38))),
    ]
    assert collect_sorted_rows(find_nearest_neighbours(index, empty_df)) == []
    assert tune_search_depth(index, empty_df, 0.9) == 1.0
    one_dim_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(find_nearest_neighbours(build_index(empty_df), one_dim_df))
        == []
    )


def test_loaded_index_supports_appends_and_external_queries(spark, output):
    matrix = clustered(300, 8, 2)
    save_index(
        build_index(make_embeddings_df(spark, matrix[:200]), cell_rows=100), output
    )
    index = load_index(spark, output).extended(
        make_embeddings_df(spark, matrix[200:], 200)
    )
    queries_df = make_df(
        spark, [(250, matrix[250].tolist())], "vec_id LONG, embedding ARRAY<DOUBLE>"
    )
    result_df = find_nearest_neighbours(index, queries_df, k=3, skip_own_id=False)
    other_neighbours = [
        (250, rank + 1, *rest) for _, rank, *rest in brute_force_knn(matrix, [250], 2)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df), [(250, 1, 250, 0.0), *other_neighbours]
    )


def test_query_has_high_recall_against_exact_sql(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    result_df = nearest_vectors(spark, larger_sample_dir)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_rows(result_df)
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in run_corpus_query(
            larger_sample_dir, EXACT_NEAREST_VECTORS
        )
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.98 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in matched_pairs
    )


@pytest.mark.parametrize("far", [1e10, 1e30])
def test_outliers_do_not_reduce_recall_for_other_vectors(spark, far):
    matrix = clustered(1200, 8, 1) - 100
    matrix[7::40] *= far
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_embeddings_df(spark, matrix)
    index = build_index(vectors_df, cell_rows=100)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    result_df = find_nearest_neighbours(
        index, queries_df, confidence=math.inf, shard_bytes=150_000
    )
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_knn(matrix, range(0, 1200, 20))
    )


def test_centroid_distances_keep_precision_for_widely_separated_clusters():
    points = np.random.default_rng(0).standard_normal((40, 5))
    points[::2] += 1e9
    sq_distances = Quantizer(points[:10], random_rotation(5, 0)).squared_distances(
        points
    )
    assert sq_distances == pytest.approx(
        np.square(points[:, None] - points[:10]).sum(axis=2), rel=1e-9
    )


def test_self_join_searches_vectors_of_same_dimension(spark):
    common_dim = clustered(40, 4, 1)
    rare_dim = clustered(5, 70, 1)
    is_query = F.col("vec_id") % 20 == 0
    unmatched_df = make_df(
        spark,
        [(200, [1.0] * 5000), (220, None), (301, [1.0]), (302, [2.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = (
        make_embeddings_df(spark, common_dim)
        .union(make_embeddings_df(spark, rare_dim, 100))
        .union(unmatched_df)
    )
    expected_rare_dim = [
        (100, rank, 100 + n, score)
        for _, rank, n, score in brute_force_knn(rare_dim, [0])
    ]
    result_df = knn_self_join(vectors_df.withColumn("size", F.lit(0)), is_query)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [*brute_force_knn(common_dim, [0, 20]), *expected_rare_dim],
    )
    assert collect_sorted_rows(knn_self_join(unmatched_df.limit(0), is_query)) == []
