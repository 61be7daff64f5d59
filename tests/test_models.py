import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from motortally.models import file_types, forecast, seasons, typos, unreported
from motortally.queries import models
from motortally.queries.common_sql import COUNT_GROWTH_CTES, SERIES_KEY_SQL
from motortally.queries.models_sql import ESTIMATE_UNREPORTED_MONTHS
from motortally.sources.inputs import read_input
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    get_shuffle_stats,
    run_duckdb_query,
)
from tests.odd_tables import make_count_row, day, make_df, make_timestamp

MODEL_QUERIES = [
    models.forecast_registrations,
    models.classify_unknown_files,
    models.cluster_seasonal_profiles,
    models.flag_mistyped_counts,
]


def totals_by_series(data_dir):
    sql = f"WITH {COUNT_GROWTH_CTES} SELECT {SERIES_KEY_SQL}, month_start, registrations FROM months"
    totals = {}
    for *series, month, total in run_duckdb_query(data_dir, sql):
        totals.setdefault(tuple(series), {})[month] = total
    return totals


def within_cluster_sse(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(spark, empty_dir, odd_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.isEmpty()
    assert result_df.dtypes == query(spark, odd_dir).dtypes


def test_estimates_match_reference_sql_without_broadcast(spark, odd_dir):
    counts_df = read_input(spark, odd_dir, "monthly_counts")
    estimates_df = unreported.estimate_unreported_months(
        counts_df, max_broadcast_months=0
    )
    assert_matches_sql(estimates_df, odd_dir, ESTIMATE_UNREPORTED_MONTHS)


def test_forecasts_beat_both_baselines_on_held_out_months(spark, sample_dir):
    totals = totals_by_series(sample_dir)
    trailing_months = [day(2023 + (month < 3), month) for month in range(1, 13)]
    expected = [
        (*series, day(2024, month), monthly_totals.get(day(2024, month)))
        for series, monthly_totals in totals.items()
        if all(monthly_totals.get(month, 0) > 0 for month in trailing_months)
        for month in range(3, 9)
    ]
    forecasts = collect_sorted_rows(models.forecast_registrations(spark, sample_dir))
    assert [(*row[:4], row[5]) for row in forecasts] == sort_rows(expected)

    errors = []
    for *series, month, predicted, actual in forecasts:
        assert 0 <= predicted < math.inf
        monthly_totals = totals[tuple(series)]
        baselines = [
            monthly_totals[month.replace(year=2023)],
            np.mean([monthly_totals[m] for m in trailing_months]),
        ]
        if actual and actual > 0:
            errors.append(abs(np.log1p([predicted, *baselines]) - np.log1p(actual)))
    model_error, *baseline_errors = np.mean(errors, axis=0)
    assert len(errors) >= 500 and model_error < min(baseline_errors)

    counts_df = read_input(spark, sample_dir, "monthly_counts")
    metrics = forecast.compute_forecast_errors(
        forecast.forecast_series(counts_df, day(2024, 2))
    ).first()
    assert tuple(metrics) == pytest.approx((len(errors), model_error, *baseline_errors))


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    counts_df = read_input(spark, sample_dir, "monthly_counts")
    cutoff = day(2022, 9)
    with_future, without_future = (
        collect_sorted_rows(forecast.forecast_series(df, cutoff).drop("actual"))
        for df in (counts_df, counts_df.where(F.col("month_start") <= cutoff))
    )
    assert with_future
    assert_same_rows(with_future, without_future)


def test_sparse_year_contributes_to_seasonality(spark):
    flat_rows = [make_count_row(day(2023, month), 100) for month in range(1, 13)]
    sparse_rows = [make_count_row(day(2020, 1), 400), make_count_row(day(2020, 2), 25)]
    counts_df = make_df(spark, "monthly_counts", flat_rows + sparse_rows)
    forecasts_df = forecast.forecast_series(counts_df, day(2023, 12))
    january, february, march = [
        row[1] for row in collect_sorted_rows(forecasts_df, "month_start", "forecast")
    ][:3]
    assert january > 101 and february < 99 and march == pytest.approx(100)


def test_classifies_every_file_outside_training_set(spark, data_dir):
    scored_files_sql = """
        SELECT file_id, vehicle_type, count(*) FROM monthly_counts GROUP BY ALL
        HAVING vehicle_type NOT IN ('2W', '3W', '4W') OR max(received_at) >= '2024-01-01'
    """
    actual = collect_sorted_rows(models.classify_unknown_files(spark, data_dir))
    assert [row[:3] for row in actual] == sort_rows(
        run_duckdb_query(data_dir, scored_files_sql)
    )
    assert all(
        predicted in ("2W", "3W", "4W") and 0 <= probability <= 1
        for *_, predicted, probability in actual
    )


def test_classifier_is_accurate_on_held_out_files(spark, sample_dir):
    predictions_df = models.classify_unknown_files(spark, sample_dir)
    is_correct = [
        row[1] == row[3]
        for row in collect_sorted_rows(predictions_df)
        if row[1] != "Unknown"
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.9
    metrics = file_types.compute_holdout_accuracy(predictions_df).first()
    assert tuple(metrics) == pytest.approx((len(is_correct), np.mean(is_correct)))


def test_prediction_depends_on_file_contents_not_label(spark):
    def make_file_rows(file_id, vehicle_type, year, *makers):
        return [
            make_count_row(
                None, 1, m, file_id, make_timestamp(year), vehicle_type=vehicle_type
            )
            for m in makers
        ]

    rows = make_file_rows(1, "2W", 2023, "BIKE", "BIKE", None) + make_file_rows(
        2, "4W", 2023, "CAR", "CAR"
    )
    rows += make_file_rows(3, "2W", 2024, "CAR") + make_file_rows(
        4, "Unknown", 2020, "CAR"
    )
    rows += make_file_rows(5, "3W", 2024, "NEW")
    actual = collect_sorted_rows(
        file_types.classify_files(make_df(spark, "monthly_counts", rows), day(2024, 1))
    )
    assert [(row[0], row[3]) for row in actual] == [(3, "4W"), (4, "4W"), (5, "2W")]
    assert actual[0][4] == actual[1][4]


def test_seasonal_cluster_sse_is_close_to_best_kmeans_restart(spark, sample_dir):
    expected = {}
    for series, totals in totals_by_series(sample_dir).items():
        by_month = [
            [t for d, t in totals.items() if d.month == m and t > 0]
            for m in range(1, 13)
        ]
        if all(by_month):
            means = np.array([np.mean(values) for values in by_month])
            expected[series] = means / means.sum()
    actual = collect_sorted_rows(models.cluster_seasonal_profiles(spark, sample_dir))
    assert [row[:3] for row in actual] == sorted(expected)
    points = np.array([row[3] for row in actual])
    labels = np.array([row[4] for row in actual])
    assert np.allclose(points, [expected[row[:3]] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert np.allclose(
        [row[5] for row in actual], ((points - means[labels]) ** 2).sum(axis=1)
    )

    costs, rng = [], np.random.default_rng(0)
    for _ in range(40):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(25):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [
                    points[assignments == label].mean(axis=0)
                    for label in set(assignments)
                ]
            )
        costs.append(within_cluster_sse(points, assignments))
    assert within_cluster_sse(points, labels) <= 1.05 * min(costs)


def clustered(spark, points):
    profiles_df = make_df(
        spark, "id INT, profile ARRAY<DOUBLE>", list(enumerate(points.tolist()))
    )
    return np.array(
        [row[2] for row in collect_sorted_rows(seasons.cluster_profiles(profiles_df))]
    )


def test_clustering_matches_brute_force_optimum_on_small_input(spark):
    points = np.random.default_rng(2).dirichlet(np.ones(12), 7)
    best_sse = min(
        within_cluster_sse(points, np.array([0, *rest]))
        for rest in product(range(4), repeat=6)
    )
    assert within_cluster_sse(points, clustered(spark, points)) == pytest.approx(
        best_sse
    )


def test_outlier_profiles_get_separate_clusters(spark):
    inliers = np.random.default_rng(4).dirichlet(np.full(12, 1e6), 5000)
    labels = clustered(spark, np.vstack([np.eye(12)[:3], inliers]))
    assert len(set(labels[:4])) == 4 and len(set(labels[3:])) == 1


def test_fewer_distinct_profiles_than_clusters(spark):
    labels = clustered(spark, np.eye(12)[[0, 0, 0, 5, 5]])
    assert labels.tolist() in ([0, 0, 0, 1, 1], [1, 1, 1, 0, 0])


def test_flags_tenfold_typos_but_not_seasonal_peaks_or_large_offices(spark):
    rng = random.Random(8)
    typo_factors = {(3, 2): 10, (40, 7): 0.1, (17, 10): 10}
    rows = [
        make_count_row(day(2023, 1), count, "LONE") for count in (5, 5000, 0, -4, None)
    ]
    for office, month in product(range(1, 61), range(1, 13)):
        baseline = 30 * office * (6 if month == 10 else 1) * rng.uniform(0.85, 1.15)
        count = round(baseline * typo_factors.get((office, month), 1))
        rows.append(make_count_row(day(2023, month), count, office_id=office))
    flagged_df = typos.flag_mistyped_counts(make_df(spark, "monthly_counts", rows))
    actual = collect_sorted_rows(flagged_df, "office_id", "month_start", "ratio")
    ratios = {(office, month.month): ratio for office, month, ratio in actual}
    assert ratios == pytest.approx(typo_factors, rel=0.4)


def test_scores_short_histories_and_logs_counts_without_history(spark, caplog):
    counts = {"SHORT": [50, 52, 49, 5100], "LONE": [9000]}
    rows = [
        make_count_row(day(2023, m), n, k)
        for k, ns in counts.items()
        for m, n in enumerate(ns, 1)
    ]
    with caplog.at_level("INFO", "motortally"):
        flagged_df = typos.flag_mistyped_counts(make_df(spark, "monthly_counts", rows))
    assert collect_sorted_rows(flagged_df, "registrations", "other_counts") == [
        (5100, 3)
    ]
    assert "counts_without_history=1" in caplog.text


def test_detects_most_injected_typos_with_few_false_positives(spark, sample_dir):
    counts_df = read_input(spark, sample_dir, "monthly_counts").dropna()
    # Inject synthetic typos: append a zero to about 1 in 200 of the counts that are at least 20.
    is_sampled = F.pmod(F.xxhash64("file_id", "manufacturer"), 200) == 0
    corrupted_df = counts_df.withColumn(
        "slip", is_sampled & (F.col("registrations") >= 20)
    ).withColumn("registrations", F.expr("if(slip, 10, 1) * registrations"))
    key_columns = ["file_id", "vehicle_category", "manufacturer", "registrations"]
    flagged = set(
        collect_sorted_rows(typos.flag_mistyped_counts(corrupted_df), *key_columns)
    )
    injected = set(collect_sorted_rows(corrupted_df.where("slip"), *key_columns))
    assert len(flagged & injected) > 0.7 * len(injected)
    assert len(flagged - injected) < 0.002 * counts_df.count()


def test_flags_same_counts_without_broadcast(spark, sample_dir, configure, monkeypatch):
    expected = collect_sorted_rows(models.flag_mistyped_counts(spark, sample_dir))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(typos, "MAX_BROADCAST_MOVEMENTS", 0)
    assert expected
    assert_same_rows(
        collect_sorted_rows(models.flag_mistyped_counts(spark, sample_dir)), expected
    )


def test_reshuffles_only_counts_of_suspect_offices(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(typos, "MAX_BROADCAST_MOVEMENTS", 0)
    # Inject one synthetic typo into otherwise constant counts.
    rows = [
        make_count_row(
            day(2023, month),
            5000 if (office, month) == (3, 2) else 500,
            office_id=office,
        )
        for office, month in product(range(60), range(1, 13))
    ]
    flagged_df = typos.flag_mistyped_counts(make_df(spark, "monthly_counts", rows))
    assert (
        max(
            count
            for columns, count in get_shuffle_stats(flagged_df)
            if "manufacturer" in columns
        )
        == 12
    )
    assert collect_sorted_rows(flagged_df, "office_id", "registrations") == [(3, 5000)]
