"""Test the query plan properties that determine whether a query scales to 1000x the data."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from motortally.operators import joins
from motortally.operators.cleaning import get_rejected_rows
from motortally.operators.columns import infer_column_roles
from motortally.operators.growth import get_revised_months
from motortally.operators.numbering import with_row_number
from motortally.operators.versions import resolve_versions
from motortally.queries import (
    cleaning,
    dashboard,
    dashboard_sql,
    late_files,
    late_files_sql,
    models,
    series,
    yearly,
)
from motortally.session import materialize
from motortally.sinks.workbooks import write_workbooks
from motortally.sources.inputs import read_input
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_LIMITS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}
LAZY_QUERIES = [
    query
    for module in (series, dashboard)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith(
        ("_", "dashboard_", "filter_options", "kpi_cube", "export_")
    )
]


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df, "simple").split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one ``file_id`` accounts for a third of the rows."""
    return spark.range(0, 60_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, 0, id % 2000)").alias("file_id"),
        F.expr("TIMESTAMP_NTZ '2024-01-01'").alias("received_at"),
        F.md5(F.col("id").cast("string")).alias("payload"),
    )


@pytest.mark.parametrize("query", [*LAZY_QUERIES, yearly.type_summary])
def test_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, odd_dir, configure, query
):
    configure(NO_BROADCAST)
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)
    assert "SinglePartition" not in plan or "Window" not in plan


@pytest.mark.parametrize(
    "query",
    [
        series.office_growth_against_market,
        series.market_share_by_quarter,
        series.growth_contributions,
        series.approx_leading_makers,
        dashboard.top_makers_qoq,
        dashboard.market_share,
    ],
)
def test_branching_plans_scan_counts_once(spark, odd_dir, query):
    scans = re.findall(
        r"FileScan parquet \[[^]]*month_start", get_final_plan(query(spark, odd_dir))
    )
    assert len(scans) == 1


def test_scans_push_down_filters_and_prune_columns(spark, odd_dir):
    growth_plan = get_physical_plan(series.yoy_growth(spark, odd_dir))
    assert "IsNotNull(manufacturer)" in growth_plan and "received_at" not in growth_plan
    assert "remarks" not in get_physical_plan(
        cleaning.merge_duplicate_rows(spark, odd_dir)
    )
    assert "jan" not in get_physical_plan(yearly.growth_profile(spark, odd_dir))


def test_growth_metrics_use_two_shuffles_and_one_window(spark, odd_dir):
    plan = get_physical_plan(series.signed_growth(spark, odd_dir), "simple")
    assert (plan.count("Exchange"), plan.count("Window"), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_rankings_apply_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 15, Partial" in get_physical_plan(
        dashboard.top_makers_yoy(spark, odd_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        yearly.top_makers(spark, odd_dir)
    )


def test_selections_match_reference_sql_without_broadcast(spark, odd_dir, configure):
    configure(NO_BROADCAST)
    assert_matches_sql(
        dashboard.market_share(spark, odd_dir), odd_dir, dashboard_sql.MARKET_SHARE
    )


def test_join_to_own_aggregate_uses_skew_join(skewed, configure):
    configure(SMALL_SKEW_LIMITS)
    joined_df = joins.join_lookup(skewed, skewed.groupBy("file_id").count(), "file_id")
    assert "skew=true" in get_final_plan(joined_df)


def test_resolve_versions_uses_skew_join(skewed, configure):
    configure(SMALL_SKEW_LIMITS)
    assert "skew=true" in get_final_plan(
        resolve_versions(skewed, skewed.where("file_id < 900")).kept
    )


@pytest.mark.parametrize(
    "name", ["upsert_resent_files", "refresh_growth_after_late_files"]
)
def test_late_file_queries_match_reference_sql_without_broadcast(
    spark, data_dir, configure, name
):
    configure(NO_BROADCAST)
    result_df = getattr(late_files, name)(spark, data_dir)
    assert_matches_sql(result_df, data_dir, getattr(late_files_sql, name.upper()))


def test_file_classification_is_unchanged_without_broadcast(spark, odd_dir, configure):
    expected = collect_sorted_rows(models.classify_unknown_files(spark, odd_dir))
    configure(NO_BROADCAST)
    assert_same_rows(
        collect_sorted_rows(models.classify_unknown_files(spark, odd_dir)), expected
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    combined_df = read_input(spark, odd_dir, "combined_rows")
    with mock.patch(
        "motortally.plans.late_files.materialize", wraps=materialize
    ) as materialize_spy:
        changes_df = late_files.refresh_growth_after_late_files(spark, odd_dir)
    for df in (
        get_rejected_rows(combined_df, infer_column_roles(combined_df)),
        yearly.top_makers(spark, odd_dir),
        *[call.args[0] for call in materialize_spy.call_args_list],
        changes_df,
        get_revised_months(materialize(materialize_spy.call_args.args[0])),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_skewed_workbook_group_is_split_across_tasks(skewed, configure, tmp_path):
    configure(SMALL_SKEW_LIMITS)
    assert (
        write_workbooks(skewed.where("file_id = 0"), str(tmp_path), "Rows", ["file_id"])
        > 1
    )


def test_row_numbers_are_contiguous_across_range_partitions(skewed, configure):
    configure(
        {**SMALL_SKEW_LIMITS, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = with_row_number(skewed, ["file_id", "payload"])
    assert len(numbered_df.inputFiles()) > 32
    row_numbers = [
        row[2] for row in collect_sorted_rows(numbered_df, "file_id", "payload", "s_no")
    ]
    assert row_numbers == list(range(1, 60_001))
