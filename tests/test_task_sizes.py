"""Test that dashboard queries scale the shuffle partition count with input rows, keeping task size bounded."""

import math
import re

import pytest

from motortally.queries import dashboard, dashboard_sql
from motortally.sources.inputs import read_input
from tests.compare import assert_matches_sql, get_physical_plan


@pytest.fixture
def check_tasks(spark, odd_dir, monkeypatch):
    row_count = read_input(spark, odd_dir, "monthly_counts").count()
    rows_per_task = max(1, row_count // (2 * spark.sparkContext.defaultParallelism + 1))
    monkeypatch.setattr(
        "motortally.session.ROWS_PER_TASK", rows_per_task, raising=False
    )

    def assert_partition_count_and_result(query_name):
        result_df = getattr(dashboard, query_name)(spark, odd_dir)
        partition_counts = re.findall(
            r"hashpartitioning\(manufacturer#\d+, (\d+)\)", get_physical_plan(result_df)
        )
        assert set(map(int, partition_counts)) == {math.ceil(row_count / rows_per_task)}
        assert_matches_sql(
            result_df, odd_dir, getattr(dashboard_sql, query_name.upper())
        )

    return assert_partition_count_and_result


def test_ranking_partitions_scale_with_row_count(check_tasks):
    check_tasks("top_makers_qoq")


@pytest.mark.parametrize("name", ["kpis_monthly", "market_share"])
def test_kpi_and_market_share_partitions_scale_with_row_count(check_tasks, name):
    check_tasks(name)
