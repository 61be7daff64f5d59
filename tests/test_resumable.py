import pytest
from pyspark.sql import functions as F

from motortally.operators.selections import MONTHLY, VIEWS
from motortally.plans.growth import growth_table
from motortally.plans.resumable import run_stages
from tests.compare import collect_sorted_rows
from tests.odd_tables import make_df
from tests.stops import Stopped, stop_before_commit

TABLES = ["cleaned", "monthly_growth", "quarterly_growth"]


def make_combined_df(spark, count_2023="3"):
    rows = [
        (1, 2, "1", "A", None, "GOODS", "32", None, "2W", 2022, 4),
        (2, 2, "1", "A", None, "GOODS", count_2023, None, "2W", 2023, 4),
    ]
    return make_df(spark, "combined_rows", rows)


def get_april_growth(spark, output):
    return (
        growth_table(spark, output, MONTHLY)
        .read()
        .agg(F.max("yoy_growth_pct"))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("stopped", "rebuilt"),
    [("cleaned", TABLES), ("quarterly_growth", ["quarterly_growth"])],
)
def test_restart_rebuilds_only_uncommitted_tables(spark, output, stopped, rebuilt):
    with stop_before_commit(stopped), pytest.raises(Stopped):
        run_stages(make_combined_df(spark), output, "monday")
    assert run_stages(make_combined_df(spark), output, "monday") == [
        f"{output}/{n}" for n in rebuilt
    ]
    assert run_stages(make_combined_df(spark), output, "monday") == []
    assert get_april_growth(spark, output) == 90.62
    assert [
        len(collect_sorted_rows(growth_table(spark, output, view).read()))
        for view in VIEWS
    ] == [24, 8]


def test_new_run_does_not_reuse_tables_from_previous_run(spark, output):
    run_stages(make_combined_df(spark), output, "monday")
    assert len(run_stages(make_combined_df(spark, "48"), output, "tuesday")) == len(
        TABLES
    )
    assert get_april_growth(spark, output) == 50.0
