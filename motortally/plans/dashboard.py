"""Dashboard job: precompute each view's growth table, then serve selection queries from it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.operators import panels
from motortally.operators.growth import monthly_growth, quarterly_growth
from motortally.operators.rollups import build_year_rows
from motortally.operators.selections import (
    MONTHLY,
    QUARTERLY,
    VIEWS,
    Selection,
    apply_selection,
    filter_by_views,
    selection_to_df,
    view_sort_columns,
)
from motortally.operators.tallies import get_available_metrics
from motortally.plans.reporting import observe_counts
from motortally.session import (
    repartition_by_keys,
    materialize,
    run_concurrently,
    scratch_scope,
)
from motortally.sinks.clustered import MakerTable, cluster_by_maker
from motortally.sinks.table import Table


def compute_view_growth(
    facts: DataFrame, view: str, years: DataFrame | None = None
) -> DataFrame:
    """Compute a view's growth table from long-format facts.

    Yearly aggregates are repartitioned by manufacturer. That single shuffle is reused for the
    year-over-year comparison, the running aggregates and the clustering of the output table. The
    aggregates expand to at most one row per fact, so the fact count sets the partition count. Pass
    already repartitioned aggregates as ``years`` to avoid rescanning the facts.
    """
    if years is None:
        years = repartition_by_keys(
            build_year_rows(facts), ["manufacturer"], facts.count()
        )
    return {MONTHLY: monthly_growth, QUARTERLY: quarterly_growth}[view](years)


def view_table(spark: SparkSession, output: str, view: str) -> Table:
    """Return ``monthly_view`` or ``quarterly_view``, partitioned by year and clustered by maker."""
    return MakerTable(spark, f"{output}/{view.lower()}_view", "year")


def store_view(
    facts: DataFrame, output: str, view: str, years: DataFrame | None = None
) -> Table:
    clustered_df = cluster_by_maker(compute_view_growth(facts, view, years))
    return view_table(facts.sparkSession, output, view).replace(clustered_df)


def write_views(facts: DataFrame, output: str) -> dict[str, Table]:
    """Write both view tables from a single scan of the facts and return them keyed by view."""
    # This count is only used to size partitions, so overcounting on a stage retry is harmless.
    observed_df, get_input_counts = observe_counts(facts, size=F.count("*"))
    with scratch_scope():
        year_rows = materialize(build_year_rows(observed_df))
        years = repartition_by_keys(
            year_rows, ["manufacturer"], get_input_counts()["size"]
        )
        steps = [partial(store_view, facts, output, view, years) for view in VIEWS]
        return dict(zip(VIEWS, run_concurrently(facts.sparkSession, steps)))


def write_kpi_cube(facts: DataFrame, output: str) -> Table:
    """Write ``kpi_cube``, which serves the most common KPI tiles without running a Spark job."""
    cube = panels.kpi_cube(compute_view_growth(facts, MONTHLY))
    return Table(facts.sparkSession, f"{output}/kpi_cube").replace(cube)


def query_selections(
    growth_df: DataFrame, selections: DataFrame, view: str
) -> DataFrame:
    """Compute all panels for each selection of ``view``, as ``panel``, ``label`` and ``figure``.

    The panels are ``total``, ``avg_yoy``, ``avg_qoq``, ``trend``, ``top_yoy``, ``top_qoq`` and
    ``share``; the quarterly view has no YoY. Regardless of the number of selections, the growth
    table is aggregated once by manufacturer and once by period, then joined to the selections.
    """
    selections, (period, period_label) = filter_by_views(
        selections, view
    ), panels.trend_axis(view)
    maker_label = F.col("manufacturer")
    all_label = F.lit("all")
    makers_df = materialize(
        panels.aggregate_by_maker(growth_df.repartition("manufacturer"), selections)
    )
    metrics = get_available_metrics(makers_df)
    kpi_columns = {
        "total": "total_registrations",
        **{f"avg_{metric}": f"{metric}_mean" for metric in metrics},
    }
    panel_dfs = [
        _unpivot_panels(
            panels.compute_kpis(makers_df, selections), all_label, kpi_columns
        ),
        _unpivot_panels(
            panels.trend(growth_df, selections, period),
            period_label,
            {"trend": "registrations"},
        ),
        _unpivot_panels(
            panels.market_share(makers_df), maker_label, {"share": "share_pct"}
        ),
    ]
    for metric in metrics:
        panel_dfs.append(
            _unpivot_panels(
                panels.rank_makers(makers_df, metric),
                maker_label,
                {f"top_{metric}": f"{metric}_mean"},
            )
        )
    return reduce(lambda left, right: left.union(right), panel_dfs)


def query_views(
    growth_by_view: Mapping[str, DataFrame], selections: DataFrame
) -> DataFrame:
    """Run ``query_selections`` on each view's growth table and union the results."""
    results = [
        query_selections(growth_df, selections, view)
        for view, growth_df in growth_by_view.items()
    ]
    return reduce(lambda left, right: left.union(right), results)


def query_selection(growth_df: DataFrame, selection: Selection) -> DataFrame:
    """Compute all panels for one interactive selection, scanning only the years it covers."""
    return query_selections(
        *_prepare_single_selection(growth_df, selection), selection.view
    ).drop("selection_id")


def get_selection_kpis(growth_df: DataFrame, selection: Selection) -> DataFrame:
    """Return one row with a selection's total and mean growth, as numbers and display strings."""
    filtered_df, selections = _prepare_single_selection(growth_df, selection)
    return panels.compute_kpis(
        panels.aggregate_by_maker(filtered_df, selections), selections
    ).drop("selection_id")


def get_selection_details(growth_df: DataFrame, selection: Selection) -> DataFrame:
    """Return the growth rows that match a selection, in the view's sort order."""
    return apply_selection(growth_df, selection).orderBy(
        *view_sort_columns(growth_df, selection.view)
    )


def _prepare_single_selection(
    growth_df: DataFrame, selection: Selection
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match a selection, and a selections DataFrame that matches them all."""
    match_all_df = selection_to_df(growth_df.sparkSession, Selection(selection.view))
    return apply_selection(growth_df, selection), match_all_df


def _unpivot_panels(
    df: DataFrame, label: Column, columns_by_panel: dict[str, str]
) -> DataFrame:
    stack_args = [
        expr
        for panel, column in columns_by_panel.items()
        for expr in (F.lit(panel), label, F.expr(f"double({column})"))
    ]
    stack_expr = F.stack(F.lit(len(columns_by_panel)), *stack_args)
    return df.select("selection_id", stack_expr.alias("panel", "label", "figure"))
