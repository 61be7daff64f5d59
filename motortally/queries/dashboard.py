"""Dashboard panel queries over ``monthly_counts``, for each selection in ``view_selections``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motortally.operators import panels, selections
from motortally.operators.market import MARKET_MAKER_KEY
from motortally.operators.rollups import (
    filter_complete_facts,
    explode_months,
    build_year_rows,
)
from motortally.operators.running import build_prefix_sums, aggregate_selections
from motortally.operators.selections import (
    MONTHLY,
    QUARTERLY,
    VIEWS,
    join_selections,
    filter_by_views,
)
from motortally.plans.dashboard import (
    query_selections,
    write_kpi_cube,
    store_view,
    write_views,
    compute_view_growth,
)
from motortally.plans.live_dashboard import LiveDashboard
from motortally.plans.reports import publish_reports
from motortally.session import repartition_by_keys, create_temp_folder
from motortally.sources.inputs import read_input


def dashboard_monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs, trend, YoY and QoQ rankings and market share for each monthly selection."""
    return _build_dashboard_view(spark, data_dir, MONTHLY)


def dashboard_quarterly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs, trend, QoQ ranking and market share for each quarterly selection."""
    return _build_dashboard_view(spark, data_dir, QUARTERLY)


def dashboard_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both growth tables once, replay the selections in order, and return the response log."""
    tables = write_views(_counts(spark, data_dir), create_temp_folder(spark, "session"))
    with LiveDashboard(
        {view: table.read() for view, table in tables.items()}
    ) as dashboard:
        dashboard.overview()
        return dashboard.replay(_read_selections(spark, data_dir, *VIEWS))


def export_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each selection's panels and detail rows to workbooks and return read-back counts."""
    output_dir = create_temp_folder(spark, "reports")
    growth_by_view = {
        view: store_view(_counts(spark, data_dir), output_dir, view).read()
        for view in VIEWS
    }
    return publish_reports(
        growth_by_view, _read_selections(spark, data_dir, *VIEWS), output_dir
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle types and manufacturers available as filter values."""
    return selections.filter_options(filter_complete_facts(_counts(spark, data_dir)))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest selectable month and year."""
    return selections.get_period_bounds(filter_complete_facts(_counts(spark, data_dir)))


def monthly_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for each monthly selection."""
    return _join_view_selections(spark, data_dir, MONTHLY).drop(
        "year", "month", "quarter", "year_quarter"
    )


def quarterly_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for each quarterly selection."""
    return _join_view_selections(spark, data_dir, QUARTERLY)


def kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each monthly selection. A quarter's QoQ counts once per matched month."""
    return _compute_kpis(spark, data_dir, MONTHLY)


def kpis_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each quarterly selection."""
    return _compute_kpis(spark, data_dir, QUARTERLY)


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per month and vehicle type, for each monthly selection."""
    selections_df = _read_selections(spark, data_dir, MONTHLY)
    return panels.trend(
        _aggregate_maker_totals(spark, data_dir), selections_df, "month_start"
    )


def trend_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per quarter and vehicle type, for each quarterly selection."""
    return panels.trend(*_view(spark, data_dir, QUARTERLY), "year_quarter")


def top_makers_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 manufacturers by mean YoY growth for each monthly selection."""
    return panels.rank_makers(
        panels.aggregate_by_maker(*_view(spark, data_dir, MONTHLY)), "yoy"
    )


def top_makers_qoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 manufacturers by mean QoQ growth per selection, at its view's grain."""
    monthly_df, quarterly_df = (
        panels.aggregate_by_maker(*_view(spark, data_dir, view)) for view in VIEWS
    )
    return panels.rank_makers(
        monthly_df.select(quarterly_df.columns).union(quarterly_df), "qoq"
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's share of the filtered registrations for each selection."""
    selections_df = _read_selections(spark, data_dir, *VIEWS)
    return panels.market_share(
        panels.aggregate_by_maker(
            _aggregate_maker_totals(spark, data_dir), selections_df
        )
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPI cube over vehicle type, manufacturer and year."""
    return write_kpi_cube(
        _counts(spark, data_dir), create_temp_folder(spark, "cube")
    ).read()


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monthly_counts")


def _read_selections(spark: SparkSession, data_dir: str, *views: str) -> DataFrame:
    return filter_by_views(read_input(spark, data_dir, "view_selections"), *views)


def _view(spark: SparkSession, data_dir: str, view: str) -> tuple[DataFrame, DataFrame]:
    """Return the growth table and the selections for a view."""
    return compute_view_growth(_counts(spark, data_dir), view), _read_selections(
        spark, data_dir, view
    )


def _join_view_selections(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return join_selections(*_view(spark, data_dir, view))


def _aggregate_maker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate monthly totals across categories, for panels that do not need growth."""
    counts_df = _counts(spark, data_dir)
    year_rows_df = build_year_rows(filter_complete_facts(counts_df), MARKET_MAKER_KEY)
    return explode_months(
        repartition_by_keys(year_rows_df, ["manufacturer"], counts_df.count())
    ).drop("totals")


def _compute_kpis(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    growth_df, selections_df = _view(spark, data_dir, view)
    return panels.compute_kpis(
        aggregate_selections(build_prefix_sums(growth_df), selections_df), selections_df
    )


def _build_dashboard_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    growth_df = store_view(
        _counts(spark, data_dir), create_temp_folder(spark, "dashboard"), view
    ).read()
    return query_selections(growth_df, _read_selections(spark, data_dir, view), view)
