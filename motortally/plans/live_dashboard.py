"""Interactive dashboard that loads the growth tables once and runs a query per filter change.

The growth rows and their prefix sums are cached on the executors, partitioned by manufacturer.
After that, queries do not read or write any table. If an executor is lost, Spark recomputes its
cached partitions from the stored tables.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motortally.functions.numbers import share_pct
from motortally.operators import panels
from motortally.operators.running import build_prefix_sums, aggregate_selection
from motortally.operators.selections import (
    MONTHLY,
    SELECTION_COLUMNS,
    Selection,
    apply_selection,
    filter_by_views,
    get_period_bounds,
    view_sort_columns,
)
from motortally.operators.tallies import (
    METRICS,
    mean_growth,
    merge_aggregate_exprs,
    get_available_metrics,
)
from motortally.plans.reporting import log_stage_metrics
from motortally.session import run_concurrently

_QUERY_LOG_SCHEMA = """
    selection_id LONG, request_no INT, detail_rows LONG, total_registrations {0}, yoy_mean DOUBLE,
    qoq_mean DOUBLE, trend_totals ARRAY<{0}>, top_yoy ARRAY<STRING>, top_qoq ARRAY<STRING>,
    leader STRING, leader_share_pct DOUBLE, answer_seconds DOUBLE
"""


@dataclass(frozen=True)
class SelectionResult:
    """The dashboard panels for one selection.

    Panels of bounded size are collected to the driver: ``tiles`` (total, means, their display
    strings, the detail row count, and the ``leader`` with its share), ``trend`` keyed by label, and
    ``rankings`` of (manufacturer, mean) per metric. ``shares`` and ``details`` grow with the data,
    so they are complete, sorted DataFrames over the cache that the caller can paginate or save.
    """

    tiles: Row
    trend: dict[str, float]
    rankings: dict[str, list[tuple[str, float]]]
    shares: DataFrame
    details: DataFrame
    seconds: float


class LiveDashboard:
    """A dashboard session over the ``growth`` tables, keyed by view. Use as a context manager."""

    def __init__(self, growth: Mapping[str, DataFrame]):
        self._spark = next(iter(growth.values())).sparkSession
        # Sorting narrows each batch's min/max range, so manufacturer filters prune most batches.
        self._growth = {
            view: df.repartition("manufacturer")
            .sortWithinPartitions("manufacturer")
            .persist()
            for view, df in growth.items()
        }
        self._running = {
            view: build_prefix_sums(df).persist() for view, df in self._growth.items()
        }
        run_concurrently(self._spark, [df.count for df in self._running.values()])

    def __enter__(self) -> LiveDashboard:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in (*self._running.values(), *self._growth.values()):
            df.unpersist()

    def choices(self, column: str) -> DataFrame:
        """Return the sorted distinct values for the ``vehicle_type`` or ``manufacturer`` filter."""
        return self._running[MONTHLY].select(column).distinct().orderBy(column)

    def default_selection(self, view: str) -> Selection:
        """Return an unfiltered selection from the first to the last month or year with data."""
        first_month, last_month, *years = self._bounds()
        ranges = (first_month, last_month) if view == MONTHLY else (None, None, *years)
        return Selection(view, None, None, *ranges)

    def overview(self) -> dict:
        """Log and return the number of distinct values per filter and the period bounds."""
        filter_columns = ("vehicle_type", "manufacturer")
        tasks = [self.choices(name).count for name in filter_columns]
        *counts, bounds = run_concurrently(self._spark, [*tasks, self._bounds])
        return log_stage_metrics(
            "dashboard", dict(zip(filter_columns, counts)) | bounds.asDict()
        )

    def answer(self, selection: Selection) -> SelectionResult:
        """Compute the panels for a selection concurrently. Results are not cached between calls."""
        start_time = time.perf_counter()
        details = apply_selection(self._growth[selection.view], selection)
        aggregates = aggregate_selection(self._running[selection.view], selection)
        makers = aggregates.groupBy("manufacturer").agg(
            *merge_aggregate_exprs(aggregates)
        )
        tasks = [
            partial(_collect_kpis_and_rankings, makers),
            partial(_collect_trend, details, selection.view),
        ]
        (kpis, rankings), trend = run_concurrently(self._spark, tasks)
        share = share_pct(F.col("registrations"), F.lit(kpis.total_registrations))
        shares = makers.select(
            "manufacturer", "registrations", share.alias("share_pct")
        )
        return SelectionResult(
            kpis,
            trend,
            rankings,
            shares.orderBy(F.desc("registrations"), "manufacturer"),
            details.orderBy(*view_sort_columns(details, selection.view)),
            time.perf_counter() - start_time,
        )

    def replay(self, selections: DataFrame) -> DataFrame:
        """Run the selections sequentially in ``selection_id`` order and return the query log."""
        requests = filter_by_views(selections, *self._growth).orderBy("selection_id")
        query_log = []
        for selection_id, *filter_values in requests.select(
            *SELECTION_COLUMNS
        ).toLocalIterator():
            result = self.answer(Selection(*filter_values))
            top_makers = {
                f"top_{m}": list(dict(result.rankings.get(m, ()))) for m in METRICS
            }
            request = {"selection_id": selection_id, "request_no": len(query_log) + 1}
            stats = {
                "trend_totals": list(result.trend.values()),
                "answer_seconds": result.seconds,
            }
            query_log.append(request | result.tiles.asDict() | top_makers | stats)
        measure_type = dict(next(iter(self._growth.values())).dtypes)["registrations"]
        schema = to_arrow_schema(
            StructType.fromDDL(_QUERY_LOG_SCHEMA.format(measure_type))
        )
        return self._spark.createDataFrame(pa.Table.from_pylist(query_log, schema))

    def _bounds(self) -> Row:
        return get_period_bounds(self._growth[MONTHLY]).first()


def _collect_kpis_and_rankings(
    makers: DataFrame,
) -> tuple[Row, dict[str, list[tuple[str, float]]]]:
    """Collect KPIs and rankings in one aggregation so the prefix sums are read once per query."""
    metrics = get_available_metrics(makers)
    top_maker = F.expr(
        "min(struct(-registrations AS less, manufacturer AS name)) AS largest"
    )
    summary_df = makers.agg(
        *merge_aggregate_exprs(makers), top_maker, *map(_top_k_aggregate, metrics)
    )
    kpi_struct = F.struct(
        *panels.kpi_columns(metrics),
        F.zeroifnull("row_count").alias("detail_rows"),
        F.col("largest.name").alias("leader"),
        share_pct(-F.col("largest.less"), F.col("registrations")).alias(
            "leader_share_pct"
        ),
    )
    kpis, *top_k_lists = summary_df.select(kpi_struct, *metrics).collect()[0]
    rankings = [
        [(name, -neg_mean) for neg_mean, name in top_k] for top_k in top_k_lists
    ]
    return kpis, dict(zip(metrics, rankings))


def _collect_trend(details: DataFrame, view: str) -> dict[str, float]:
    """Collect totals per vehicle type and period. The number of periods keeps the result small."""
    period, label = panels.trend_axis(view)
    totals_df = details.groupBy("vehicle_type", period).agg(
        F.sum("registrations").alias("total")
    )
    return dict(sorted(totals_df.select(label, "total").collect()))


def _top_k_aggregate(metric: str) -> Column:
    """Aggregate the top k manufacturers by mean growth, as (-mean, name) to break ties by name.

    Each task holds only its current top k. Spark 4.1 has no public API for this aggregate.
    """
    mean = mean_growth(metric)
    entry = F.when(mean.isNotNull(), F.struct((-mean).alias("less"), "manufacturer"))
    return InternalFunction.collect_top_k(
        entry, panels.RANKING_SIZE, reverse=True
    ).alias(metric)
