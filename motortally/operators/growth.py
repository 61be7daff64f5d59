"""Year-over-year (YoY) and quarter-over-quarter (QoQ) growth.

The prior period is matched by calendar, never by row position: if it is missing, growth is
null. Both tables are computed from year rows (see ``rollups``), so a single lag to the series'
previous year covers every comparison, and a window partition holds only one row per year.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.functions.numbers import growth_pct
from motortally.functions.periods import month_index, month_start, month_to_quarter
from motortally.operators.reshape import with_calendar_columns
from motortally.operators.rollups import (
    SOURCE_ROWS,
    explode_months,
    explode_quarters,
    quarter_totals,
    build_year_rows,
    build_year_rows_from_reported_cells,
)
from motortally.schemas import (
    MONTHLY_COLUMNS,
    QUARTERLY_COLUMNS,
    YOY_COLUMNS,
    order_keys_finest_first,
    get_series_key,
)


def previous_period_value(
    value_col: str, keys: Sequence[str], period: Column
) -> Column:
    """Return ``value_col`` for the same keys at ``period - 1``, or null if that row is missing."""
    window = Window.partitionBy(order_keys_finest_first(keys)).orderBy(period)
    return F.when(
        F.lag(period).over(window) == period - 1, F.lag(value_col).over(window)
    )


def with_last_year(years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``totals_last_year`` to year rows, null if the series has no row for that year."""
    return years.withColumn(
        "totals_last_year", previous_period_value("totals", keys, F.col("year"))
    )


def monthly_growth(
    years: DataFrame, keys: Sequence[str] | None = None, signed: bool = False
) -> DataFrame:
    """Return one row per series and reported month, with its YoY and its whole quarter's QoQ.

    Growth is an absolute value unless ``signed``. Extra columns of ``years`` pass through.
    """
    return compute_monthly_growth(
        with_last_year(years, keys or get_series_key(years)), signed
    )


def compute_monthly_growth(years: DataFrame, signed: bool = False) -> DataFrame:
    """Compute ``monthly_growth`` without a shuffle, for year rows with ``totals_last_year``."""
    months = explode_months(years.withColumns(_quarter_total_columns()))
    with_growth = months.withColumns({**_yoy_columns(signed), **_qoq_columns(signed)})
    return with_growth.select(*_passthrough_columns(years), *MONTHLY_COLUMNS)


def quarterly_growth(
    years: DataFrame, keys: Sequence[str] | None = None, signed: bool = False
) -> DataFrame:
    """Return QoQ growth per series and reported quarter. Partial quarters are not adjusted."""
    with_quarters = with_last_year(years, keys or get_series_key(years)).withColumns(
        _quarter_total_columns()
    )
    quarters = explode_quarters(with_quarters).withColumns(_qoq_columns(signed))
    return quarters.select(*_passthrough_columns(years), *QUARTERLY_COLUMNS)


def get_years_to_recompute(changed_years: Iterable[int]) -> tuple[list[int], list[int]]:
    """Return the years whose growth depends on ``changed_years``, and the input years needed."""
    affected_years = {year + offset for year in changed_years for offset in (0, 1)}
    return sorted(affected_years), sorted(
        affected_years | {year - 1 for year in affected_years}
    )


def build_before_after_totals(old_years: DataFrame, delta: DataFrame) -> DataFrame:
    """Return year rows with their totals before and after applying a signed ``delta``.

    Both inputs come from ``build_year_rows_with_counts``. Each version has all the totals that its
    growth depends on, and the old version's columns are prefixed with ``old_``. ``revised`` flags
    the rows where the two differ.
    """
    keys = get_series_key(old_years)
    old_columns = {"old_totals": F.col("totals"), "old_rows": F.col(SOURCE_ROWS)}

    def sum_by_month(name: str) -> Column:
        sums = (
            f"if(sum({SOURCE_ROWS}[{i}]) > 0, sum({name}[{i}]), NULL)"
            for i in range(12)
        )
        return F.expr(f"array({', '.join(sums)})").alias(name)

    total_cols = ("totals", "old_totals")
    last_year_columns = {
        f"{c}_last_year": previous_period_value(c, keys, F.col("year"))
        for c in total_cols
    }
    is_unchanged = F.expr(
        "totals <=> old_totals AND totals_last_year <=> old_totals_last_year"
    )
    is_unchanged &= F.col(SOURCE_ROWS).eqNullSafe(F.col("old_rows"))
    return (
        old_years.withColumns(old_columns)
        .unionByName(delta, allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*order_keys_finest_first(keys), "year")
        .agg(
            sum_by_month("totals"),
            sum_by_month(SOURCE_ROWS),
            *[F.first(c, True).alias(c) for c in old_columns],
        )
        .withColumns(last_year_columns)
        .withColumns({**_quarter_total_columns("old_"), "revised": ~is_unchanged})
    )


def get_growth_changes(before_after: DataFrame) -> DataFrame:
    """Return the months that were added, removed or changed, with their new metrics.

    Expects the output of ``build_before_after_totals``.
    """

    def build_metrics(prefix: str) -> Column:
        total = F.expr(f"{prefix}totals[month - 1]")
        growth = {**_yoy_columns(False, prefix), **_qoq_columns(False, prefix)}
        rates = [
            growth[name].alias(name) for name in ("yoy_growth_pct", "qoq_growth_pct")
        ]
        return F.when(total.isNotNull(), F.struct(total.alias("registrations"), *rates))

    old = F.col("old")
    new = F.col("new")
    start_date = month_start(F.col("year"), F.col("month"))
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    # The old quarter totals are precomputed: summing both versions in one stage would exceed the
    # JIT's method size limit.
    return (
        before_after.where("revised")
        .withColumns(_quarter_total_columns())
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
        .withColumn("quarter", month_to_quarter(F.col("month")))
        .select(
            "*",
            with_optimizer_barrier(old=build_metrics("old_"), new=build_metrics("")),
        )
        .where(~old.eqNullSafe(new))
        .select(
            *get_series_key(before_after),
            start_date.alias("month_start"),
            change_kind.alias("change_kind"),
            "new.*",
        )
    )


def get_revised_months(before_after: DataFrame) -> DataFrame:
    """Return the rows of the monthly table that depend on a changed total.

    Expects the output of ``build_before_after_totals``. Deleted months have null ``registrations``.
    """

    def get_growth_inputs(prefix: str, source_rows_col: str) -> Column:
        array_cols = f"{prefix}totals", f"{prefix}totals_last_year", source_rows_col
        return F.array(
            *[F.expr(f"{name}[month - 1]") for name in array_cols],
            F.expr(f"{prefix}quarters[quarter - 1]"),
            _qoq_columns(False, prefix)["registrations_last_quarter"],
        )

    years = before_after.where("revised").withColumns(_quarter_total_columns())
    source_arrays = {"registrations": "totals", SOURCE_ROWS: SOURCE_ROWS}
    return (
        with_calendar_columns(
            years.withColumn("month", F.expr("explode(sequence(1, 12))"))
        )
        .where("coalesce(totals[month - 1], old_totals[month - 1]) IS NOT NULL")
        .where(
            ~get_growth_inputs("", SOURCE_ROWS).eqNullSafe(
                get_growth_inputs("old_", "old_rows")
            )
        )
        .hint("rebalance", "year")
        .withColumns(
            {
                name: F.expr(f"{array}[month - 1]")
                for name, array in source_arrays.items()
            }
        )
        .withColumns(_yoy_columns(False) | _qoq_columns(False))
        .select(*get_series_key(before_after), SOURCE_ROWS, *MONTHLY_COLUMNS)
    )


def compute_reported_month_growth(wide_df: DataFrame) -> DataFrame:
    """Compute YoY growth, skipping blank months, which as zeros would show a false 100% drop."""
    return monthly_growth(build_year_rows_from_reported_cells(wide_df)).select(
        *get_series_key(wide_df),
        "month_start",
        "registrations",
        F.expr("reported_cells[month - 1]").alias("reported_cells"),
        *YOY_COLUMNS,
    )


def compute_ytd_growth(years: DataFrame) -> DataFrame:
    """Compare year-to-date totals with the same period last year, per series and reported month.

    The change is signed, and is null if the prior-year period has no data.
    """

    def sum_to_date(totals_col: str) -> Column:
        values = F.array_compact(F.slice(totals_col, 1, F.col("month")))
        return F.aggregate(
            F.slice(values, 2, 11), F.get(values, 0), lambda acc, x: acc + x
        )

    keys = get_series_key(years)
    ytd_totals = explode_months(with_last_year(years, keys)).select(
        *keys,
        "month_start",
        sum_to_date("totals").alias("registrations_to_date"),
        sum_to_date("totals_last_year").alias("to_date_last_year"),
    )
    change = growth_pct(
        F.col("registrations_to_date"), F.col("to_date_last_year"), signed=True
    )
    return ytd_totals.withColumn("change_pct", change)


def find_series_gaps(facts: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return each range of consecutive missing months between two reported months of a series."""
    keys = keys or get_series_key(facts)
    # Repartition the year rows before exploding, so the window does not shuffle monthly rows.
    months = explode_months(build_year_rows(facts, keys).repartition(*keys))
    window = Window.partitionBy(order_keys_finest_first(keys)).orderBy("month_start")
    gap_length = month_index(F.col("month_start")) - month_index(F.col("before")) - 1
    return (
        months.select(
            *keys, "month_start", F.lag("month_start").over(window).alias("before")
        )
        .select(
            *keys,
            F.add_months("before", 1).alias("gap_start"),
            F.add_months("month_start", -1).alias("gap_end"),
            gap_length.alias("months_absent"),
        )
        .where("months_absent > 0")
    )


def _quarter_total_columns(prefix: str = "") -> dict[str, Column]:
    return {
        f"{prefix}quarters": quarter_totals(f"{prefix}totals"),
        f"{prefix}last_fourth_quarter": quarter_totals(f"{prefix}totals_last_year")[3],
    }


def _yoy_columns(signed: bool, prefix: str = "") -> dict[str, Column]:
    previous = F.expr(f"{prefix}totals_last_year[month - 1]")
    return {
        "registrations_last_year": previous,
        "yoy_growth_pct": growth_pct(
            F.expr(f"{prefix}totals[month - 1]"), previous, signed
        ),
    }


def _qoq_columns(signed: bool, prefix: str = "") -> dict[str, Column]:
    quarters = f"{prefix}quarters"
    previous = F.expr(
        f"if(quarter = 1, {prefix}last_fourth_quarter, get({quarters}, quarter - 2))"
    )
    return {
        "registrations_last_quarter": previous,
        "qoq_growth_pct": growth_pct(
            F.expr(f"{quarters}[quarter - 1]"), previous, signed
        ),
    }


def _passthrough_columns(years: DataFrame) -> list[str]:
    return [
        name
        for name in years.columns
        if name not in ("year", "totals", "totals_last_year")
    ]
