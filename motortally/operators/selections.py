"""Apply the dashboard's filter settings to a growth table.

Always filter after computing growth: rows for 2023 still need 2022 as their baseline.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motortally.functions.periods import month_index
from motortally.operators.joins import join_lookup
from motortally.operators.numbering import with_row_number
from motortally.schemas import INPUT_SCHEMAS, get_series_key

MONTHLY = "Monthly"
QUARTERLY = "Quarterly"
VIEWS = (MONTHLY, QUARTERLY)
# Columns of a selections table: an ID followed by the ``Selection`` fields in declaration order.
SELECTION_COLUMNS = (
    "selection_id",
    "view_type",
    "vehicle_types",
    "manufacturers",
    "start_date",
    "end_date",
    "start_year",
    "end_year",
)

# Selections with no manufacturer filter are replicated across this many salted keys to avoid skew.
_ALL_MAKERS_SALT_BUCKETS = 1024
_NAMED_MAKER_SALT = -1


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filters. A list filter matches all values if None and none if empty.

    The monthly view uses the dates and the quarterly view uses the years. Bounds are inclusive, and
    None means unbounded, except that a ``start_date`` alone selects that single day. Dates are
    compared with the first day of each month.
    """

    view: str = MONTHLY
    vehicle_types: Sequence[str] | None = None
    manufacturers: Sequence[str] | None = None
    start_date: datetime.date | None = None
    end_date: datetime.date | None = None
    start_year: int | None = None
    end_year: int | None = None

    def __post_init__(self):
        if self.view not in VIEWS:
            raise ValueError(f"view must be one of {VIEWS}, not {self.view!r}")

    @property
    def months(self) -> tuple[int | None, int | None]:
        """The first and last ``month_index`` in the range, for either view; None if unbounded."""
        if self.view == QUARTERLY:
            bounds = (self.start_year, 0), (self.end_year, 11)
            return tuple(
                None if year is None else year * 12 + month for year, month in bounds
            )
        start = self.start_date
        end = self.end_date or self.start_date
        first_month = start and start.year * 12 + start.month - (start.day == 1)
        return first_month, end and end.year * 12 + end.month - 1


def selection_to_df(spark: SparkSession, selection: Selection) -> DataFrame:
    """Convert a selection to a single-row selections table with ``selection_id`` 0."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS["view_selections"]))
    row = dict(zip(SELECTION_COLUMNS, (0, *astuple(selection))))
    return spark.createDataFrame(pa.Table.from_pylist([row], schema))


def month_range() -> tuple[Column, Column]:
    """Return column expressions equivalent to ``Selection.months`` for a selections table."""
    is_monthly = F.col("view_type") == MONTHLY
    end_date = F.coalesce("end_date", "start_date")
    first_month = F.when(is_monthly, month_index(F.date_sub("start_date", 1)) + 1)
    last_month = F.when(is_monthly, month_index(end_date))
    january_index = F.expr("start_year * 12L")
    december_index = F.expr("end_year * 12L + 11")
    return first_month.otherwise(january_index), last_month.otherwise(december_index)


def view_sort_columns(df: DataFrame, view: str) -> list[str]:
    """Return a view's sort columns: date first for monthly, series key first for quarterly."""
    keys = get_series_key(df)
    return (
        ["year", "month_start", *keys]
        if view == MONTHLY
        else [*keys, "year", "quarter"]
    )


def apply_selection(growth_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter by one selection, using literal predicates to prune partitions and row groups."""
    ranges = {"year": (selection.start_year, selection.end_year)}
    if selection.view == MONTHLY:
        date_bounds = (selection.start_date, selection.end_date or selection.start_date)
        ranges = {
            "month_start": date_bounds,
            "year": [bound and bound.year for bound in date_bounds],
        }
    for col_name, (lower, upper) in ranges.items():
        if lower is not None:
            growth_df = growth_df.where(F.col(col_name) >= lower)
        if upper is not None:
            growth_df = growth_df.where(F.col(col_name) <= upper)
    return apply_list_filters(growth_df, selection)


def apply_list_filters(df: DataFrame, selection: Selection) -> DataFrame:
    """Filter by a selection's vehicle types and manufacturers, ignoring its date range."""
    filters = {
        "vehicle_type": selection.vehicle_types,
        "manufacturer": selection.manufacturers,
    }
    for col_name, values in filters.items():
        if values is not None:
            df = df.where(_in_list_sql(col_name, values))
    return df


def filter_by_views(selections_df: DataFrame, *views: str) -> DataFrame:
    """Keep the selections whose ``view_type`` is one of ``views``."""
    return selections_df.where(F.col("view_type").isin(*views))


def join_selections(df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Join each row to every selection it matches in a single pass, adding ``selection_id``.

    ``selections_df`` holds filter settings with the same semantics as ``Selection``. Rows with a
    ``month_start`` can match either view; quarterly rows match only quarterly selections.
    """
    has_months = "month_start" in df.columns
    in_range = _in_range(F.col("year"), F.col("start_year"), F.col("end_year"))
    if has_months:
        end_date = F.coalesce("end_date", "start_date")
        in_date_range = _in_range(F.col("month_start"), F.col("start_date"), end_date)
        in_range = F.when(F.col("view_type") == MONTHLY, in_date_range).otherwise(
            in_range
        )
    matched_df = join_on_list_filters(
        df, filter_by_views(selections_df, *(VIEWS if has_months else [QUARTERLY]))
    )
    return matched_df.where(in_range).select("selection_id", *df.columns)


def join_on_list_filters(df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Join each row to the selections whose vehicle type and manufacturer filters match it.

    This is an equi-join with two keys per row: its manufacturer, for selections that list
    manufacturers, and a salt hashed from its manufacturer, for selections that match all. There are
    no hot keys, so the join scales even if the selections are too large to broadcast.
    """
    maker = F.col("manufacturer")
    vehicle_types = F.col("vehicle_types")
    join_keys = F.array(
        _maker_join_key(maker),
        _salted_join_key(F.pmod(F.hash(maker), F.lit(_ALL_MAKERS_SALT_BUCKETS))),
    )
    return (
        df.select("*", F.inline(join_keys))
        .join(_entries(selections_df), ["slot", "listed_maker"])
        .where(
            vehicle_types.isNull()
            | F.array_contains(vehicle_types, F.col("vehicle_type"))
        )
    )


def filter_options(df: DataFrame) -> DataFrame:
    """Return the distinct vehicle types and manufacturers, each with its 1-based sort position."""
    options_df = (
        df.select("vehicle_type", "manufacturer")
        .distinct()
        .unpivot([], ["vehicle_type", "manufacturer"], "filter_name", "choice")
        .distinct()
    )
    numbered_df = with_row_number(options_df, ["filter_name", "choice"])
    offsets_df = numbered_df.groupBy("filter_name").agg(F.min("s_no").alias("first"))
    return join_lookup(numbered_df, offsets_df, "filter_name").select(
        "filter_name", "choice", (F.col("s_no") - F.col("first") + 1).alias("place")
    )


def get_period_bounds(df: DataFrame) -> DataFrame:
    """Return the first and last month and their years, used as the default filter ranges."""
    first_month = F.min("month_start")
    last_month = F.max("month_start")
    return df.agg(
        first_month.alias("first_month"),
        last_month.alias("last_month"),
        F.year(first_month).alias("first_year"),
        F.year(last_month).alias("last_year"),
    )


def _in_list_sql(col_name: str, values: Sequence[str | None]) -> str:
    """Build an ``IN`` predicate as one SQL string, since ``isin`` makes a JVM call per value.

    Values are hex-encoded so they need no escaping.
    """
    literals = [
        f"string(X'{value.encode().hex()}')"
        for value in set(values)
        if value is not None
    ]
    return f"{col_name} IN ({', '.join(sorted(literals))})" if literals else "false"


def _entries(selections_df: DataFrame) -> DataFrame:
    """Explode selections into one row per selection and join key."""
    maker_keys = F.transform(F.array_distinct("manufacturers"), _maker_join_key)
    salted_keys = F.transform(
        F.sequence(F.lit(0), F.lit(_ALL_MAKERS_SALT_BUCKETS - 1)), _salted_join_key
    )
    return selections_df.select(
        "*", F.inline(F.coalesce(maker_keys, salted_keys))
    ).drop("manufacturers")


def _maker_join_key(maker: Column) -> Column:
    return F.struct(F.lit(_NAMED_MAKER_SALT).alias("slot"), maker.alias("listed_maker"))


def _salted_join_key(slot: Column) -> Column:
    return F.struct(slot.alias("slot"), F.lit("").alias("listed_maker"))


def _in_range(value: Column, lower: Column, upper: Column) -> Column:
    return (lower.isNull() | (value >= lower)) & (upper.isNull() | (value <= upper))
