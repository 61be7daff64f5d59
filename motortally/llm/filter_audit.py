"""Audit how document filters interact across every possible filter order.

Which filter a removal is attributed to depends only on the order and on the set of filters that the
document fails. A single pass therefore aggregates the corpus into *cells*: counts per part (a group
of rows, such as a source) and failure bitmask. Each cell is then evaluated against the array of all
orders with ``transform`` and ``aggregate``, producing one struct of counts per order and step (600
for five filters). These arrays are summed element-wise within each part. A part's few cells are
collected before they are evaluated, so the arrays are never shuffled and a task holds two at a time.

The order array is a literal in the query plan, which Spark broadcasts with the stage. Everything is
a SQL expression, and after the first pass the cost scales with the number of parts, not documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motortally.functions.evaluation import with_optimizer_barrier
from motortally.llm.corpus import get_shuffle_partitions, text_or_empty
from motortally.operators.joins import join_lookup
from motortally.session import materialize

# Six filters have 720 permutations, which produce 4,320 rows per part.
MAX_FILTERS = 6
# Name of the filter that rejects exact duplicates of an earlier text.
DUPLICATE_FILTER = "E"
# Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STEP_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def build_text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Return failure conditions: too short (A), repetitive (B), excess uppercase (C), symbols (D)."""
    word_count, distinct_count = (
        F.size(arr).cast("long") for arr in (words, F.array_distinct(words))
    )
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": word_count < 50,
        "B": 100 * distinct_count < 65 * word_count,
        "C": 100 * uppercase_count > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_documents(
    documents: DataFrame, labels: DataFrame, part_col: str = "source"
) -> DataFrame:
    """Run ``audit_filters`` with ``build_text_filters`` and the exact-duplicate filter E.

    A document fails E if one with a smaller id has the same text. Duplicates are detected by
    SHA-256 across the whole table, even if another filter removes the original. ``good_lost`` and
    ``toxic_lost`` count removed documents with ``quality`` = 1 and ``toxic`` = 1, respectively, in
    any of their ``labels``.

    A null text or part is treated as empty. Rows with the same id and text are counted separately
    and are not duplicates of each other. Rows with a null id have no labels and are excluded from
    duplicate detection. Other columns are ignored, and empty input returns no rows. All words of a
    text must fit in one task's memory.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty(part_col).alias("part"),
        text_or_empty().alias("text"),
    )
    texts = texts.select(
        "*",
        with_optimizer_barrier(
            words=F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        ),
    )
    text_filters = build_text_filters(F.col("text"), F.col("words"))
    failure_flags = [condition.alias(name) for name, condition in text_filters.items()]
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    flagged = materialize(texts.select("doc_id", "part", digest, *failure_flags))

    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    duplicate_groups = (
        flagged.groupBy("digest")
        .agg(*id_bounds)
        .where("first < last")
        .select("digest", "first")
    )
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    joined = join_lookup(
        join_lookup(flagged, duplicate_groups, "digest", "left"),
        doc_labels,
        "doc_id",
        "left",
    )
    fail_conditions = {
        **{name: F.col(name) for name in text_filters},
        DUPLICATE_FILTER: F.expr("first < doc_id"),
    }
    loss_conditions = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_filters(joined, fail_conditions, F.col("part"), loss_conditions)


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``fail_conditions`` maps each one-letter filter name to the condition under which a row fails
    it; null counts as a pass. Each output row has the step's ``filter`` and these counts:

    - ``kept`` and ``removed``: rows remaining after the step, and rows it removes;
    - ``redundant``: rows that fail this filter but were removed by an earlier step;
    - ``unique_fails``: rows that fail only this filter;
    - one column per entry in ``loss_conditions``: removed rows that match its condition;
    - ``shapley``: rows removed by this filter, summed over all orders. Divide by the number of
      orders to get the filter's Shapley value, its average contribution to the removed rows.
    """
    filter_names, loss_conditions = list(fail_conditions), dict(loss_conditions or {})
    if not 1 <= len(filter_names) <= MAX_FILTERS or any(
        len(name) != 1 for name in filter_names
    ):
        raise ValueError(
            f"there must be from 1 to {MAX_FILTERS} filters, named by one letter each"
        )
    count_cols = [*_STEP_COUNT_COLUMNS, *loss_conditions]
    orders = _to_array_literal(list(permutations(range(len(filter_names)))))

    def compute_cell_steps(cell: Column) -> Column:
        steps = F.transform(
            orders,
            lambda order: _compute_step_counts(cell, order, list(loss_conditions)),
        )
        # Cast every field to nullable to match the type returned by aggregating these arrays.
        return F.flatten(steps).cast(_build_steps_schema(count_cols))

    def merge_cell(acc: Column, cell: Column) -> Column:
        def add_counts(left: Column, right: Column) -> Column:
            sums = [(left[name] + right[name]).alias(name) for name in count_cols]
            return F.struct(
                left["order"].alias("order"), left["bit"].alias("bit"), *sums
            )

        return F.zip_with(acc, compute_cell_steps(cell), add_counts)

    def sum_removed(bit: Column) -> Column:
        filter_steps = F.filter("steps", lambda step: step["bit"] == bit)
        return F.aggregate(
            filter_steps, F.lit(0).cast("long"), lambda acc, step: acc + step["removed"]
        )

    # Cells are small but expensive to evaluate, so keep AQE from coalescing them into one partition.
    cells = aggregate_by_failure_mask(
        df, fail_conditions, part, loss_conditions
    ).repartition(get_shuffle_partitions(df), "part")
    cell_list = F.collect_list(F.struct("mask", "size", *loss_conditions))
    parts = cells.groupBy("part").agg(cell_list.alias("cells"))
    step_totals = F.aggregate(
        F.slice("cells", 2, 2 ** len(filter_names)),
        compute_cell_steps(F.col("cells")[0]),
        merge_cell,
    )
    shapley_totals = F.transform(
        _to_array_literal(range(len(filter_names))), sum_removed
    )
    parts = parts.select("part", with_optimizer_barrier(steps=step_totals))
    name_lookup = F.lit(filter_names)
    return (
        parts.select("*", with_optimizer_barrier(shapleys=shapley_totals))
        .select("part", "shapleys", F.inline("steps"))
        .select(
            "part",
            F.array_join(F.transform("order", lambda bit: name_lookup[bit]), "").alias(
                "filter_order"
            ),
            F.array_position("order", F.col("bit")).cast("int").alias("step"),
            *count_cols,
            F.col("shapleys")[F.col("bit")].alias("shapley"),
            name_lookup[F.col("bit")].alias("filter"),
        )
    )


def find_cheapest_orders(
    audit: DataFrame, costs: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the lowest-cost ``filter_order`` per ``part``. Every order keeps the same rows.

    A filter's cost per input row is its entry in ``costs``, defaulting to 1. ``cost`` is the total
    for the chosen order and ``worst_cost`` the total for the most expensive one. Ties are broken
    lexicographically.
    """
    row_cost = F.lit(1.0)
    for name, cost in (costs or {}).items():
        row_cost = F.when(F.col("filter") == name, float(cost)).otherwise(row_cost)
    # Decimal sums do not depend on summation order, so rounding errors cannot break ties.
    total_cost = F.sum(
        row_cost.cast("decimal(18, 9)") * (F.col("kept") + F.col("removed"))
    )
    order_costs = audit.groupBy("part", "filter_order").agg(
        total_cost.cast("double").alias("cost")
    )
    cheapest = F.min(F.struct("cost", "filter_order"))
    return order_costs.groupBy("part").agg(
        cheapest["filter_order"].alias("filter_order"),
        cheapest["cost"].alias("cost"),
        F.max("cost").alias("worst_cost"),
    )


def compute_filter_overlaps(audit: DataFrame) -> DataFrame:
    """Compute overlap metrics per ``part``, ``filter`` and ``other`` filter from an audit.

    ``fails`` counts rows that fail the filter, and ``both`` those that also fail the other.
    ``covered`` is ``both / fails``; at 1, the other makes the filter redundant. ``lift`` is the
    ratio of ``both`` to its expected value under independence. Division by zero yields null.
    """
    pair = F.substring("filter_order", 1, 2).alias("pair")
    first_two_steps = audit.where("step <= 2").groupBy("part", pair)

    def value_at_step(step: int, expr: str) -> Column:
        return F.max(F.when(F.col("step") == step, F.expr(expr)))

    fail_count = value_at_step(2, "removed + redundant")
    both_count = value_at_step(2, "redundant")
    coverage = F.try_divide(both_count, fail_count)
    lift = F.try_divide(coverage, value_at_step(1, "removed / (kept + removed)"))
    metrics = {
        "fails": fail_count,
        "both": both_count,
        "covered": coverage,
        "lift": lift,
    }
    pairs = first_two_steps.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    first_filter, second_filter = (
        F.substring("pair", position, 1) for position in (1, 2)
    )
    pairs = pairs.where(F.length("pair") == 2)
    return pairs.select(
        "part", second_filter.alias("filter"), first_filter.alias("other"), *metrics
    )


def aggregate_by_failure_mask(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count rows per ``part`` and failure ``mask``, in total (``size``) and per loss condition."""
    bits = [
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    ]
    return df.groupBy(part.alias("part"), reduce(add, bits).alias("mask")).agg(
        F.count("*").alias("size"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in loss_conditions.items()
        ],
    )


def _compute_step_counts(
    cell: Column, order: Column, loss_cols: Sequence[str]
) -> Column:
    """Compute a cell's counts at each step of one order, tracking whether it has been removed."""

    def apply_filter(acc: Column, bit: Column) -> Column:
        filter_mask = F.call_function("shiftleft", F.lit(1), bit)
        fails_filter = cell["mask"].bitwiseAND(filter_mask) != 0
        is_active = acc["alive"]
        is_kept = is_active & ~fails_filter
        is_removed = is_active & fails_filter
        conditions = zip(
            _STEP_COUNT_COLUMNS,
            (
                is_kept,
                is_removed,
                fails_filter & ~is_active,
                cell["mask"] == filter_mask,
            ),
        )
        count_specs = [(name, condition, "size") for name, condition in conditions]
        count_specs += [(name, is_removed, name) for name in loss_cols]
        step = F.struct(
            order.alias("order"),
            bit.alias("bit"),
            *[
                (condition.cast("long") * cell[weight]).alias(name)
                for name, condition, weight in count_specs
            ],
        )
        steps = F.concat(acc["steps"], F.array(step))
        return F.struct(is_kept.alias("alive"), steps.alias("steps"))

    empty_steps = F.array().cast(
        _build_steps_schema([*_STEP_COUNT_COLUMNS, *loss_cols])
    )
    initial_value = F.struct(F.lit(True).alias("alive"), empty_steps.alias("steps"))
    return F.aggregate(order, initial_value, apply_filter, lambda acc: acc["steps"])


def _build_steps_schema(count_cols: Sequence[str]) -> str:
    fields = ", ".join(f"`{name}`: LONG" for name in count_cols)
    return f"ARRAY<STRUCT<`order`: ARRAY<INT>, bit: INT, {fields}>>"


def _to_array_literal(values: Sequence) -> Column:
    """Convert nested sequences of integers to a single array literal."""

    def to_sql(value: int | Sequence) -> str:
        return (
            str(value)
            if isinstance(value, int)
            else f"array({', '.join(map(to_sql, value))})"
        )

    return F.expr(to_sql(values))
