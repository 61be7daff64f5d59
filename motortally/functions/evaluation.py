"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so downstream filters and projections do not recompute them.

    The optimizer inlines a column's full expression into every filter that references it. It does
    not inline through a generator, so the columns are emitted by a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )
