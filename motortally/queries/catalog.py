"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motortally.queries import (
    cleaning,
    dashboard,
    late_files,
    models,
    series,
    sheets,
    workbooks,
    yearly,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            workbooks,
            sheets,
            cleaning,
            yearly,
            series,
            dashboard,
            late_files,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
