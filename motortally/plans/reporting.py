"""Helpers that collect job metrics, log them to the ``motortally`` logger and return them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("motortally")


def observe_counts(
    rows: DataFrame, **counts: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed ``rows`` and a function that gets ``counts`` once they are written.

    The write tasks compute the counts, so no extra job or scan is needed. Observe after a sort,
    because a sort reads its input twice. Use counts observed before a shuffle for reporting only,
    since a stage retry after executor loss inflates them.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *[count.alias(name) for name, count in counts.items()]
    )

    def get_counts() -> dict[str, int]:
        # Spark reports an empty row if it detects an empty input and optimizes the step away.
        return (
            observation.get
            if observation._jo.getRow().size()
            else dict.fromkeys(counts, 0)
        )

    return observed_df, get_counts


def log_stage_metrics(stage: str, metrics: Mapping[str, object]) -> dict:
    """Log a stage's metrics and return them as a dict."""
    log.info(
        "%s: %s", stage, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return dict(metrics)


def collect_and_log_rows(title: str, df: DataFrame) -> list[dict]:
    """Collect, log and return the rows of a DataFrame that is known to be small."""
    return [log_stage_metrics(title, row.asDict()) for row in df.collect()]
