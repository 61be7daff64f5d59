"""Run cleaning and growth as stages checkpointed to tables, so an interrupted run can resume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motortally.operators.reshape import with_all_months
from motortally.operators.selections import VIEWS
from motortally.plans.clean import CLEANED_TABLE, run_cleaning
from motortally.plans.growth import growth_table, run_growth
from motortally.plans.reporting import log
from motortally.sinks.table import Table

CLEANING_STAGE = "cleaning"
GROWTH_STAGE = "growth"


def run_stages(
    combined_df: DataFrame, output: str, run_id: str, until: str = GROWTH_STAGE
) -> list[str]:
    """Build the tables not yet committed for ``run_id`` and return their paths.

    Each table is committed with its run ID, so a partial write or a table from an earlier run is
    never treated as complete. Pass the same ID to resume, or a new one to start over.
    """
    if until not in (CLEANING_STAGE, GROWTH_STAGE):
        raise ValueError(
            f"until must be {CLEANING_STAGE!r} or {GROWTH_STAGE!r}, not {until!r}"
        )
    spark = combined_df.sparkSession

    def needs_build(table: Table) -> bool:
        is_complete = table.notes().get("run_id") == run_id
        if is_complete:
            log.info("reusing %s", table.path)
        return not is_complete

    built_paths = []
    cleaned_table = Table(spark, f"{output}/{CLEANED_TABLE}")
    if needs_build(cleaned_table):
        run_cleaning(combined_df, output, run_id=run_id)
        built_paths.append(cleaned_table.path)
    if until == GROWTH_STAGE:
        tables = {view: growth_table(spark, output, view) for view in VIEWS}
        if pending_views := [
            view for view, table in tables.items() if needs_build(table)
        ]:
            run_growth(
                with_all_months(cleaned_table.read()),
                output,
                pending_views,
                run_id=run_id,
            )
            built_paths += [tables[view].path for view in pending_views]
    return built_paths
