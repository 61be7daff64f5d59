"""Queries that apply ``resent_counts`` to the tables built from ``monthly_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motortally.plans.late_files import (
    read_facts,
    refresh_growth,
    write_facts,
    write_current_growth,
    write_history,
    upsert_files,
)
from motortally.session import create_temp_folder
from motortally.sources.inputs import read_input


def upsert_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent files and return the fact table. A newer file fully replaces its old version."""
    table = write_facts(
        read_input(spark, data_dir, "monthly_counts"),
        create_temp_folder(spark, "upsert"),
    )
    return read_facts(upsert_files(table, read_input(spark, data_dir, "resent_counts")))


def refresh_growth_after_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored monthly growth table up to date, and list the rows that changed."""
    counts_df = read_input(spark, data_dir, "monthly_counts")
    table = write_current_growth(counts_df, create_temp_folder(spark, "refresh"))
    return refresh_growth(
        table, counts_df, read_input(spark, data_dir, "resent_counts")
    )


def growth_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each monthly total and its YoY growth, with its validity interval."""
    counts_df, resent_df = (
        read_input(spark, data_dir, name)
        for name in ("monthly_counts", "resent_counts")
    )
    return write_history(
        counts_df, resent_df, create_temp_folder(spark, "history")
    ).read()
