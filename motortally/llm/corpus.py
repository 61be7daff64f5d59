"""Corpus table reader and column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.functions.text import named
from motortally.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Return a join key that distinguishes rows with null or duplicate ids by their text."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def is_in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def nest_input_columns(rows: DataFrame, *excluded: str, **columns: Column) -> DataFrame:
    """Nest the input columns, except ``excluded``, in a ``row`` struct and add ``columns``.

    Nesting keeps the caller's column names from colliding with an operator's. Select ``row.*`` to
    flatten the struct again.
    """
    row = F.struct(
        *[named(name) for name in rows.columns if name.lower() not in excluded]
    )
    return rows.select(
        row.alias("row"), *[value.alias(name) for name, value in columns.items()]
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
