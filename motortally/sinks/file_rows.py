"""Storage for workbook rows tagged with file name metadata, upserted per source file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motortally.operators.audit import count_data_rows, file_status
from motortally.operators.stacking import (
    TAGGED_COLUMNS,
    cells_per_row,
    tag_blocks,
    tagged_rows,
)
from motortally.sinks.revised import TOMBSTONE_COLUMN, UpsertTable

VERSION_COLUMNS = ("file_path", "modified_at", "size", "digest")
LOAD_RESULT_COLUMNS = ("status", "problem", "stored_rows", "stored_cells")

_SCHEMA = """
    file_path STRING, row_no INT, vehicle_type STRING, year INT, month INT,
    column_names ARRAY<STRING>, cells ARRAY<STRING>,
    modified_at TIMESTAMP_NTZ, size LONG, digest STRING,
    status STRING, problem STRING, stored_rows LONG, stored_cells LONG, is_ledger INT
"""


class FileRowStore:
    """Stores data rows and an ingestion ledger with one entry per file, committed atomically.

    Cells and column names are stored as parallel arrays, so new layouts need no schema change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, "is_ledger")
        self.path = self.table.path

    def exists(self) -> bool:
        return self.table.notes().get("keys") == ["file_path"]

    def create_if_absent(self) -> FileRowStore:
        self.table.create_if_absent(StructType.fromDDL(_SCHEMA), ["file_path"])
        return self

    def read(self) -> DataFrame:
        """Return the data rows of each file's latest version."""
        return self._current().where("is_ledger = 0").select(*TAGGED_COLUMNS)

    def files(self) -> DataFrame:
        """Return each file's ledger entry, with ``status`` and size, without scanning data rows."""
        return (
            self._current()
            .where("is_ledger = 1")
            .select(*VERSION_COLUMNS, *LOAD_RESULT_COLUMNS)
        )

    def unreadable(self) -> DataFrame:
        """Return the files whose latest version could not be read, with the error in ``problem``."""
        return self.files().where("problem IS NOT NULL").select("file_path", "problem")

    def store(
        self, blocks_df: DataFrame, gone: DataFrame | None = None, **notes
    ) -> None:
        """Replace the rows of the files in ``blocks_df``, which should be materialized.

        Rows and ledger entries are deleted for the file paths in ``gone``.
        """
        upsert_dfs = [tagged_rows(blocks_df).withColumn("is_ledger", F.lit(0))]
        ledger_dfs = [_entries(blocks_df)]
        if gone is not None:
            ledger_dfs.append(
                gone.select("file_path", F.lit(True).alias(TOMBSTONE_COLUMN))
            )
        upsert_dfs += [df.withColumn("is_ledger", F.lit(1)) for df in ledger_dfs]
        self.table.revise(
            reduce(lambda a, b: a.unionByName(b, True), upsert_dfs), **notes
        )

    def _current(self) -> DataFrame:
        return self.table.read(heads=F.col("is_ledger") == 1)


def _entries(blocks_df: DataFrame) -> DataFrame:
    if "digest" not in blocks_df.columns:
        blocks_df = blocks_df.withColumn("digest", F.lit(None).cast("string"))
    cell_count = F.aggregate("filled", F.lit(0), lambda acc, x: acc + x)
    return (
        tag_blocks(blocks_df)
        .withColumn("filled", cells_per_row())
        .groupBy(*VERSION_COLUMNS, "sheet_count", "problem")
        .agg(
            count_data_rows(),
            F.zeroifnull(F.sum(F.array_size(F.array_remove("filled", 0)))).alias(
                "stored_rows"
            ),
            F.zeroifnull(F.sum(cell_count)).alias("stored_cells"),
        )
        .withColumn("status", file_status())
        .select(*VERSION_COLUMNS, *LOAD_RESULT_COLUMNS)
    )
