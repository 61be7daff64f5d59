"""Incrementally sync the combined rows with a folder as files are added, modified and deleted.

The folder listing is compared with the ledger of ingested files. A file is read only if its size or
modification time differs, and only its own rows and ledger entry are written, so the cost of a run
scales with the changes. A file re-saved with identical content keeps its existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motortally.session import materialize
from motortally.sinks.file_rows import FileRowStore
from motortally.sinks.revised import UpsertTable
from motortally.sources.drop_folder import list_drop_folder, with_file_bytes
from motortally.sources.workbooks import read_blocks

_LISTING_KEY = ["file_path", "modified_at", "size"]
_CONTENT_KEY = ["file_path", "digest"]


def synced_table(spark: SparkSession, output: str) -> FileRowStore:
    """Return the store of tagged workbook rows and their file ledger, as of the last sync."""
    return FileRowStore(spark, f"{output}/synced")


def sync_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Update ``synced`` and return a change record for each file in this run or the previous one.

    ``change_kind`` is added, removed, replaced or unchanged. ``status``, ``stored_rows`` and
    ``stored_cells`` describe the file's current state.
    """
    listing = list_drop_folder(spark, folder)
    table = synced_table(spark, output).create_if_absent()
    # Track the new modification times of files re-saved unchanged, so they are read only once.
    resaved_table = UpsertTable(spark, f"{output}/resaved_files")
    previous_files = table.files()
    resaved_table.create_if_absent(
        previous_files.select(*_LISTING_KEY, "digest").schema, ["file_path"]
    )

    valid_resaved_files = resaved_table.read().join(
        previous_files, _CONTENT_KEY, "left_semi"
    )
    known_files = previous_files.select(_LISTING_KEY).union(
        valid_resaved_files.select(_LISTING_KEY)
    )
    candidate_files = materialize(listing.join(known_files, _LISTING_KEY, "left_anti"))
    removed_files = previous_files.join(listing, "file_path", "left_anti")
    if not (candidate_files.isEmpty() and removed_files.isEmpty()):
        hashed_files = with_file_bytes(candidate_files, folder).withColumn(
            "digest", F.sha2("file_bytes", 256)
        )
        hashed_files = materialize(hashed_files)
        unchanged_files = hashed_files.join(
            previous_files, _CONTENT_KEY, "left_semi"
        ).select(*_LISTING_KEY, "digest")
        if not unchanged_files.isEmpty():
            resaved_table.revise(unchanged_files)
        changed_files = hashed_files.join(previous_files, _CONTENT_KEY, "left_anti")
        table.store(materialize(read_blocks(changed_files)), gone=removed_files)
    return materialize(_diff_file_states(previous_files, table.files()))


def _diff_file_states(previous_files: DataFrame, current_files: DataFrame) -> DataFrame:
    old_digest = F.col("old_digest")
    new_digest = F.col("digest")
    change_kind = (
        F.when(old_digest.isNull(), "added")
        .when(new_digest.isNull(), "removed")
        .when(old_digest != new_digest, "replaced")
        .otherwise("unchanged")
    )
    files = current_files.join(
        previous_files.select("file_path", new_digest.alias("old_digest")),
        "file_path",
        "full",
    )
    return files.select(
        "file_path",
        change_kind.alias("change_kind"),
        "status",
        *[F.zeroifnull(name).alias(name) for name in ("stored_rows", "stored_cells")],
    )
