"""Version resolution for files that an office re-sends.

A version is the set of rows sharing a ``file_id`` and ``received_at``. The latest version fully
replaces the others, so any rows it omits are dropped. On equal timestamps the re-sent version wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motortally.operators.joins import join_lookup, prefilter_by_keys
from motortally.session import materialize

# Maximum number of file IDs to inline in an IN filter.
MAX_NAMED_FILES = 1000


@dataclass(frozen=True)
class VersionResolution:
    """The loaded rows that are kept or retracted, and the re-sent rows that are accepted."""

    kept: DataFrame
    retracted: DataFrame
    accepted: DataFrame

    @property
    def merged(self) -> DataFrame:
        return self.kept.unionByName(self.accepted)

    @property
    def difference(self) -> DataFrame:
        """The signed delta: accepted rows with ``sign`` 1 and retracted rows with ``sign`` -1."""
        retractions = self.retracted.withColumn("sign", F.lit(-1))
        return retractions.unionByName(self.accepted.withColumn("sign", F.lit(1)))


def resolve_versions(loaded: DataFrame, resent: DataFrame) -> VersionResolution:
    """Split both inputs by whether each row belongs to its file's current version.

    Versions are compared on one summary row per file. Only re-sent or multi-version files are
    materialized and joined back, so the join's small side scales with deliveries, not the table.
    """
    timestamps = loaded.select(
        "file_id", F.col("received_at").alias("loaded_at")
    ).unionByName(
        resent.select("file_id", F.col("received_at").alias("resent_at")),
        allowMissingColumns=True,
    )
    file_versions = timestamps.groupBy(F.col("file_id").alias("contested_id")).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("loaded_at"),
        F.max("resent_at").alias("resent_at"),
    )
    latest_at = F.greatest("loaded_at", "resent_at")
    conflicts = materialize(
        file_versions.where(
            "resent_at IS NOT NULL OR first_loaded_at < loaded_at"
        ).select(
            "contested_id",
            latest_at.alias("latest_at"),
            F.col("resent_at").eqNullSafe(latest_at).alias("resent_wins"),
        )
    )
    same_file = F.col("file_id") == F.col("contested_id")
    is_latest = F.col("received_at") == F.col("latest_at")
    resent_wins = F.col("resent_wins")
    is_superseded = same_file & (resent_wins | ~is_latest)
    return VersionResolution(
        kept=loaded.join(conflicts, is_superseded, "left_anti"),
        retracted=loaded.join(conflicts, is_superseded, "left_semi"),
        accepted=resent.join(
            conflicts, same_file & resent_wins & is_latest, "left_semi"
        ),
    )


def filter_to_delivered_files(stored_df: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the stored rows whose ``file_id`` appears in ``delivery``.

    For a small delivery, the IDs are pushed down as a predicate, so scans of data sorted by
    ``file_id`` skip unrelated row groups and pages. A large delivery uses a semi join, with the
    stored rows prefiltered before the shuffle.
    """
    delivered_files = delivery.select("file_id").distinct()
    file_ids = [file_id for (file_id,) in delivered_files.take(MAX_NAMED_FILES + 1)]
    if len(file_ids) <= MAX_NAMED_FILES:
        return stored_df.where(F.col("file_id").isin(file_ids))
    candidates = prefilter_by_keys(stored_df, delivery, "file_id")
    return candidates.join(delivered_files, "file_id", "left_semi").select(
        stored_df.columns
    )


def get_latest_versions(loaded: DataFrame) -> DataFrame:
    """Return the rows of each file's latest version."""
    return resolve_versions(loaded, loaded.limit(0)).kept


def version_changes(
    loaded: DataFrame, earlier: DataFrame, arriving: DataFrame
) -> DataFrame:
    """Return all rows of the files in ``arriving``, flagged with that delivery's effect on them.

    ``earlier`` holds previously re-sent rows. ``stands`` is true for rows of the current version,
    ``sign`` is 1 for added, -1 for retracted and 0 for unchanged rows, and ``resent`` is false for
    loaded rows. Arriving rows of the current re-sent version are appended to it, so a version may
    span several deliveries.
    """

    def with_source_flags(df: DataFrame, resent: bool, is_existing: bool) -> DataFrame:
        return df.withColumns({"resent": F.lit(resent), "known": F.lit(is_existing)})

    existing_df = with_source_flags(loaded, False, True).unionByName(
        with_source_flags(earlier, True, True)
    )
    affected_df = existing_df.join(
        arriving.select("file_id").distinct(), "file_id", "left_semi"
    )
    combined_df = materialize(
        affected_df.unionByName(with_source_flags(arriving, True, False))
    )
    version = F.struct("received_at", "resent")
    file_versions = combined_df.groupBy("file_id").agg(
        F.max(F.when(F.col("known"), version)).alias("before"),
        F.max(version).alias("after"),
    )
    was_current = F.col("known") & version.eqNullSafe(F.col("before"))
    is_current = version == F.col("after")
    return join_lookup(combined_df, file_versions, "file_id").select(
        *arriving.columns,
        "resent",
        is_current.alias("stands"),
        (is_current.cast("int") - was_current.cast("int")).alias("sign"),
    )
