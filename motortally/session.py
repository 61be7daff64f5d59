"""SparkSession setup, and materialization to shared storage so that jobs survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from motortally.filesystem import TempDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Sorting or grouping this many rows of a few string and numeric columns takes about 100 MB.
ROWS_PER_TASK = 500_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Inputs compress well and each yearly row explodes into twelve, so byte size understates work.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # For the same reason, estimate a broadcast candidate at ten times its file size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Tables have only a few year partitions, which can be written without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A full job has more stages than the default cache holds; streams rerun them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JIT never compiles longer methods, so wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state has one entry per output key, too large for the heap or for full snapshots.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_scratch_folders: ContextVar[list[TempDirectory]] = ContextVar("scoped_scratch")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("motortally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Only a local-mode session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="motortally-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application ends."""
    return _create_scratch_folder(spark, prefix).qualified()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    The written table survives executor loss, supports column pruning, and gives the planner an
    accurate size for choosing a join strategy. It is deleted when the application or the
    enclosing ``scratch_scope`` ends.
    """
    scratch_dir = _create_scratch_folder(rows.sparkSession, "scratch")
    _scoped_scratch_folders.get([]).append(scratch_dir)
    return _written(rows, scratch_dir)


def run_materialized_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result as the input to the next.

    Once a result is written, the stage's scratch data and the previous result are deleted, so
    shared storage holds at most two results regardless of the number of stages.
    """
    previous_dir = None
    for stage in stages:
        scratch_dir = _create_scratch_folder(rows.sparkSession, "stage")
        _scoped_scratch_folders.get([]).append(scratch_dir)
        with scratch_scope():
            rows = _written(stage(rows), scratch_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = scratch_dir
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data materialized inside the block. Long-running streams need this."""
    scratch_dirs = []
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions. Use before work that costs more than the shuffle."""
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= 2 * parallelism
        else rows.repartition(parallelism)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Hash-partition by ``keys``, sized for downstream steps with ``expected_rows`` in total.

    Spark sizes tasks by compressed input bytes, a poor estimate for rows that are exploded later.
    When the row count needs more tasks than the default parallelism, it sets the partition count.
    """
    num_partitions = math.ceil(expected_rows / ROWS_PER_TASK)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _written(rows: DataFrame, scratch_dir: TempDirectory) -> DataFrame:
    path = scratch_dir.qualified()
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_scratch_folder(spark: SparkSession, prefix: str) -> TempDirectory:
    parent_dir = f"{get_shared_folder(spark).rstrip('/')}/motortally"
    return TempDirectory(spark, f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")
