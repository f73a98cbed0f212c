"""Spark session setup and helpers for scratch storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes, but sales data expands 10x or more when sorted or hashed.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITIONS_PER_CORE = 64

_fallback_users: Counter[tuple[SparkSession, str]] = Counter()
_fallback_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, set by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tillmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_files(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back, for use between loop iterations.

    A checkpoint retains its source plan's size estimate. Joins multiply these estimates on every
    iteration, until computing them stalls the job. Reading from files resets the estimate to the
    actual size.
    """
    path = scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Settings are reference-counted across concurrent jobs and unset when the last job exits.
    """
    with _fallback_lock:
        applied_keys = [
            key
            for key in settings
            if _fallback_users[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _fallback_users[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _fallback_lock:
            for key in applied_keys:
                _fallback_users[spark, key] -= 1
                if not _fallback_users[spark, key]:
                    del _fallback_users[spark, key]
                    spark.conf.unset(key)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit task size, so larger inputs produce more tasks instead of larger ones.

    Shuffles start with many partitions, which AQE coalesces to a fixed target size.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(shuffle_partitions(spark), _PARTITIONS_PER_CORE * num_cores)
    return fallback_settings(
        spark, {**_TASK_SIZE_SETTINGS, _INITIAL_PARTITIONS_SETTING: str(num_partitions)}
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
