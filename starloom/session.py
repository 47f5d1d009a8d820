"""Spark session setup and the configuration that the jobs rely on."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the thresholds: Spark measures skew in bytes, and hot-key rows compress far better.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join, which avoids sorting the facts, if no build partition exceeds this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One megabyte of fact data is about 100,000 rows, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Data expands tenfold when read, and each task should sort by month partition without spilling.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Listing ten years of monthly partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# The streams never drop late rows, so their state keeps growing. Store it on disk, not on the heap.
STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Stream-stream joins use one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load generates more than the default 100 classes, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the job and state store settings without overriding explicitly configured values.

    All state store settings are skipped if a state store provider is already configured.
    """
    configured_provider = spark.conf.get(_STATE_STORE, None)
    for key, value in (
        JOB_SETTINGS if configured_provider else JOB_SETTINGS | STATE_SETTINGS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
