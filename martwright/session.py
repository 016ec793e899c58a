"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Streams never drop late data, so state grows with key cardinality and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One seller, product or zip may hold a third of the rows; that skew justifies an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_STORE_SETTINGS,
    # A load compiles hundreds of stages; the default cache size of 100 forces recompiles every run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("martwright").config(
        map=SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run independent jobs concurrently and yield their results in submission order.

    This lets small tables load on executors that a large table leaves idle. The first exception in
    submission order is raised after all jobs have finished.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
        yield from (future.result() for future in futures)


def run_all(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and wait for all results."""
    return list(run_concurrently(spark, jobs))
