"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution (AQE) splits skewed join partitions; see wearwatch.operators.skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Flight files are only 1-2 KB. The default open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams rerun the same plans every micro-batch and generate more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def session_builder(app_name: str = "wearwatch") -> SparkSession.Builder:
    """Return a builder with the recommended settings. They do not affect results, so any session works."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all actions to finish before raising the first failure, so none is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
