"""SparkSession configuration and concurrent execution of independent Spark actions."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_SQL_SETTINGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # JVM case mappings are sufficient here, and ICU's take seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Arrow string batches are copied several times off-heap, where executor memory is tightest.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Without concurrent writers, a task writing to a few partitions sorts all its rows and spills.
    MAX_CONCURRENT_WRITERS_KEY: "32",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a table's year partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # One micro-batch of the warehouse sync generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state holds one row per plan and may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required SQL settings to a running session."""
    for key, value in _SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("coverloom")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. If a step fails, its error is raised after all steps finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                inherit_properties(partial(contextvars.copy_context().run, step))
            )
            for step in steps
        ]
        return [future.result() for future in futures]
