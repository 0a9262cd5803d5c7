"""Helpers for creating and configuring a session and running Spark jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, ``spark-submit`` supplies the settings instead."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Streams and iterative fits reuse query plans, which overflow the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("pacewright")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def unless_configured(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python workers to about 1 MiB, unless configured.

    Spark's default of 10,000 rows is many times larger when each row holds a wide matrix, and a
    worker needs several copies of its batch in memory.
    """
    return unless_configured(spark, _ARROW_BATCH_BYTES_SETTING, 2**20)


def run_together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
