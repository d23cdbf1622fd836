"""Spark session setup."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs repeat similar small queries, so cache generated code and reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Slicing relies on whole-stage codegen, which Spark disables by default above 100 columns.
    "spark.sql.codegen.maxFields": "1000",
}

ARROW_BATCH_BYTES = 4 << 20

# A local JVM runs for only minutes, much of it in JIT compilation, so tune for fast warm-up.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m "
    "-XX:ReservedCodeCacheSize=512m -XX:CICompilerCount=8"
)


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, with the recommended settings."""
    builder = SparkSession.builder.appName("wearwatch")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str = "8g",
) -> SparkSession:
    """Get or create a local session with minimal logging and one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    spark = cluster_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            **(settings or {}),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one: cluster under ``spark-submit``, otherwise local."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        cluster_session(settings)
        if is_spark_submit
        else local_session(settings=settings)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``ARROW_BATCH_BYTES`` within a ``with`` block.

    Spark's default of 10,000 rows per batch is far too large when each row holds an array of data.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
