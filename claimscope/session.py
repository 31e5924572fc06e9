"""SparkSession creation and configuration for this library's workloads."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A task can sort or aggregate this many rows, even full claim records, in a few hundred MB.
ROWS_PER_TASK = 500_000

# Performance settings only; they do not affect results.
RUNTIME_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8000 bytes, and whole-stage codegen for cleaning 30
    # columns far exceeds that. With these limits Spark splits the code and runs 3x faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "24",
    # Parsing and scoring cost far more per byte than reading, so parallelize small inputs too.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long strings would otherwise be sent to each Python worker in 64 MB Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to config keys that are not explicitly set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` to a running session without overriding explicit settings."""
    _set_defaults(spark, RUNTIME_DEFAULTS)
    if is_local(spark):
        _set_defaults(
            spark, {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of a block without overriding explicit settings."""
    applied_keys = _set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` falls back to spark-submit's."""
    builder = SparkSession.builder.appName("claimscope")
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within `ROWS_PER_TASK`."""
    return max(shuffle_partitions(spark), -(-row_count // ROWS_PER_TASK))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as '10MB' in bytes."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]
