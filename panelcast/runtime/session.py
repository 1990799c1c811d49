"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITION_BYTES = 16 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The full feature table alone generates about enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site per expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings only affect performance, never results.
PERFORMANCE_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, which wide feature projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "panelcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults; `settings` override them."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=config)
    spark = (builder if master is None else builder.master(master)).getOrCreate()
    apply_performance_defaults(spark)
    return spark


def apply_performance_defaults(spark: SparkSession) -> None:
    """Apply `PERFORMANCE_DEFAULTS` without overriding explicitly configured values."""
    set_if_unset(spark, PERFORMANCE_DEFAULTS)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Size shuffle partitions based on the input size, unless already configured.

    Packed series expand about 40x when melted and sorted, so the target partition size is well
    below Spark's default. Adaptive query execution coalesces undersized partitions.
    """
    target_count = min(input_bytes // SHUFFLE_PARTITION_BYTES, MAX_SHUFFLE_PARTITIONS)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            max(target_count, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
    }
    set_if_unset(spark, shuffle_settings)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that jobs with few tasks share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def setting_where_unset(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Like `set_if_unset`, but only for the duration of the `with` block."""
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)
