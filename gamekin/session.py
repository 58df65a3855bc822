"""SparkSession helpers and the configuration that the jobs are tuned for."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Applied to any session while the library computes a table: split skewed join partitions and
# clean up shuffle files as soon as the table is written.
STEP_SETTINGS = {
    **_SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
SETTINGS = {
    **_SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("gamekin").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    n_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if is_local(spark) else "200"
    )
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that the cluster does not idle between stages."""
    # Apply the settings around the whole pool so a finished step cannot reset them for the others.
    with settings_applied(spark, STEP_SETTINGS), ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
