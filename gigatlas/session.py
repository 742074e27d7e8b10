"""Spark session setup and concurrent submission of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("gigatlas").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A full run compiles several hundred classes, but the default cache holds only 100.
            "spark.sql.codegen.cache.maxEntries": "4000",
            **(conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files before its next periodic cleanup."""
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small stages do not leave executors idle.

    Waits for all tasks to finish, then re-raises the first exception in task order, if any.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inherit_job_group(task)) for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
