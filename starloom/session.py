"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load compiles several hundred small classes; cache them so later loads and micro-batches can reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Writes report their constraint metrics through this queue, which must not drop events on a busy cluster.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the recommended settings, which do not affect job results.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. An exception is raised only after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
