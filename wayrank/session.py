"""SparkSession setup and helpers for running independent steps concurrently."""

import pickle
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import (
    Broadcast,
    SparkConf,
    SparkContext,
    cloudpickle,
    inheritable_thread_target,
)
from pyspark.sql import SparkSession

T = TypeVar("T")

_concurrent_steps = ContextVar("steps_running", default=1)

RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide codegen stages must be split instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``options`` and the cluster config override the recommended defaults."""
    builder = SparkSession.builder.appName("wayrank")
    if master is not None:
        builder = builder.master(master)
    overrides = dict(options or {})
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    cluster_conf = SparkConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SPARK_CONF.items()
        if not cluster_conf.contains(key)
    }
    return builder.config(map={**defaults, **overrides}).getOrCreate()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], T]], max_workers: int = 10
) -> list[T]:
    """Submit the Spark jobs of independent steps from a thread pool and return the results in input order."""
    concurrency = _concurrent_steps.get() * min(len(steps), max_workers)

    def run_step(step: Callable[[], T]) -> T:
        _concurrent_steps.set(concurrency)
        return step()

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_step), step
            )
            for step in steps
        ]
        return [future.result() for future in futures]


def get_cores_per_step(spark: SparkSession) -> int:
    """Return the number of cores available to the calling step, assuming concurrent steps share them evenly."""
    return max(1, spark.sparkContext.defaultParallelism // _concurrent_steps.get())


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definition, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
