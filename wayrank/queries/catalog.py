"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayrank.queries import (
    clickstream,
    evaluation,
    features,
    profiles,
    resampling,
    service,
    streams,
    training,
)
from wayrank.sources.editions import Edition, publishing


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            clickstream,
            evaluation,
            features,
            profiles,
            resampling,
            service,
            streams,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> Edition:
    """Run a named query on a directory of Parquet tables and publish its ``result``."""
    with publishing(spark, output) as version:
        named_queries()[query](spark, data_dir).write.parquet(version.part("result"))
        version.manifest["query"] = query
    return version
