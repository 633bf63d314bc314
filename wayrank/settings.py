"""Size thresholds at which operators switch execution strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """An integer limit that can be overridden per session with ``--conf <key>=<value>``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups above this row count are treated as skewed and split across multiple tasks.
MAX_GROUP_ROWS = ConfigLimit("spark.wayrank.maxGroupRows", 100_000)

# Approximate row limit per task in keyed aggregations, which keeps task memory bounded as the input grows.
MAX_TASK_ROWS = ConfigLimit("spark.wayrank.maxTaskRows", 250_000)

# Lookup tables up to this size use a broadcast join; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.wayrank.maxBroadcastBytes", 32 * 1024 * 1024)

# Maximum number of values (hot keys, vocabulary entries, partitions) inlined in a query plan as literals.
MAX_INLINE_VALUES = ConfigLimit("spark.wayrank.maxInlineValues", 2_048)

# The nearest-neighbour search partitions each class into cells of at most this many points.
MAX_CELL_POINTS = ConfigLimit("spark.wayrank.maxCellPoints", 2_048)
