"""The prediction log table, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wayrank.errors import DataQualityError
from wayrank.schemas import PREDICTION_LOG, REQUEST_FIELDS
from wayrank.sources import storage
from wayrank.sources.insert_only import InsertOnlyTable
from wayrank.sources.workspace import materialize, releasing_checkpoints

_SCHEMA = StructType([*PREDICTION_LOG.schema, StructField("log_date", DateType())])

_MISSING_FIELDS_CONDITION = " OR ".join(
    [
        *(f"{name} IS NULL" for name in ("log_id", "created_at", "predictions")),
        *(f"input.{name} IS NULL" for name in REQUEST_FIELDS.names),
        "exists(predictions, pick -> pick.country IS NULL OR pick.probability IS NULL)",
    ]
)


class PredictionLog:
    """An append-only log, deduplicated by ``log_id``.

    Before each append, the min and max IDs are indexed by date and ID length. Later appends check for duplicates
    only in partitions with overlapping ID ranges, so monotonically increasing IDs never scan old partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._ranges = f"{path}/_index/ranges"
        self._table = InsertOnlyTable(spark, path, _SCHEMA, ("log_id",), "log_date")

    def read(self) -> DataFrame:
        """Return all entries. Filtering on ``log_date`` enables partition pruning."""
        return self._table.read()

    def append(self, entries_df: DataFrame) -> None:
        """Append entries not already in the log. Reject the whole batch if any required field is null."""
        with releasing_checkpoints():
            entries_df = materialize(
                entries_df.withColumn("log_date", F.expr("date(created_at)")).distinct()
            )
            invalid_row = (
                entries_df.filter(_MISSING_FIELDS_CONDITION).select("log_id").first()
            )
            if invalid_row:
                raise DataQualityError(
                    f"log entry {invalid_row.log_id} has a null field"
                )
            existing_df = self.days_that_may_hold(entries_df)
            _compute_id_ranges(entries_df).write.mode("append").parquet(self._ranges)
            self._table.insert_absent(entries_df, existing_df)

    def days_that_may_hold(self, entries_df: DataFrame) -> DataFrame | None:
        """Read the date partitions whose ID ranges overlap those of ``entries_df``, or return None if none do."""
        if not storage.exists(self._spark, self._path):
            return None
        if not storage.exists(self._spark, f"{self._ranges}/_SUCCESS"):
            _compute_id_ranges(self.read()).write.mode("append").parquet(self._ranges)
        incoming_ranges = entries_df.groupBy(F.length("log_id").alias("width"))
        incoming_ranges = incoming_ranges.agg(
            F.min("log_id").alias("first"), F.max("log_id").alias("last")
        )
        overlaps_df = (
            self._spark.read.parquet(self._ranges)
            .join(incoming_ranges, "width")
            .filter("low <= last AND high >= first")
        )
        candidate_paths = (
            f"{self._path}/log_date={day}"
            for (day,) in overlaps_df.select("log_date").distinct().collect()
        )
        paths = [path for path in candidate_paths if storage.exists(self._spark, path)]
        return (
            self._spark.read.schema(_SCHEMA)
            .option("basePath", self._path)
            .parquet(*paths)
            if paths
            else None
        )


def _compute_id_ranges(entries_df: DataFrame) -> DataFrame:
    grouped = entries_df.groupBy("log_date", F.length("log_id").alias("width"))
    return grouped.agg(F.min("log_id").alias("low"), F.max("log_id").alias("high"))
