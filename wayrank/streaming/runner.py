"""Run file-source streaming queries that write micro-batches to tables.

No query uses a watermark, because arbitrarily late data must still be processed. All state is kept in Spark's
state store, so computing a batch does not read the output of earlier batches. Spark replays the last batch
on restart, which is safe because all table writes are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayrank.schemas import TableSpec
from wayrank.sources import storage
from wayrank.sources.workspace import releasing_checkpoints

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. '1 minute'), the query processes available data and stops."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, path: str, table: TableSpec, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    if not storage.is_directory(spark, storage.require_path(spark, path, table.name)):
        # The file source requires a directory or a glob, so convert the file name to a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(path)
    )


def start(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and its name.

    Batch names are stable across replays, and the checkpoint is stored under ``output``. State is kept on disk
    in RocksDB unless the session configures another provider. State is committed only if ``write_batch``
    consumes all rows, even for a replayed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_checkpoints():
            write_batch(batch_df, f"batch-{batch_id}")

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger_options)
    )
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)
