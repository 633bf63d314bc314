"""Checkpoints and scratch data, kept on shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wayrank.errors import WayrankError
from wayrank.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scoped_checkpoints = ContextVar("short_lived", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    spark_context = spark.sparkContext
    with _setup_lock:
        active_dir = spark_context.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if checkpoint_dir is None:
            if spark_context.master.partition("[")[0] != "local":
                raise WayrankError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wayrank-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if active_dir is None:
            spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Checkpoint:
    """A checkpointed DataFrame whose files can be deleted before the application exits."""

    def __init__(self, df: DataFrame):
        get_checkpoint_dir(df.sparkSession)
        self.frame = df.checkpoint()

    def release(self) -> None:
        """Delete this checkpoint's files. Its DataFrame cannot be read afterwards."""
        checkpoint_path = (
            self.frame._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        file_system, hadoop_path = storage.resolve_path(
            self.frame.sparkSession, checkpoint_path
        )
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    checkpoint = Checkpoint(df)
    if (checkpoints := _scoped_checkpoints.get()) is not None:
        checkpoints.append(checkpoint)
    return checkpoint.frame


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints materialized in the block, regardless of Spark's cleaner settings."""
    checkpoints = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint.release()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/wayrank-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = storage.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir
