"""Helpers for reading and writing files on shared storage directly from tasks."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from wayrank.sources import storage


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host, so that tasks resolve it to the same location as Spark."""
    file_system, resolved = storage.resolve_path(spark, path)
    return file_system.makeQualified(resolved).toString()


def get_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI produced by ``qualify_path``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
