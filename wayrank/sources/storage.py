"""File utilities for any file system Spark is configured to use: HDFS, object stores or local disk."""

import json

from pyspark.sql import SparkSession

from wayrank.errors import MissingInputError


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``MissingInputError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"no {description} at {path}")
    return path


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        uri.rpartition("/")[2]
        for uri in _get_file_uris(spark, file_system.listStatus(hadoop_path))
    )


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    file_system, target_path = resolve_path(spark, path)
    temp_path = target_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``."""
    file_system, hadoop_path = resolve_path(
        spark, require_path(spark, path, "saved file")
    )
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """List files recursively, returning the root URI and relative paths. A single file's root is its parent."""
    file_system, hadoop_path = resolve_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    if not file_system.isDirectory(hadoop_path):
        return hadoop_path.getParent().toString().rstrip("/"), [hadoop_path.getName()]
    root = hadoop_path.toString().rstrip("/")
    files = []
    pending_dirs = [hadoop_path.toString()]
    while pending_dirs:
        statuses = file_system.listStatus(resolve_path(spark, pending_dirs.pop())[1])
        for uri, status in zip(_get_file_uris(spark, statuses), statuses):
            (pending_dirs if status.isDirectory() else files).append(uri)
    return root, sorted(uri[len(root) + 1 :] for uri in files)


def _get_file_uris(spark: SparkSession, statuses) -> list[str]:
    """Return the URIs of ``statuses``, fetched from the JVM as one string to avoid a Py4J call per entry."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_uris = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return joined_uris.split("\0") if joined_uris else []
