"""Atomic, versioned publishing of job outputs.

A location contains one directory per version::

    features/v00000001.run.5f0c2a9e/{table/, quarantine/, _manifest.json}

A version is committed once its manifest exists, and readers use the latest committed version. A rerun therefore
replaces all of a job's outputs atomically, and a failed run leaves the previous version current. Nothing is
ever deleted from a location. Concurrent writers to the same location are not supported.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from wayrank.errors import MissingInputError
from wayrank.sources import storage

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
_VERSION_DIR_PATTERN = re.compile(
    r"v(?P<number>[0-9]{8})\.(?P<tag>[A-Za-z0-9_-]+)\.[0-9a-f]{8}"
)


@dataclass(frozen=True)
class Edition:
    """The outputs of a single run, with their metadata in ``manifest``."""

    path: str
    number: int
    tag: str
    manifest: dict = field(default_factory=dict)

    def part(self, name: str) -> str:
        """Return the path of the output ``name`` within this version."""
        return f"{self.path}/{name}"


def iter_published_versions(
    spark: SparkSession, location: str, tag: str | None = None, up_to: int | None = None
) -> Iterator[Edition]:
    """Yield committed versions, newest first, optionally filtered by ``tag`` and maximum version number ``up_to``."""
    for dir_name in reversed(storage.list_names(spark, location)):
        match = _VERSION_DIR_PATTERN.fullmatch(dir_name)
        manifest_path = f"{location}/{dir_name}/{MANIFEST_FILE}"
        is_candidate = (
            match
            and tag in (None, match["tag"])
            and (up_to is None or int(match["number"]) <= up_to)
        )
        if is_candidate and storage.exists(spark, manifest_path):
            manifest = storage.read_json(spark, manifest_path)
            yield Edition(
                f"{location}/{dir_name}", int(match["number"]), match["tag"], manifest
            )


def get_current_version(
    spark: SparkSession, location: str, description: str = "published output"
) -> Edition:
    """Return the latest committed version, or raise ``MissingInputError`` if there is none."""
    latest_version = next(iter_published_versions(spark, location), None)
    if latest_version is None:
        raise MissingInputError(f"no {description} at {location}")
    return latest_version


@contextmanager
def publishing(
    spark: SparkSession, location: str, tag: str = "run"
) -> Iterator[Edition]:
    """Yield the next version to write to, and commit it if the block exits without an error."""
    previous_version = next(iter_published_versions(spark, location), None)
    version_number = previous_version.number + 1 if previous_version else 1
    dir_name = f"v{version_number:08d}.{tag}.{uuid.uuid4().hex[:8]}"
    if not _VERSION_DIR_PATTERN.fullmatch(dir_name):
        raise ValueError(f"{tag!r} may hold only letters, digits, '-' and '_'")
    version = Edition(f"{location}/{dir_name}", version_number, tag)
    yield version
    storage.write_json(spark, version.part(MANIFEST_FILE), version.manifest)
    log.info("published %s", version.path)
