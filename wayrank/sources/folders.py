"""Input directory listings, used to detect files that Spark's readers silently skip."""

import re

from pyspark.sql import Column, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wayrank.sources import storage

HIDDEN_FILE_MESSAGE = "has a name that starts with _ or . and cannot be read"

# The percent-encoded URI of a row's source file, available directly after the read.
FILE_URI_COLUMN = "_metadata.file_path"

# Non-data files created by writers: commit markers, checksums, summary files and uncommitted task output.
_METADATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_(common_)?metadata|_(started|committed)_[^/]+|\.[^/]+\.crc|_(temporary|spark_metadata)/.*)$"
)


class DirectoryListing:
    """Relative paths of the data files at or under ``path``, split into ``visible`` and ``hidden`` to Spark."""

    def __init__(self, spark: SparkSession, path: str, description: str):
        self._spark = spark
        self.root, files = storage.list_files(
            spark, storage.require_path(spark, path, description)
        )
        data_files = [name for name in files if not _METADATA_FILE_PATTERN.search(name)]
        self.hidden = [
            name
            for name in data_files
            if re.search(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$", name)
        ]
        self.visible = sorted(set(data_files) - set(self.hidden))

    def reader(self) -> DataFrameReader:
        """Return a reader with recursive file lookup enabled."""
        return self._spark.read.option("recursiveFileLookup", True)

    def relative_path(self, uri_column: str = FILE_URI_COLUMN) -> Column:
        """Convert the file URI in ``uri_column`` to a path relative to the listing root."""
        decoded_uri = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded_uri, F.lit(len(self.root) + 2))

    def uri_of(self, relative_path: str) -> str:
        """Return the URI of a listed file as it appears in ``FILE_URI_COLUMN``."""
        return (
            storage.resolve_path(self._spark, f"{self.root}/{relative_path}")[1]
            .toUri()
            .toString()
        )
