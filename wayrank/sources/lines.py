"""Read text files as numbered lines, in parallel even within a single large file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayrank.operators.ordering import add_presorted_row_number
from wayrank.sources.folders import DirectoryListing
from wayrank.sources.tables import create_literal_df

_FILE_NAME_PARTITION_PREFIX = "file_name="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as ``file_name``, ``line_no`` (1-based) and ``line``.

    ``file_name`` is the path relative to the directory. A file may also be split into parts stored as
    ``file_name=<name>/<part>``, which are concatenated in name order. Lines may end in LF or CRLF. So that
    validation covers every file, an empty file yields one empty line and a hidden file yields one null line.
    """
    listing = DirectoryListing(spark, path, "delivered files")
    parts_df = (
        listing.reader()
        .text(path, lineSep="\n")
        .select(
            listing.relative_path().alias("part"),
            F.col("_metadata.file_block_start").alias("block"),
            F.expr("trim(TRAILING char(13) FROM value) AS line"),
        )
    )
    name_expr = f"url_decode(replace(substring_index(substr(part, {len(_FILE_NAME_PARTITION_PREFIX) + 1}), '/', 1), '+', '%2B'))"
    named_df = parts_df.withColumn(
        "file_name",
        F.expr(
            f"if(startswith(part, '{_FILE_NAME_PARTITION_PREFIX}'), {name_expr}, part)"
        ),
    )

    # Each file split is read sequentially by a single task, so its lines are already in order.
    numbered_df = add_presorted_row_number(
        named_df, "line_no", ["file_name"], ["part", "block"]
    )
    lines_df = numbered_df.select("file_name", "line_no", "line")
    unpartitioned_files = {
        name
        for name in listing.visible
        if not name.startswith(_FILE_NAME_PARTITION_PREFIX)
    }
    first_line_rows = (
        numbered_df.filter("line_no = 1").select("part").collect()
        if unpartitioned_files
        else []
    )
    placeholder_rows = [
        (name, 1, "")
        for name in unpartitioned_files - {row.part for row in first_line_rows}
    ]
    placeholder_rows += [(name, 1, None) for name in listing.hidden]
    return lines_df.union(
        create_literal_df(
            spark, placeholder_rows, "file_name string, line_no bigint, line string"
        )
    )
