"""Read Parquet tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayrank.errors import DataQualityError
from wayrank.schemas import TableSpec
from wayrank.sources.folders import HIDDEN_FILE_MESSAGE, DirectoryListing


def get_table_path(data_dir: str, table: TableSpec) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Load a table from ``data_dir`` without validating that its declared columns are present."""
    return spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))


def read_parquet(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read the declared columns present in any file. Fail on missing required columns or hidden Parquet files."""
    listing = DirectoryListing(spark, path, table.name)
    if hidden_files := [name for name in listing.hidden if name.endswith(".parquet")]:
        raise DataQualityError(f"{path}: {hidden_files[0]} {HIDDEN_FILE_MESSAGE}")
    recursive_lookup = any(
        "=" not in segment
        for name in listing.visible
        for segment in name.split("/")[:-1]
    )
    available_columns = spark.read.parquet(
        path, mergeSchema=True, recursiveFileLookup=recursive_lookup
    ).columns
    missing_columns = [name for name in table.required if name not in available_columns]
    if missing_columns:
        raise DataQualityError(f"{path} lacks the required columns {missing_columns}")
    read_schema = StructType(
        [field for field in table.schema if field.name in available_columns]
    )
    return spark.read.schema(read_schema).parquet(
        path, recursiveFileLookup=recursive_lookup
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, such as a report or model parameters."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
