"""Country and population lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.domain import LABEL
from wayrank.schemas import AGE_GENDER_BUCKETS, COUNTRIES
from wayrank.sources.csv_tables import read_csv


def read_lookups(
    spark: SparkSession, countries_path: str, buckets_path: str
) -> DataFrame:
    """Left join population buckets to country attributes, which are null for unmatched countries."""
    countries_df = read_csv(spark, countries_path, COUNTRIES)
    buckets_df = read_csv(spark, buckets_path, AGE_GENDER_BUCKETS)
    country_columns = [name for name in countries_df.columns if name != LABEL]
    return buckets_df.join(countries_df, LABEL, "left").select(
        *buckets_df.columns, *country_columns
    )
