"""Corpus table specs and shared helpers for preparing operator input."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayrank.schemas import INT, LONG, TEXT, TableSpec, struct
from wayrank.sources.workspace import materialize

DOCUMENTS = TableSpec(
    "documents", struct(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
)
LABELS = TableSpec("labels", struct(doc_id=LONG, quality=INT, toxic=INT))
BENCHMARK = TableSpec("benchmark", struct(item_id=LONG, text=TEXT))


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``, dropping rows with a null ``doc_id``."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def choose_num_partitions(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return a partition count giving about ``target_size`` each, and at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((total_size or 0) / target_size),
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files immediately instead of waiting for garbage collection."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
