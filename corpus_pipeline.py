"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. All stages but the last return exactly the columns of the documents table. Rows with a null
id are dropped. No stage drops a row for having null or empty text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayrank.llm.decontamination import find_overlaps
from wayrank.llm.documents import BENCHMARK, DOCUMENTS, LABELS
from wayrank.llm.jaccard_join import near_duplicates
from wayrank.llm.queries import TOXICITY_THRESHOLD, packing_manifest
from wayrank.llm.substring_dedup import remove_repeated_passages
from wayrank.llm.toxicity import fit_toxicity
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.tables import load
from wayrank.sources.workspace import create_scratch_dir

COLUMNS = DOCUMENTS.schema.names


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours."""
    scored_df = fit_toxicity(docs, load(spark, sf_dir, LABELS)).score(
        _select_documents(docs)
    )
    return scored_df.filter(
        (F.col("score") < TOXICITY_THRESHOLD) | (F.size("evidence") == 0)
    ).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, deduplicated to one row per id."""
    docs = _select_documents(docs)
    components = near_duplicates(docs).groupBy("doc_id")
    components = components.agg(
        F.min("component_id").alias("first_id"), F.count("*").alias("rows")
    )
    duplicates_df = broadcast_if_small(
        components.filter("first_id < doc_id OR rows > 1")
    )
    unique_df = docs.join(duplicates_df, "doc_id", "left_anti")
    repeated_ids_df = duplicates_df.filter("first_id = doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*map(F.desc, COLUMNS))
    )
    deduped_df = (
        docs.join(repeated_ids_df, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unique_df.unionByName(deduped_df.drop("place"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose all their words."""
    flagged_df = _select_documents(docs).withColumn(
        "has_text", F.col("text").isNotNull()
    )
    deduped_df = remove_repeated_passages(
        flagged_df, carry=("lang", "source", "n_chars", "has_text")
    )
    column_updates = {
        "text": F.when(F.col("has_text"), F.col("text")),
        "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        ),
    }
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .withColumns(column_updates)
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, including all rows that share their id."""
    contaminated_ids_df = (
        find_overlaps(docs, load(spark, sf_dir, BENCHMARK)).select("doc_id").distinct()
    )
    return _select_documents(docs).join(
        broadcast_if_small(contaminated_ids_df), "doc_id", "left_anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source mixture; return one row per segment."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = load(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS).filter(F.col("doc_id").isNotNull())
