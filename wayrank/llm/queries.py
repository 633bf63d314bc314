"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayrank.llm import records
from wayrank.llm.decontamination import flag_contaminated
from wayrank.llm.documents import BENCHMARK, DOCUMENTS, LABELS
from wayrank.llm.jaccard_join import near_duplicates
from wayrank.llm.packing import pack_by_mixture
from wayrank.llm.quality import evaluate_quality
from wayrank.llm.sharding import assign_shards
from wayrank.llm.substring_dedup import remove_repeated_passages
from wayrank.llm.suffix_dedup import remove_repeated_bytes
from wayrank.llm.tokens import count_tokens, tokenizer_file
from wayrank.llm.toxicity import fit_toxicity
from wayrank.sources.tables import load
from wayrank.sources.workspace import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.5
SHARDS = range(256)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(load(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token sequences matching the corpus's source mixture."""
    return packing_manifest(load(spark, data_dir, DOCUMENTS))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the given documents and return their pieces, with token ids replaced by a checksum."""
    pieces = pack_by_mixture(docs, tokenizer_file(BYTE_TOKENIZER), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicates(load(spark, data_dir, DOCUMENTS))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-token span of a benchmark item, allowing up to two substitutions."""
    return flag_contaminated(
        load(spark, data_dir, DOCUMENTS), load(spark, data_dir, BENCHMARK)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(load(spark, data_dir, DOCUMENTS))
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        load(spark, data_dir, DOCUMENTS), tokenizer_file(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word spans that occur in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(load(spark, data_dir, DOCUMENTS))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, from a model trained with 20% of the labels held out."""
    docs = load(spark, data_dir, DOCUMENTS)
    model = fit_toxicity(docs, load(spark, data_dir, LABELS).filter(~_is_held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record."""
    path = create_scratch_dir(spark, "records")
    records.write_records(
        load(spark, data_dir, DOCUMENTS), path, tokenizer_file(WORD_TOKENIZER), END_ID
    )
    records_df = records.read_records(records.read_index(spark, path), path)
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its slot and its assignment across 256 shards."""
    return assign_shards(load(spark, data_dir, DOCUMENTS), SHARDS)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
