"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_table_df
from wayrank.llm.documents import DOCUMENTS

# Column names that operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "block",
    "stamp",
    "digest",
    "to",
    "carried",
    "count",
    "size",
    "n_words",
    "n_tokens",
    "ids",
    "queue",
    "rank",
    "score",
    "evidence",
    "toxic",
    "seed",
    "item_id",
    "kept",
    "component_id",
    "first_id",
    "place",
    "slot",
    "shard",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "aeioubdklmnstéñ"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


def make_document_rows(texts: list[str | None]) -> list[dict]:
    """Build document rows with non-contiguous ids (some negative) and a third of the rows from one source."""
    return [
        {
            "doc_id": 7 * i - 20,
            "text": text,
            "lang": (None, "en", "en", "fr")[i % 4],
            "source": ("web", "books", None, "web", "code", "news")[i % 6],
            "n_chars": None if text is None else len(text),
        }
        for i, text in enumerate(texts)
    ]


def odd_corpus(seed: int = 1) -> list[dict]:
    """Build an edge-case corpus.

    Covers exact and near duplicates, shared passages, blank and very long texts, duplicate rows and ids,
    and a null id.
    """
    rng = random.Random(seed)
    bases = [random_text(rng, rng.randint(20, 150)) for _ in range(12)]
    passage = random_text(rng, 30)
    texts = [
        *bases,
        *bases[:3],
        *[bases[3]] * 8,
        bases[4].upper(),
        bases[5].replace(" ", " \t\n"),
    ]
    texts += [edited(rng, base, n_edits) for base in bases for n_edits in (1, 3)]
    texts += [
        f"{random_text(rng, prefix_len)} {passage}\n{random_text(rng, 9)}"
        for prefix_len in range(16)
    ]
    texts += [
        " ".join(passage.split()[start : start + length])
        for start in range(7)
        for length in (12, 13)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\x0b",
        "one",
        "ONE",
        "two words",
        "a b \x00 c",
        "x" * 49,
        "x" * 49,
        "x" * 50,
    ]
    texts += [
        "x" * 300,
        "ab " * 200,
        "ab " * 90,
        "語" * 40,
        "語" * 17,
        f"{random_text(rng, 30_000)} {bases[0]}",
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts)
    duplicate_row = {"doc_id": 2**40, "text": random_text(rng, 60)}
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        rows[9],
        {"doc_id": None, "text": bases[1]},
    ]


def normalize_rows(rows: list[dict]) -> list[dict]:
    """Drop rows with a null id, replace null text with an empty string, and sort by id and text."""
    valid_rows = (
        {**row, "text": row["text"] or ""} for row in rows if row["doc_id"] is not None
    )
    return sorted(valid_rows, key=lambda row: (row["doc_id"], row["text"].encode()))


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return (
        create_table_df(spark, DOCUMENTS, rows)
        .coalesce(2)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )
