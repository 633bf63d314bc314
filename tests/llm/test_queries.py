"""Test the predefined queries on full tables against pure Python reference implementations.

Queries with a SQL equivalent are tested alongside their operators.
"""

import hashlib
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import normalize_rows, split_words
from tests.llm.test_repeats import expected_removal_masks
from tests.llm.test_tokens import whole_text_encoder
from tests.support import collect_by_key
from wayrank.llm import queries
from wayrank.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def texts(small_data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in normalize_rows(read(small_data_dir, "documents"))
    }


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def encode_with_end_id(text: str, tokenizer: str) -> list[int]:
    return [*whole_text_encoder(tokenizer_file(tokenizer))(text), queries.END_ID]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_suffix_dedup(spark, small_data_dir, texts):
    encoded = [(doc_id, text.encode()) for doc_id, text in texts.items()]
    expected = []
    for (doc_id, text), mask in zip(encoded, expected_removal_masks(encoded, 50)):
        digest = hashlib.sha256(
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                sum(is_removed for is_removed, _ in groupby(mask)),
                digest,
            )
        )
    assert (
        sorted(map(tuple, queries.suffix_dedup(spark, small_data_dir).collect()))
        == expected
    )


def test_mixture_packing(spark, small_data_dir, texts):
    tokens_by_doc = {
        doc_id: encode_with_end_id(text, queries.BYTE_TOKENIZER)
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    for segment in sorted(queries.mixture_packing(spark, small_data_dir).collect()):
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == checksum(
            tokens_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ]
        )
        assert segment.offset + segment.length <= 2048
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_token_counts(spark, small_data_dir, texts):
    counts = {
        doc_id: len(encode_with_end_id(text, queries.BYTE_TOKENIZER)) - 1
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert (
        sorted(map(tuple, queries.token_counts(spark, small_data_dir).collect()))
        == expected
    )


def test_token_records(spark, small_data_dir, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        token_ids = encode_with_end_id(text, queries.WORD_TOKENIZER)
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_records(spark, small_data_dir).collect()))
        == expected
    )


def test_decontamination_flags_all_exact_matches_and_requires_ngram_overlap(
    spark, data_dir
):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        words = split_words(text)
        return {tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)}

    items = [item["text"] for item in read(data_dir, "benchmark")]
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item, n) for item in items)) for n in (13, 4)
    )
    flags = collect_by_key(queries.decontamination(spark, data_dir), "doc_id")
    assert any(row["contaminated"] for row in flags.values())
    for row in read(data_dir, "documents"):
        has_long_match = bool(extract_ngrams(row["text"], 13) & long_ngrams)
        has_short_match = bool(extract_ngrams(row["text"], 4) & short_ngrams)
        assert has_long_match <= flags[row["doc_id"]]["contaminated"] <= has_short_match


def test_quality_rules_agree_with_unseen_labels(spark, data_dir):
    results = collect_by_key(queries.quality_rules(spark, data_dir), "doc_id")
    labelled = [
        (results[label["doc_id"]], label["quality"])
        for label in read(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == quality
                for row, quality in labelled
                if row["n_words"] >= 50
            ]
        )
        > 0.97
    )


def test_sharding(spark, small_data_dir, texts):
    sharded_rows = collect_by_key(queries.sharding(spark, small_data_dir), "doc_id")
    assert {doc_id: row["text"] for doc_id, row in sharded_rows.items()} == texts
    assert max(Counter(row["shard"] for row in sharded_rows.values()).values()) < 8
