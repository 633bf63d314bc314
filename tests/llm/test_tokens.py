"""Tests for token counting, packing and records, compared with the tokenizer libraries on unsplit text."""

import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    odd_corpus,
    random_text,
    make_document_rows,
)
from tests.support import physical_plan, collect_rows
from wayrank.errors import DataQualityError, WayrankError
from wayrank.llm.packing import Schedule, assemble_sequences, pack_by_mixture
from wayrank.llm.records import (
    frame_record,
    read_index,
    read_record,
    read_records,
    read_shuffled,
    write_records,
)
from wayrank.llm.tokens import Encoder, count_tokens, tokenizer_file

EDGE_CASE_STRINGS = [
    *"aZs9 .,!*×÷ßÉЯ'\n\t\r\x0b\x1c\x00\x7f\x85\xa0́   　éΣİ語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]


@cache
def whole_text_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def tiny_batch_encoder(name: str) -> Encoder:
    return Encoder(tokenizer_file(name), batch_bytes=16)


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    expected = [whole_text_encoder(tokenizer_file(name))(text) for text in texts]
    encoder = tiny_batch_encoder(name)
    batch = pa.array(["skipped", *texts])[1:]
    ids, offsets = encoder.encode(batch, 1)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*text_ids, 1] for text_ids in expected
    ]
    assert encoder.count(batch).tolist() == [*map(len, expected)]


def test_text_is_not_split_for_tokenizer_with_different_boundaries(
    byte_tokenizer, tmp_path
):
    config = json.loads(Path(byte_tokenizer).read_text())
    path = tmp_path / "spaced.json"
    config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    text = "first line.\nsecond, third"
    assert Encoder(str(path)).encode(pa.array([text]), 1)[0].tolist() == [
        *whole_text_encoder(str(path))(text),
        1,
    ]


@pytest.mark.parametrize("corpus", [odd_corpus, list])
def test_token_counts(spark, byte_tokenizer, corpus):
    counts_df = count_tokens(
        create_documents_df(spark, corpus()), byte_tokenizer, batch_bytes=9_000
    )
    encode = whole_text_encoder(byte_tokenizer)
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(encode(row["text"])))
        for row in normalize_rows(corpus())
    ]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)
    assert "Exchange" not in physical_plan(counts_df)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 30)), min_size=1, max_size=5),
    st.integers(1, 16),
)
def test_schedule_matches_sequential_deficit_round_robin(queues, window):
    totals, shares = map(list, zip(*queues))
    schedule = Schedule.of(totals, shares, window)
    remaining, deficits, queue_order = list(totals), [Fraction()] * len(totals), []
    while any(remaining):
        for queue, quantum in enumerate(schedule.quanta.tolist()):
            deficits[queue] += Fraction(quantum, 2**16)
            count = min(math.floor(deficits[queue]), remaining[queue])
            deficits[queue] -= count
            remaining[queue] -= count
            queue_order += [queue] * count
    for queue, total in enumerate(totals):
        positions = [
            position
            for position, source_queue in enumerate(queue_order)
            if source_queue == queue
        ]
        for start in (0, total // 2):
            turn_starts, offsets = schedule.turns(queue, start, total)
            tokens = np.arange(start, total)
            assert (
                tokens + offsets[np.searchsorted(turn_starts, tokens, "right") - 1]
            ).tolist() == positions[start:]


@pytest.mark.parametrize("corpus", [odd_corpus, list])
def test_packing_uses_every_token_once_without_gaps(spark, byte_tokenizer, corpus):
    packed_df = pack_by_mixture(
        create_documents_df(spark, corpus()),
        byte_tokenizer,
        1,
        window=256,
        max_queues=2,
    )
    segments = sorted(
        collect_rows(packed_df),
        key=lambda segment: (segment["sequence_id"], segment["offset"]),
    )
    token_counts, stream = Counter(), []
    for segment in segments:
        ids = unpack_token_ids(segment["ids"])
        assert divmod(len(stream), 256) == (segment["sequence_id"], segment["offset"])
        assert 0 < segment["length"] == len(ids) <= 256 - segment["offset"]
        token_counts.update(
            (segment["doc_id"], segment["doc_tokens"], *token)
            for token in enumerate(ids, segment["start"])
        )
        stream += ids
    encoded = [
        (row["doc_id"], [*whole_text_encoder(byte_tokenizer)(row["text"]), 1])
        for row in normalize_rows(corpus())
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    sequences = collect_rows(
        assemble_sequences(packed_df, pad_id=7, window=256).orderBy("sequence_id")
    )
    assert unpack_token_ids(b"".join(row["ids"] for row in sequences)) == stream + [
        7
    ] * (-len(stream) % 256)


def test_mixture_is_preserved_with_many_sources(spark, byte_tokenizer):
    rows = [
        {"doc_id": i, "text": "word " * 20, "source": f"site{i}"} for i in range(300)
    ]
    rows[0]["source"] = None
    segments = pack_by_mixture(
        create_documents_df(spark, rows), byte_tokenizer, 1, window=300
    ).collect()
    num_tokens = len(whole_text_encoder(byte_tokenizer)("word " * 20)) + 1
    expected = [
        (sequence_id, row["source"], 1)
        for sequence_id in range(num_tokens)
        for row in rows
    ]
    assert Counter(
        (segment.sequence_id, segment.source, segment.length) for segment in segments
    ) == Counter(expected)


@pytest.mark.parametrize(
    "shares", [None, {"books": 0.7, "news": 0.002, "code": 0, "absent": 0.1}]
)
def test_table_based_schedule_matches_in_memory_schedule(spark, byte_tokenizer, shares):
    rng = random.Random(5)
    docs_df = create_documents_df(
        spark,
        make_document_rows([random_text(rng, rng.randint(1, 90)) for _ in range(100)]),
    )
    in_memory_df, table_based_df = (
        pack_by_mixture(
            docs_df,
            byte_tokenizer,
            1,
            100,
            shares,
            max_queues=limit,
            block_tokens=2_000,
        )
        for limit in (256, 2)
    )
    assert sorted(in_memory_df.collect()) == sorted(table_based_df.collect())


def test_every_window_matches_target_mixture_regardless_of_partitioning(
    spark, byte_tokenizer
):
    rng = random.Random(4)
    shares = {"books": 0.5, "code": 0.3, "web": 0.195, "news": 0.005}
    docs_df = create_documents_df(
        spark,
        make_document_rows([random_text(rng, rng.randint(1, 90)) for _ in range(300)]),
    )
    baseline, repartitioned = (
        sorted(
            pack_by_mixture(
                df,
                byte_tokenizer,
                1,
                window=100,
                shares=shares,
                block_tokens=block_size,
            ).collect()
        )
        for df, block_size in ((docs_df, 10**6), (docs_df.repartition(3), 2_000))
    )
    assert baseline == repartitioned
    windows = defaultdict(Counter)
    for segment in baseline:
        windows[segment.sequence_id][segment.source] += segment.length
    for source, share in shares.items():
        assert all(
            abs(windows[sequence_id][source] - 100 * share) <= 2
            for sequence_id in range(100)
        )
        assert (
            abs(
                sum(windows[sequence_id][source] for sequence_id in range(100))
                - 10_000 * share
            )
            <= 3
        )


@pytest.mark.parametrize("corpus", [odd_corpus, list])
def test_records_round_trip_in_order_and_shuffled(
    spark, byte_tokenizer, tmp_path, corpus
):
    docs_df = create_documents_df(spark, corpus())
    path = str(tmp_path / "a dataset")
    expected = []
    start = 0
    for row in normalize_rows(corpus()):
        ids = [*whole_text_encoder(byte_tokenizer)(row["text"]), 1]
        expected.append((row["doc_id"], start, len(ids), ids))
        start += len(ids)
    write_records(docs_df, path, byte_tokenizer, 1)

    def collect_records(df) -> list[tuple]:
        return [(*row[:3], unpack_token_ids(row.ids)) for row in df.collect()]

    shuffled = collect_records(read_shuffled(spark, path, seed=1))
    assert (
        sorted(collect_records(read_records(read_index(spark, path), path)))
        == sorted(shuffled)
        == expected
    )
    assert shuffled != expected or not expected
    stored_doc_ids = []
    for file_path in sorted(Path(path, "records").glob("*")):
        with file_path.open("rb") as file:
            while file.peek(1):
                stored_doc_ids.append(read_record(file)[0])
    assert stored_doc_ids == [doc_id for doc_id, *_ in expected]
    with pytest.raises(WayrankError, match="not empty"):
        write_records(docs_df, path, byte_tokenizer, 1)


def test_read_record_detects_bit_flips_and_truncation():
    # The corruption is synthetic.
    record = frame_record(-3, np.array([70_000, 2, 1], "<u4"))
    assert read_record(pa.BufferReader(record))[1].tolist() == [70_000, 2, 1]
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 16]) + record[offset + 1 :],
        ):
            with pytest.raises(DataQualityError):
                read_record(pa.BufferReader(corrupted))
