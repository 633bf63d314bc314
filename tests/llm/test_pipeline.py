"""Test that each corpus pipeline stage takes effect and that clean documents pass through all stages."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, edited, random_text
from tests.support import collect_by_key, write_rows
from wayrank.llm.documents import BENCHMARK, DOCUMENTS, LABELS


@pytest.fixture
def planted(tmp_path) -> tuple[str, list[dict]]:
    """Write synthetic tables and return the data directory and document rows. Ids >= 100 are injected test cases."""
    rng = random.Random(11)
    item = random_text(rng, 20)
    passage = random_text(rng, 55)
    texts = {
        doc_id: random_text(rng, 80) + " grawlix" * (doc_id < 20)
        for doc_id in range(80)
    }
    texts |= {
        100: f"grawlix {random_text(rng, 60)}",
        101: texts[30],
        102: edited(rng, texts[30], 1),
        103: f"{random_text(rng, 70)}\n{passage}",
        104: f"{passage}\nOnly this stays.",
        105: f"{random_text(rng, 30)} {edited(rng, item, 2)}",
        106: None,
        107: "",
        108: random_text(rng, 20_000),
        109: " ".join(passage.split()[:20]),
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in texts.items()
    ]
    rows += [rows[40], {"doc_id": None, "text": "nameless"}]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS, rows)
    write_rows(
        tmp_path / "labels.parquet",
        LABELS,
        [{"doc_id": doc_id, "toxic": int(doc_id < 20)} for doc_id in range(80)],
    )
    write_rows(
        tmp_path / "benchmark.parquet", BENCHMARK, [{"item_id": 1, "text": item}]
    )
    return str(tmp_path), rows


def test_each_stage_drops_expected_documents_from_raw_input(spark, planted):
    sf_dir, rows = planted
    texts = {row["doc_id"]: row["text"] for row in rows if row["doc_id"] is not None}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(20), 100}, {101, 102}, {101, 109}, {105}]
    ):
        result = stage(spark, create_documents_df(spark, rows), sf_dir)
        assert result.schema.simpleString() == DOCUMENTS.schema.simpleString()
        result = collect_by_key(
            result if name == "near_duplicates" else result.distinct(), "doc_id"
        )
        assert set(result) == set(texts) - dropped_ids
        changed_ids = {
            doc_id for doc_id, row in result.items() if row["text"] != texts[doc_id]
        }
        assert changed_ids == ({102, 104} if name == "substring_dedup" else set())
        assert all(row["n_chars"] == len(row["text"] or "") for row in result.values())


def test_full_pipeline_packs_clean_documents(spark, planted):
    segments = corpus_pipeline.run(spark, planted[0]).collect()
    assert {segment.doc_id for segment in segments} == {
        *range(20, 80),
        103,
        104,
        106,
        107,
        108,
    }
    assert sum(segment.length for segment in segments if segment.doc_id == 104) == 5


def test_empty_input_produces_empty_output(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), planted[0]).collect() == []
