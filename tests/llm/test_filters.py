"""Test decontamination, quality rules and toxicity scoring against brute-force results and held-out labels."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edited,
    normalize_rows,
    odd_corpus,
    random_text,
    make_document_rows,
    split_words,
)
from tests.support import collect_by_key, create_table_df, physical_plan, collect_rows
from wayrank import settings
from wayrank.llm import queries
from wayrank.llm.block_max import BlockMaxIndex
from wayrank.llm.decontamination import (
    SpacedSeeds,
    _find_candidate_alignments,
    flag_contaminated,
)
from wayrank.llm.documents import BENCHMARK, LABELS
from wayrank.llm.quality import (
    Rule,
    evaluate_quality,
    learn_thresholds,
    compute_quality_metrics,
    build_metric_histograms,
)
from wayrank.llm.toxicity import fit_toxicity
from wayrank.sources.tables import load


def count_matching_windows(text: str, item: str | None) -> int:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    width = min(len(item_words), 13)
    return sum(
        sum(
            a != b
            for a, b in zip(doc_words[doc_pos : doc_pos + width], item_words[item_pos:])
        )
        <= 2 * width // 13
        for doc_pos in range(len(doc_words) - width + 1)
        for item_pos in range(len(item_words) - width + 1)
        if width
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "crowded"), [(1 << 20, 64), (0, 64), (0, 0)]
)
def test_overlaps_match_brute_force(spark, configure, broadcast_bytes, crowded):
    configure(
        {
            settings.MAX_BROADCAST_BYTES.key: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rng = random.Random(6)
    items = [random_text(rng, length) for length in (13, 30, 9, 3)] + [None, ""]
    texts = [
        None,
        "",
        items[0].upper().replace(" ", ",\n"),
        items[1][40:],
        items[1][:100],
        random_text(rng, 3_000),
    ]
    for item, n_edits in [
        (item, n_edits) for item in items[:4] for n_edits in (0, 1, 2, 2, 2, 2, 2, 2, 3)
    ]:
        texts.append(
            f"{random_text(rng, rng.randint(0, 9))} {edited(rng, item, n_edits)} {random_text(rng, 4)}"
        )
    rows = [
        *make_document_rows(texts),
        *make_document_rows(texts)[:3],
        {"doc_id": None, "text": items[0]},
    ]
    benchmark_df = create_table_df(
        spark,
        BENCHMARK,
        [{"item_id": i, "text": text} for i, text in enumerate(items)] * 2,
    )

    expected = []
    for row in normalize_rows(rows):
        match_counts = [count_matching_windows(row["text"], item) for item in items]
        expected.append(
            (
                row["doc_id"],
                any(match_counts),
                sum(match_counts),
                np.flatnonzero(match_counts).tolist(),
            )
        )
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows), benchmark_df, SpacedSeeds(crowded=crowded)
    )
    assert sorted(map(tuple, flagged_df.collect())) == expected


@pytest.mark.parametrize("crowded", [64, 0])
def test_detects_items_of_every_length_below_window_size(spark, crowded):
    # The benchmark items and their edited quotations are synthetic.
    items = {
        length: [f"i{length}w{pos}" for pos in range(length)] for length in range(1, 13)
    }
    cases = []
    for length, words in items.items():
        for replaced in (
            positions
            for count in range(3)
            for positions in combinations(range(length), count)
        ):
            quote = " ".join(
                "other" if pos in replaced else word for pos, word in enumerate(words)
            )
            expected_ids = (
                [length] if len(replaced) <= (1 if length >= 7 else 0) else []
            )
            cases += [
                (quote, expected_ids),
                (f"{'before ' * 15}{quote} and after", expected_ids),
            ]
    benchmark_df = create_table_df(
        spark,
        BENCHMARK,
        [
            {"item_id": item_id, "text": " ".join(words)}
            for item_id, words in items.items()
        ],
    )
    docs = create_documents_df(spark, make_document_rows([text for text, _ in cases]))
    flags = sorted(
        flag_contaminated(docs, benchmark_df, SpacedSeeds(crowded=crowded)).collect()
    )
    assert [(row.n_windows, row.item_ids) for row in flags] == [
        (len(expected_ids), expected_ids) for _, expected_ids in cases
    ]


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # The questions and surrounding text are synthetic.
    items = [
        "小猫每天早上吃几条鱼，晚上又喝几碗水",
        "แมวสีดำกินปลากี่ตัวในหนึ่งวันและดื่มน้ำกี่ถ้วยก่อนที่มันจะเข้านอนที่บ้าน",
    ]
    texts = [
        f"请问{items[0]}呢",
        f"请问{items[0].replace('鱼', '虾')}呢",
        f"ถาม{items[1]}นะ",
        "小猫每天睡觉",
        "แมวสีดำ",
    ]
    benchmark_df = create_table_df(
        spark, BENCHMARK, [{"item_id": i, "text": text} for i, text in enumerate(items)]
    )
    flags = sorted(
        flag_contaminated(
            create_documents_df(spark, make_document_rows(texts)), benchmark_df
        ).collect()
    )
    assert [row.item_ids for row in flags] == [[0], [0], [1], [], []]


def test_phrase_shared_by_all_items_yields_no_false_candidates(spark):
    rng = random.Random(12)
    phrase = random_text(rng, 10)
    items = [
        f"{phrase} " + " ".join(f"q{i}w{pos}" for pos in range(9)) for i in range(500)
    ]
    texts = [
        f"{random_text(rng, 6)} {phrase} {random_text(rng, 6)}" for _ in range(500)
    ] + [f"so {items[7]}"]
    benchmark_df = create_table_df(
        spark, BENCHMARK, [{"item_id": i, "text": text} for i, text in enumerate(items)]
    )
    benchmark_df = benchmark_df.selectExpr(
        "item_id AS item", "split(text, ' ') AS wanted"
    )
    docs = create_documents_df(
        spark, [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    assert _find_candidate_alignments(
        docs.select("doc_id", "text"), benchmark_df, SpacedSeeds()
    ).collect() == [(500, 7, 1)]


def test_empty_corpus_or_benchmark_flags_no_contamination(spark):
    assert flag_contaminated(
        create_documents_df(spark, []),
        create_table_df(spark, BENCHMARK, [{"text": "a b " * 9}]),
    ).isEmpty()
    flags = collect_rows(
        flag_contaminated(
            create_documents_df(spark, odd_corpus()),
            create_table_df(spark, BENCHMARK, []),
        )
    )
    assert [row["contaminated"] for row in flags] == [False] * len(
        normalize_rows(odd_corpus())
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


@pytest.mark.parametrize(
    "corpus",
    [
        odd_corpus,
        lambda: make_document_rows(["a b\n\n \n \na b\na b\r\n#<é>\na b", "a b"]),
        list,
    ],
)
def test_quality_counts_match_brute_force(spark, corpus):
    expected = []
    for row in normalize_rows(corpus()):
        words = split_words(row["text"])
        lines = [line for line in row["text"].split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols, base_failed = len(re.findall("[#*$%&|<>]", row["text"])), len(
            words
        ) < 50 or 2 * n_repeat_words > len(words)
        counts = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        expected.append((row["doc_id"], *counts, base_failed))
    results = collect_rows(evaluate_quality(create_documents_df(spark, corpus())))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert sorted(tuple(row[name] for name in columns) for row in results) == sorted(
        expected
    )
    assert all(
        row["kept"] == (not row["base_failed"] and not row["failed_rules"])
        for row in results
    )


def test_quality_thresholds_are_learned_per_source(spark):
    rng = random.Random(7)
    source_alphabets = [
        ("code", "abc#&<"),
        (None, "abcdef"),
        (None, "abcdef"),
        (None, "abcdef"),
        (None, "abcdef"),
    ] * 30
    texts = [
        (source, random_text(rng, 80, alphabet))
        for source, alphabet in source_alphabets
    ]
    texts += [(None, texts[0][1]), ("tiny", texts[0][1])]
    rows = [
        {"doc_id": i, "source": source, "text": text}
        for i, (source, text) in enumerate(texts)
    ]
    results = collect_by_key(
        evaluate_quality(create_documents_df(spark, rows), min_group=20), "doc_id"
    )
    assert {
        doc_id: row["failed_rules"]
        for doc_id, row in results.items()
        if not row["kept"]
    } == dict.fromkeys((150, 151), ["symbols"])


def test_merged_histograms_match_full_dataset_quartiles(spark):
    rng = random.Random(8)
    rules = [Rule("length", "word_chars", "n_words", 0, two_sided=True)]
    metrics_df = compute_quality_metrics(
        create_documents_df(
            spark, [{"doc_id": i, "text": random_text(rng, 50)} for i in range(200)]
        )
    )
    histograms_df = build_metric_histograms(
        metrics_df.filter("doc_id < 70"), rules
    ).union(build_metric_histograms(metrics_df.filter("doc_id >= 70"), rules))
    lengths = [row["word_chars"] / row["n_words"] for row in collect_rows(metrics_df)]
    thresholds = learn_thresholds(histograms_df, rules, fence=0).first().length
    assert tuple(thresholds) == pytest.approx(
        np.quantile(lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.0051
    )


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(9)
    vectors = rng.integers(1, 4, (900, 60)) * (rng.random((900, 60)) < 0.05)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    entries = vectors[:700]
    query_vectors = vectors[650:]
    copies = rng.integers(1, 4, 700)
    index = BlockMaxIndex.build(*np.nonzero(entries), entries[entries > 0], copies, 60)
    for query, neighbours, _, neighbour_counts in zip(
        query_vectors, *index.search(query_vectors, 7)
    ):
        cosines = np.round(entries @ query, 9)
        ranked = [
            entry for entry in np.argsort(-cosines, kind="stable") if cosines[entry] > 0
        ]
        assert (
            np.repeat(neighbours, neighbour_counts).tolist()
            == np.repeat(ranked, copies[ranked])[:7].tolist()
        )


def test_toxicity_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    scored_df = queries.toxicity(spark, data_dir)
    assert "Exchange" not in physical_plan(scored_df)
    rows = collect_rows(
        scored_df.join(load(spark, data_dir, LABELS).dropna(), "doc_id")
    )
    held_out = [row for row in rows if row["held_out"]]
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) >= 0.95
    assert np.mean([(row["score"] - row["toxic"]) ** 2 for row in held_out]) < 0.05
    assert {
        neighbour["doc_id"] for row in rows for neighbour in row["evidence"]
    }.isdisjoint(row["doc_id"] for row in held_out)


def test_toxicity_of_edge_case_rows_depends_only_on_text(spark):
    # "grawlix" is a placeholder for a toxic word.
    rng = random.Random(10)
    rows = make_document_rows(
        [random_text(rng, 40) + " Grawlix!" * (i % 4 == 0) for i in range(120)]
    )
    labels = [
        {"doc_id": row["doc_id"], "toxic": int("Grawlix" in row["text"])}
        for row in rows
    ]
    labels += [
        labels[0],
        {"doc_id": None, "toxic": 1},
        {"doc_id": rows[1]["doc_id"]},
        {"doc_id": 2, "toxic": 1},
    ]
    model = fit_toxicity(
        create_documents_df(spark, rows),
        create_table_df(spark, LABELS, labels),
        max_examples=100,
    )
    assert model.index.copies.sum() == 100
    toxic_suffix_row = {"doc_id": 5, "text": f"{random_text(rng, 900)} “grawlix”"}
    scored = collect_rows(
        model.score(create_documents_df(spark, [*odd_corpus(), toxic_suffix_row]))
    )
    assert len(scored) == len(normalize_rows(odd_corpus())) + 1
    assert [row["doc_id"] for row in scored if row["score"] >= 0.5] == [5]
    assert all(
        row["evidence"] == [] and row["score"] > 0 for row in scored if not row["text"]
    )


@pytest.mark.parametrize("corpus", [odd_corpus, list])
def test_toxicity_scores_stay_below_threshold_without_labels(spark, corpus):
    docs = create_documents_df(spark, corpus())
    scores = [
        row["score"]
        for row in collect_rows(
            fit_toxicity(docs, create_table_df(spark, LABELS, [])).score(docs)
        )
    ]
    assert len(scores) == len(normalize_rows(corpus())) and all(
        0 < score < 0.5 for score in scores
    )
