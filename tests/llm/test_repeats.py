"""Test suffix-array and substring deduplication against pure Python sorting and sliding-window references."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    odd_corpus,
    make_document_rows,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)
from wayrank.llm import bwt, queries, queries_sql
from wayrank.llm.substring_dedup import (
    THREE_OF_SEVEN,
    DifferenceCover,
    remove_repeated_passages,
)
from wayrank.llm.suffix_dedup import remove_repeated_bytes


def expected_removal_masks(sequences: list[tuple], width: int) -> list[list[bool]]:
    """Return a mask for each sequence, marking items in any window that also occurs in a lower-id document."""
    min_id_by_window = {}
    for doc_id, items in sorted(sequences):
        for start in range(len(items) - width + 1):
            min_id_by_window.setdefault(items[start : start + width], doc_id)
    masks = [[False] * len(items) for _, items in sequences]
    for mask, (doc_id, items) in zip(masks, sequences):
        for start in range(len(items) - width + 1):
            if min_id_by_window[items[start : start + width]] < doc_id:
                mask[start : start + width] = [True] * width
    return masks


def two_letter_corpus() -> list[dict]:
    """Build documents from a two-word vocabulary so that random matches occur at every alignment."""
    rng = random.Random(3)
    return make_document_rows(
        [" ".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=9).map(str.encode), min_size=1, max_size=8),
    st.integers(1, 40),
)
def test_column_wise_construction_matches_naive_suffix_sort(
    tmp_path_factory, strings, chunk_rows
):
    suffixes = [
        (text[pos:], string_id, pos)
        for string_id, text in enumerate(strings)
        for pos in range(len(text) + 1)
    ]
    suffixes.sort(key=lambda suffix: (suffix[0], -suffix[2]))
    expected_lcp = [0] + [
        next(
            (n for n, (a, b) in enumerate(zip(previous, current)) if a != b),
            min(len(previous), len(current)),
        )
        for (previous, _, _), (current, _, _) in zip(suffixes, suffixes[1:])
    ]
    scratch_dir = tmp_path_factory.mktemp("rounds")
    matrix = np.array(
        [list(text.ljust(9, bytes([bwt.PAD]))) for text in strings], np.uint8
    )
    with bwt.suffix_index(matrix, 2, f"file:{scratch_dir}", chunk_rows) as index:
        rows = np.concatenate([*index.stretches()])
    assert rows["symbol"].tolist() == [
        strings[string_id][pos - 1] if pos else bwt.PAD
        for _, string_id, pos in suffixes
    ]
    assert rows["common"].tolist() == expected_lcp
    long_suffixes = [
        (row, string_id, pos)
        for row, (suffix, string_id, pos) in enumerate(suffixes)
        if len(suffix) >= 2
    ]
    assert list(zip(index.rows, index.strings, index.starts)) == long_suffixes
    assert not any(scratch_dir.iterdir())


@pytest.mark.parametrize(
    "corpus, options",
    [
        (odd_corpus, {}),
        (odd_corpus, {"crowded": 5, "block_bytes": 40_000}),
        (two_letter_corpus, {"min_bytes": 27}),
        (two_letter_corpus, {"min_bytes": 16}),
        (list, {}),
    ],
)
def test_remove_repeated_bytes_matches_brute_force(spark, corpus, options):
    texts = [(row["doc_id"], row["text"].encode()) for row in normalize_rows(corpus())]
    expected = []
    for (doc_id, text), mask in zip(
        texts, expected_removal_masks(texts, options.get("min_bytes", 50))
    ):
        runs = [
            list(positions)
            for is_removed, positions in groupby(range(len(text)), mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        expected.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    assert_same_rows(
        collect_rows(
            remove_repeated_bytes(create_documents_df(spark, corpus()), **options)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "corpus, window, cover",
    [
        (odd_corpus, 13, THREE_OF_SEVEN),
        (odd_corpus, 25, DifferenceCover.for_period(20)),
        (two_letter_corpus, 13, THREE_OF_SEVEN),
        (list, 13, THREE_OF_SEVEN),
    ],
)
def test_remove_repeated_passages_matches_brute_force(spark, corpus, window, cover):
    texts = [
        (row["doc_id"], tuple(split_words(row["text"])))
        for row in normalize_rows(corpus())
    ]
    expected = [
        (
            doc_id,
            [word for word, is_removed in zip(words, mask) if not is_removed],
            len(words),
            sum(mask),
        )
        for (doc_id, words), mask in zip(texts, expected_removal_masks(texts, window))
    ]
    actual = remove_repeated_passages(
        create_documents_df(spark, corpus()), window, cover, block_bytes=40_000
    ).collect()
    assert sorted(
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in actual
    ) == sorted(expected)


def test_substring_dedup_preserves_whitespace_and_shuffles_text_once(spark):
    passage = " ".join("abcdefghijklm")
    docs = create_documents_df(
        spark,
        make_document_rows([f" {passage}\n", f"Title\n\n{passage}  \tThe end.\n"]),
    )
    deduped_df = remove_repeated_passages(
        docs.join(spark.range(-99, 99).toDF("doc_id"), "doc_id"), carry=["source"]
    )
    text_by_source = {row.source: row.text for row in deduped_df.collect()}
    assert text_by_source == {"web": f" {passage}\n", "books": "Title\n\nThe end.\n"}
    assert physical_plan(deduped_df).count("ReusedExchange") >= 2


def test_difference_cover_size_and_validation():
    assert all(
        len(DifferenceCover.for_period(period).remainders) <= 2 * period**0.5 + 2
        for period in range(1, 200)
    )
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))


def test_substring_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir),
        queries_sql.WITHOUT_REPEATED_PASSAGES,
        data_dir,
    )
