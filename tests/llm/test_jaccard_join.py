"""Test the Jaccard similarity join and connected components against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    edited,
    normalize_rows,
    odd_corpus,
    random_text,
    make_document_rows,
    split_words,
)
from tests.support import assert_matches_sql
from wayrank.llm import queries, queries_sql, voronoi
from wayrank.llm.components import connected_components
from wayrank.llm.jaccard_join import near_duplicates
from wayrank.llm.regions import MetricSpace
from wayrank.sources.tables import create_literal_df


def reference_components(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(rows: list[dict], least: Fraction) -> list[tuple]:
    shingle_sets = []
    for row in normalize_rows(rows):
        words = split_words(row["text"].encode().lower().decode())
        shingle_sets.append(
            (
                row["doc_id"],
                {
                    tuple(words[pos : pos + 5])
                    for pos in range(max(len(words) - 4, 1))
                    if words
                },
            )
        )
    adjacency = [
        [
            other_id
            for other_id, b in shingle_sets
            if a and len(a & b) >= least * len(a | b)
        ]
        for _, a in shingle_sets
    ]
    edges = [
        (doc_id, other_id)
        for (doc_id, _), neighbours in zip(shingle_sets, adjacency)
        for other_id in neighbours
    ]
    labels = reference_components([doc_id for doc_id, _ in shingle_sets], edges)
    return sorted(
        (doc_id, len(a), labels[doc_id], max(len(neighbours) - 1, 0))
        for (doc_id, a), neighbours in zip(shingle_sets, adjacency)
    )


def crowds() -> list[dict]:
    """Build a dense cluster, plus small clusters that all fall in the region of one document that quotes them."""
    rng = random.Random(5)
    base = random_text(rng, 80)
    cluster_bases = [random_text(rng, 70) for _ in range(6)]
    variants = [edited(rng, text, 1) for text in cluster_bases for _ in range(5)]
    return make_document_rows(
        [
            " ".join(cluster_bases),
            *variants,
            *(edited(rng, base, rng.randint(1, 2)) for _ in range(24)),
        ]
    )


def tight_crowd() -> list[dict]:
    """Build a tight cluster of near duplicates, some repeated, plus outliers that match only part of the cluster."""
    rng = random.Random(13)
    base = random_text(rng, 150)
    core = [edited(rng, base, 1) for _ in range(40)]
    return make_document_rows(
        [
            *(edited(rng, base, n_edits) for n_edits in (3, 3, 4, 4, 4, 5)),
            *core,
            *core[:5],
        ]
    )


def on_the_threshold() -> list[dict]:
    """Build documents with nested sets of 4, 3, 2 and 5 shingles, including one id with two different texts."""
    rows = make_document_rows(
        [" ".join("abcdefghi"[:length]) for length in (8, 7, 6, 9)] + ["v w x y z"]
    )
    return [*rows, {**rows[2], "text": "v w x y z"}]


@pytest.mark.parametrize(
    "corpus, options",
    [
        (odd_corpus, {"block_bytes": 40_000}),
        (odd_corpus, {"threshold": 0.4}),
        (crowds, {"region_load": 5_000}),
        (tight_crowd, {"region_load": 9_000}),
        (on_the_threshold, {}),
        (list, {}),
    ],
)
def test_join_matches_brute_force(spark, corpus, options):
    actual = near_duplicates(create_documents_df(spark, corpus()), **options).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(
        corpus(), Fraction(str(options.get("threshold", 0.75)))
    )


def test_voronoi_leaves_prune_comparisons_and_cover_each_similar_pair_once():
    rng = np.random.default_rng(0)
    starts = rng.integers(0, 900, 300)
    lengths = rng.integers(60, 100, 300)
    shingle_arrays = np.fromiter(
        (np.arange(start, start + length) for start, length in zip(starts, lengths)),
        object,
    )
    comparison_counts = np.zeros((300, 300), int)
    for query_ids, candidate_ids in voronoi.leaves(
        shingle_arrays, np.arange(300), np.arange(300), 0.25
    ):
        comparison_counts[np.ix_(query_ids, candidate_ids)] += 1
    shingle_sets = [set(shingles.tolist()) for shingles in shingle_arrays]
    is_similar = np.array(
        [[4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    assert (comparison_counts[is_similar] == 1).all() and comparison_counts.max() == 1
    assert comparison_counts.mean() < 0.2


def test_clique_members_are_compared_only_with_non_members(spark):
    shingle_arrays = [np.r_[np.arange(100), 1_000 + point] for point in range(600)] + [
        np.arange(20, 100)
    ]
    rows = [
        (point, shingles.astype(np.uint64).tobytes())
        for point, shingles in enumerate(shingle_arrays)
    ]
    space = MetricSpace(
        create_literal_df(spark, rows, "point long, shingles binary"),
        radius=0.25,
        region_load=10_000,
    )
    members_df = space.sets.selectExpr(
        "'0' region", "0L root", "point", "100L load", "true seeks", "true offered"
    )
    cliques_df = space.cliques(members_df)
    assert sorted(row.point for row in cliques_df.collect()) == list(range(600))
    regions = space.around_cliques(members_df, cliques_df).groupBy("region")
    join_side_counts = (
        regions.agg(F.count_if("seeks"), F.count_if("offered")).drop("region").collect()
    )
    assert sorted(join_side_counts) == [(1, 601), (600, 1)]


def test_connected_components_of_graph_too_large_for_one_task(spark):
    nodes = random.Random(2).sample(range(-50, 500), 70)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[40:65]),
        (nodes[66], nodes[67]),
    ]
    actual = connected_components(
        create_literal_df(spark, edges * 2, "a long, b long"), task_edges=8
    ).collect()
    expected = reference_components(nodes, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )
