"""Exact similarity join of documents on word shingles, implemented as a join in the Jaccard metric space.

1. Documents with identical shingle sets are collapsed into one point, so duplicates never expand into pairs.
2. Nearly all points in a corpus are at distance 1 from each other, so arbitrary pivots cannot separate them.
   Initial pivots therefore come from prefix filtering: two linked points share one of their rarest shingles,
   and both are assigned to the region of the first point that contains it.
3. Regions are recursively partitioned into Voronoi regions, using the triangle inequality to decide which
   boundary points to replicate. Spark partitions large regions; small ones are partitioned within their task.
4. In a dense cluster of near duplicates, the triangle inequality links all points near the centre without
   comparing them. Any other region that pivots cannot partition is split into tiles of bounded size.
5. Leaves are joined exactly. They emit link counts and a spanning forest rather than all matching pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.llm import voronoi
from wayrank.llm.arrays import lengths_to_offsets, run_starts
from wayrank.llm.blocks import BLOCK_BYTES, Block, PartitionedCorpus
from wayrank.llm.components import connected_components, merge_labels, relabel
from wayrank.llm.documents import checkpoint_and_clean_shuffle
from wayrank.llm.regions import MetricSpace, unpack_sets
from wayrank.llm.words import Words, is_ascii_upper
from wayrank.operators.skew import broadcast_if_small

MAX_REGION_LOAD = 1 << 21

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shingles binary, rarest array<long>"
)
_LINK_SCHEMA = "point long, first_id long, peer_id long, partners long"

# Fixed overhead added to each point's shingle count, so that a load limit also bounds the number of points.
_POINT_LOAD = 256
_PROBE_BATCH_SIZE = 128


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    region_load: int = MAX_REGION_LOAD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows linked to it). Text is split on ASCII
    whitespace, with A to Z lowercased; shingles are compared by 64-bit hash. A text shorter than
    ``shingle_words`` forms a single shingle. A null or blank text has no shingles and no links. Rows with the
    same id share a component. Rows with a null id are dropped, and other columns are ignored.

    ``region_load`` is the approximate limit on shingles joined at once per task; it doesn't affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(1_000_000)
    corpus = PartitionedCorpus(docs, block_bytes)
    shingle_counts = corpus.count_keys(
        lambda block: _concat_sets(_shingle_sets(*block.texts(), shingle_words))
    )
    signatures = checkpoint_and_clean_shuffle(
        corpus.receive(
            shingle_counts,
            partial(_compute_signatures, width=shingle_words, least=least),
            _SIGNATURE_SCHEMA,
        )
    )
    signature_aggs = [
        F.max(name).alias(name) for name in ("n_shingles", "shingles", "rarest")
    ]
    points = checkpoint_and_clean_shuffle(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *signature_aggs,
        )
        .withColumn("point", F.monotonically_increasing_id())
    )
    links = _similarity_join(points.filter(F.size("rarest") > 0), least, region_load)

    match_counts = links.groupBy("point").agg(F.sum("partners").alias("partners"))
    digest_groups = points.join(match_counts, "point", "left").select(
        "digest",
        F.col("first_id").alias("component_id"),
        (F.coalesce("partners", "copies") - 1).alias("n_links"),
    )
    result = signatures.join(digest_groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return relabel(
        result,
        "component_id",
        connected_components(links.select("first_id", "peer_id")),
    )


def _shingle_sets(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(
        data | is_ascii_upper(data).view(np.uint8) * np.uint8(0x20), offsets
    )
    hashes = words.window_hashes(words.windows(width), width)
    ends = np.cumsum(np.maximum(words.counts - width + 1, 0))
    sets = []
    for doc_idx, (shingles, word_count) in enumerate(
        zip(np.split(hashes, ends), words.counts.tolist())
    ):
        if 0 < word_count < width:
            shingles = words.window_hashes(
                words.bounds[doc_idx : doc_idx + 1], word_count
            )
        shingles.sort()
        sets.append(shingles[run_starts(shingles)])
    return sets


def _concat_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *sets])


def _compute_signatures(
    block: Block, totals: pa.Table, width: int, least: Fraction
) -> pa.Table:
    """Compute each document's signature, retaining its shingles only if it could match a different set.

    Applies prefix filtering with minimum similarity ``least``. A match can miss at most a fraction
    ``1 - least`` of a set's shingles. If that allows ``k`` misses, it must contain one of the ``k + 1``
    rarest. If all of those are unique in the corpus, the set has no match.
    """
    sets = _shingle_sets(*block.texts(with_copies=True), width)
    sizes = np.array([*map(len, sets)], np.int64)
    frequencies = block.frequencies(_concat_sets(sets[: block.originals]), totals)
    offsets = lengths_to_offsets(sizes[: block.originals])
    min_overlap = -(-sizes[: block.originals] * least.numerator // least.denominator)
    shared_counts = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    shingles = [None] * len(sets)
    prefixes = [None] * len(sets)
    for doc_idx in np.flatnonzero((shared_counts >= min_overlap) & (min_overlap > 0)):
        order = np.argsort(
            frequencies[offsets[doc_idx] : offsets[doc_idx + 1]], kind="stable"
        )
        prefixes[doc_idx] = sets[doc_idx][
            order[
                sizes[doc_idx]
                - shared_counts[doc_idx] : sizes[doc_idx]
                - min_overlap[doc_idx]
                + 1
            ]
        ].view(np.int64)
        shingles[doc_idx] = sets[doc_idx].tobytes()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
                pa.binary(),
            ),
            "shingles": pa.array(shingles, pa.binary()),
            "rarest": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _similarity_join(points: DataFrame, least: Fraction, region_load: int) -> DataFrame:
    """Return each point's linked row count (``partners``) and a connected id (``peer_id``) per region and clique."""
    postings = points.select(
        "point", "first_id", "n_shingles", F.explode("rarest").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("first_id").alias("root"), F.count("*").alias("holders")
    )

    # AQE splits a skewed shingle's postings only if the other side of the join is materialized.
    point_roots = checkpoint_and_clean_shuffle(
        postings.join(
            checkpoint_and_clean_shuffle(
                shingle_stats.filter("holders > 1").drop("holders")
            ),
            "shingle",
        )
        .groupBy("point", (F.col("n_shingles") + _POINT_LOAD).alias("load"))
        .agg(F.collect_set("root").alias("roots"))
    )
    members = point_roots.select(
        "point", "load", F.explode("roots").alias("root")
    ).withColumns(
        {
            "region": F.col("root").cast("string"),
            "seeks": F.lit(True),
            "offered": F.lit(True),
        }
    )
    space = MetricSpace(
        points.select("point", "shingles"), float(1 - least), region_load
    )
    cliques = space.cliques(members)
    regions = space.bounded(space.around_cliques(members, cliques))
    point_details = points.select("point", "first_id", "copies", "shingles").join(
        point_roots.drop("load"), "point"
    )
    by_region = regions.join(
        point_details.join(cliques, "point", "left"), "point"
    ).groupBy("region")
    region_links = by_region.applyInArrow(
        lambda region: _join_region(region, least), _LINK_SCHEMA
    )
    return checkpoint_and_clean_shuffle(
        region_links.unionByName(_build_clique_links(cliques, points))
    )


def _build_clique_links(cliques: DataFrame, points: DataFrame) -> DataFrame:
    """Link each point in a clique to all rows in that clique."""
    members = cliques.join(points.select("point", "first_id", "copies"), "point")
    clique_stats = members.groupBy("clique").agg(
        F.min("first_id").alias("peer_id"), F.sum("copies").alias("partners")
    )
    return members.join(broadcast_if_small(clique_stats), "clique").drop(
        "clique", "copies"
    )


def _join_region(members: pa.Table, least: Fraction) -> pa.Table:
    sets = unpack_sets(members["shingles"])
    copies = members["copies"].to_numpy()
    root = members["root"][0].as_py()
    sizes = np.array([*map(len, sets)])
    cliques = members["clique"].fill_null(0).to_numpy()
    has_no_clique = members["clique"].is_null().to_numpy()

    # Count a pair that shares several initial pivots only under the smallest. Clique pairs are counted separately.
    smaller_roots = np.fromiter(
        (roots[roots < root] for roots in members["roots"].to_numpy()), object
    )
    labels = np.arange(len(sets))
    match_counts = np.zeros(len(sets), np.int64)
    role_indices = (
        np.flatnonzero(members[role].to_numpy()) for role in ("seeks", "offered")
    )
    for probes, candidates in voronoi.leaves(sets, *role_indices, float(1 - least)):
        for batch in np.split(
            probes, range(_PROBE_BATCH_SIZE, len(probes), _PROBE_BATCH_SIZE)
        ):
            intersection = voronoi.intersection_sizes(sets[batch], sets[candidates])
            union = np.add.outer(sizes[batch], sizes[candidates]) - intersection
            is_match = intersection * least.denominator >= union * least.numerator
            is_match &= (
                (cliques[batch, None] != cliques[candidates])
                | has_no_clique[batch, None]
                | has_no_clique[candidates]
            )
            if any(map(len, smaller_roots[batch])):
                is_match &= (
                    voronoi.intersection_sizes(
                        smaller_roots[batch], smaller_roots[candidates]
                    )
                    == 0
                )
            match_counts[batch] += is_match @ copies[candidates]
            probe_idx, candidate_idx = np.nonzero(is_match)
            labels = merge_labels(labels, batch[probe_idx], candidates[candidate_idx])
    ids = members["first_id"]
    return pa.table(
        {
            "point": members["point"],
            "first_id": ids,
            "peer_id": ids.take(labels),
            "partners": match_counts,
        }
    )
