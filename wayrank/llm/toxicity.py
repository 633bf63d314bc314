"""Toxicity scoring with a k-nearest-neighbour (kNN) classifier over labelled examples.

Texts are encoded as TF-IDF vectors and matched by exact cosine search. With a full vocabulary, neighbours would
match on topic rather than tone, since only a few words make a text toxic. The vocabulary is therefore limited to
words and prefixes significantly associated with the label (Yang and Pedersen), plus one out-of-vocabulary term.

Votes are weighted by inverse squared distance. Platt scaling, fitted on held-out examples, converts the vote
into a probability. The neighbours are returned as evidence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.llm.arrays import lengths_to_offsets, from_binary_array
from wayrank.llm.block_max import BlockMaxIndex
from wayrank.llm.documents import (
    checkpoint_and_clean_shuffle,
    select_texts,
    sanitize_text,
)
from wayrank.llm.words import Words, hash_spans, slice_by_bytes
from wayrank.session import broadcast_with_code

_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: double, votes: long>>"

_STEM_BYTES = 4
_TEXTS_PER_BATCH = 1024

# Smoothing term added to the distance before inversion, so that an exact match doesn't dominate the vote.
_NEAREST = 0.05

# One of this many folds is held out for calibration.
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes and their inverse document frequencies. The last IDF entry is for out-of-vocabulary words."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield L2-normalized TF-IDF vectors with sublinear term frequencies, in batches of bounded size."""
        term_index = pd.Index(self.terms)
        num_terms = len(self.idf)
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH]
            chunk_counts = []
            for chunk in slice_by_bytes(batch):
                words = _tokenize(batch[chunk])
                stemmed_idx, stem_hashes = _hash_stems(words)
                stem_term_ids = term_index.get_indexer(stem_hashes)
                flat_idx = np.r_[
                    words.text_of * num_terms
                    + term_index.get_indexer(words.hashes) % num_terms,
                    (words.text_of[stemmed_idx] * num_terms + stem_term_ids)[
                        stem_term_ids >= 0
                    ],
                ]
                chunk_counts.append(
                    np.bincount(
                        flat_idx, minlength=len(words.counts) * num_terms
                    ).reshape(-1, num_terms)
                )
            counts = np.vstack(chunk_counts)
            weights = (
                1 + np.log(counts, out=np.full(counts.shape, -1.0), where=counts > 0)
            ) * self.idf
            yield weights / np.maximum(
                np.linalg.norm(weights, axis=1, keepdims=True), 1
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN model over indexed examples, deduplicated by vector. Each entry keeps the lowest id and the mean label."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 8.0
    intercept: float = -4.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``evidence`` (the neighbours that voted) in one pass with no shuffle.

        The score depends only on the text, so duplicate rows score the same. A null or wordless text has no
        neighbours and gets the lowest score, as does every text if there were no examples. Distance ties are
        broken by index order. Rows with a null id are dropped; existing columns with these names are overwritten.
        """
        broadcast_model = broadcast_with_code(docs.sparkSession, self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    *map(
                        broadcast_model.value._judge,
                        broadcast_model.value.vocabulary.vectors(texts),
                    )
                ]
            )

        # Mark the UDF nondeterministic, or a filter on the score would be pushed down and run the search twice.
        scored_df = docs.where(F.col("doc_id").isNotNull()).withColumn(
            "score", predict.asNondeterministic()(sanitize_text())
        )
        return scored_df.withColumns(
            {"evidence": F.col("score.evidence"), "score": F.col("score.score")}
        )

    def _judge(self, vectors: np.ndarray) -> pa.StructArray:
        neighbour_idx, similarity, votes = self.index.search(vectors, self.neighbours)
        query_idx = np.nonzero(votes)[0]
        neighbour_idx, similarity, votes = (
            neighbour_idx[votes > 0],
            similarity[votes > 0],
            votes[votes > 0],
        )
        weights = votes / (1 - similarity + _NEAREST) ** 2
        toxic_weight, total_weight = (
            np.bincount(query_idx, w, len(vectors))
            for w in (weights * self.toxic[neighbour_idx], weights)
        )
        toxic_fraction = toxic_weight / np.where(total_weight > 0, total_weight, 1)
        neighbours = pa.StructArray.from_arrays(
            [self.doc_ids[neighbour_idx], similarity, self.toxic[neighbour_idx], votes],
            ["doc_id", "similarity", "toxic", "votes"],
        )
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(query_idx, minlength=len(vectors))).astype(
                "i4"
            ),
            neighbours,
        )
        score = _sigmoid(self.slope * toxic_fraction + self.intercept)
        return pa.StructArray.from_arrays([score, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    max_examples: int = 20_000,
    max_terms: int = 1_024,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching documents.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of the id. The model, which
    is collected and broadcast, has at most ``max_examples * (max_terms + 1)`` postings. Null labels are
    ignored, and a document with conflicting labels is treated as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples)
    counts = checkpoint_and_clean_shuffle(_term_counts(examples))
    uncalibrated = _fit_knn(
        examples.where("NOT aside"), counts.where("NOT aside"), neighbours, max_terms
    )
    holdout = (
        uncalibrated.score(examples.where("aside")).select("score", "toxic").toArrow()
    )
    scores = holdout["score"].to_numpy()
    votes = (
        np.log(scores / (1 - scores)) - uncalibrated.intercept
    ) / uncalibrated.slope
    slope, intercept = _fit_platt_scaling(
        votes,
        holdout["toxic"].to_numpy(),
        np.array([uncalibrated.slope, uncalibrated.intercept]),
    )
    return replace(
        _fit_knn(examples, counts, neighbours, max_terms),
        slope=slope,
        intercept=intercept,
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""

    def is_separator(data: np.ndarray) -> np.ndarray:
        return ~(
            (data >= 0x80)
            | (data >= ord("a")) & (data <= ord("z"))
            | (data >= ord("0")) & (data <= ord("9"))
        )

    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{N}\p{M}]", " "
    )
    return Words.split(*from_binary_array(normalized), is_separator)


def _hash_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and prefix hashes of words longer than ``_STEM_BYTES``. Inflections share the prefix."""
    long_idx = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    return long_idx, ~hash_spans(
        words.data, words.starts[long_idx], words.starts[long_idx] + _STEM_BYTES
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and remove near-duplicates.

    Otherwise every word of a heavily duplicated toxic text would appear to correlate with the label.
    Texts are grouped by the MinHash of their four-word shingles, which near-duplicates usually share.
    """

    @F.arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        for chunk in slice_by_bytes(texts):
            words = _tokenize(texts[chunk])
            starts = words.windows(4)
            np.minimum.at(
                min_hashes[chunk],
                words.text_of[starts],
                words.window_hashes(starts, 4).view(np.int64),
            )
        return pa.array(min_hashes, mask=min_hashes == np.iinfo(np.int64).max)

    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    duplicate_groups = labelled_df.withColumn(
        "family", F.coalesce(compute_minhash("text"), F.xxhash64("text"))
    ).groupBy("family", "toxic")
    deduplicated_df = duplicate_groups.agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    return checkpoint_and_clean_shuffle(
        deduplicated_df.select(
            "first.*",
            "toxic",
            (F.pmod("family", _CALIBRATION_FOLDS) == 0).alias("aside"),
        )
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each ``term``, grouped by ``aside`` (the holdout flag) and ``toxic``."""

    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                words = _tokenize(batch["text"][chunk])
                stemmed_idx, stem_hashes = _hash_stems(words)
                terms, text_idx = (
                    np.r_[words.hashes, stem_hashes].view(np.int64),
                    np.r_[words.text_of, words.text_of[stemmed_idx]],
                )
                is_first = ~pd.Index(terms + text_idx).duplicated()
                flags = {
                    name: batch[name][chunk].take(text_idx[is_first])
                    for name in ("aside", "toxic")
                }
                yield pa.record_batch({"term": terms[is_first], **flags})

    return (
        examples.mapInArrow(
            extract_distinct_terms, "term long, aside boolean, toxic int"
        )
        .groupBy("term", "aside", "toxic")
        .count()
    )


def _select_vocabulary(
    examples: DataFrame, counts: DataFrame, max_terms: int
) -> Vocabulary:
    """Select the top terms by G statistic, using a significance threshold that admits about one false positive."""
    num_docs, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") > 0)
    ).first()
    if not 0 < num_toxic < num_docs:
        return Vocabulary(np.empty(0, np.uint64), np.ones(1))
    doc_freqs = counts.groupBy("term").agg(
        F.sum("count").alias("n"), F.sum(F.expr("if(toxic > 0, count, 0)")).alias("t")
    )
    n = F.col("n")
    t = F.col("t")
    toxic_rate = num_toxic / num_docs
    contingency = [(t, n * toxic_rate), (n - t, n * (1 - toxic_rate))]
    contingency += [
        (num_toxic - t, (num_docs - n) * toxic_rate),
        (num_docs - num_toxic - n + t, (num_docs - n) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency
    )
    significant_df = doc_freqs.withColumn("g", g_statistic).where(
        F.col("g") >= 1.5 * math.log(counts.count() + 1)
    )
    top_terms = significant_df.orderBy(F.desc("g"), "term").limit(max_terms).toArrow()
    idf = 1 + np.log((1 + num_docs) / (1 + top_terms["n"].to_numpy()))
    return Vocabulary(top_terms["term"].to_numpy().view(np.uint64), np.append(idf, 1))


def _fit_knn(
    examples: DataFrame, counts: DataFrame, neighbours: int, max_terms: int
) -> ToxicityModel:
    vocabulary = _select_vocabulary(examples, counts, max_terms)

    @F.arrow_udf("heaviest long, terms array<long>, weights array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([*map(_to_sparse_rows, vocabulary.vectors(texts))])

    vector_groups = examples.withColumn("vector", vectorize("text")).groupBy("vector")
    deduplicated_df = vector_groups.agg(
        F.min("doc_id").alias("doc_id"),
        F.avg("toxic").alias("toxic"),
        F.count("*").alias("copies"),
    )
    entries = deduplicated_df.select("vector.*", "doc_id", "toxic", "copies").toArrow()
    entries = entries.sort_by([("heaviest", "ascending"), ("doc_id", "ascending")])
    entry_idx = np.repeat(
        np.arange(len(entries)), pc.list_value_length(entries["terms"]).to_numpy()
    )
    terms, weights = (
        pc.list_flatten(entries[name]).to_numpy() for name in ("terms", "weights")
    )
    index = BlockMaxIndex.build(
        entry_idx, terms, weights, entries["copies"].to_numpy(), len(vocabulary.idf)
    )
    return ToxicityModel(
        vocabulary,
        index,
        entries["doc_id"].to_numpy(),
        entries["toxic"].to_numpy(),
        neighbours,
    )


def _to_sparse_rows(vectors: np.ndarray) -> pa.StructArray:
    rows, terms = np.nonzero(vectors)
    offsets = np.searchsorted(rows, np.arange(len(vectors) + 1)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (terms, vectors[rows, terms])
    )
    return pa.StructArray.from_arrays(
        [vectors.argmax(axis=1), *list_arrays], ["heaviest", "terms", "weights"]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve, regularized so that small samples stay near ``prior``.

    Each step uses an upper bound on the Hessian of the loss, so it never overshoots.
    """
    x = np.column_stack([votes, np.ones(len(votes))])
    reg_param = 0.1
    coefs = prior.copy()
    inv_hessian = np.linalg.inv(x.T @ x / 4 + reg_param * np.eye(2))
    for _ in range(2_000):
        coefs -= inv_hessian @ (
            x.T @ (_sigmoid(x @ coefs) - (labels > 0)) + reg_param * (coefs - prior)
        )
    return max(float(coefs[0]), 0.0), float(coefs[1])
