"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel), for use inside tasks.

Similar entries have nearby ids, and each term's posting list is split into blocks of entries. The maximum
weight of each term in a block gives an upper bound on the score of any entry in that block. A query scores the
block with the highest bound first, then skips blocks whose bound is too low to change the top k.
"""

from dataclasses import dataclass

import numpy as np

from wayrank.llm.arrays import concat_ranges

BLOCK_ENTRIES = 64

# Similarities are rounded to this many decimals, so that ties don't depend on the order of summation.
_DECIMALS = 9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and entry. ``starts`` and ``maxima`` have one element per (term, block) pair."""

    entries: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray
    copies: np.ndarray

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        example_counts: np.ndarray,
        n_terms: int,
    ) -> "BlockMaxIndex":
        """Index non-negative unit vectors. ``example_counts`` is the number of examples each vector represents."""
        order = np.lexsort((entries, terms))
        n_blocks = -(-len(example_counts) // BLOCK_ENTRIES)
        term_block_ids = (terms * n_blocks + entries // BLOCK_ENTRIES)[order]
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, term_block_ids, weights[order])
        starts = np.searchsorted(term_block_ids, np.arange(len(maxima) + 1))
        return cls(
            entries[order].astype(np.int32),
            weights[order],
            starts,
            maxima.reshape(n_terms, n_blocks),
            example_counts,
        )

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest entries, their similarities and their neighbour counts for each query, best first.

        An entry counts as one neighbour per example it represents, up to ``k`` neighbours in total. Ties are
        broken by lowest entry id. An entry that shares no term with the query has a count of zero.
        """
        top_entries = np.zeros((len(queries), k), np.int64)
        similarity = np.zeros((len(queries), k))
        if not len(self.copies):
            return top_entries, similarity, np.zeros_like(top_entries)
        upper_bounds = queries @ self.maxima
        thresholds = np.zeros(len(queries))
        best_block = upper_bounds.argmax(axis=1)
        for is_first_pass in (True, False):
            for block, upper_bound in enumerate(upper_bounds.T):
                is_candidate = (upper_bound > 0) & (
                    upper_bound + 10.0**-_DECIMALS >= thresholds
                )
                query_ids = np.flatnonzero(
                    is_candidate & ((best_block == block) == is_first_pass)
                )
                if len(query_ids):
                    entries, scores = self._score(block, queries[query_ids])
                    entries = np.hstack([top_entries[query_ids], entries])
                    scores = np.hstack([similarity[query_ids], scores])
                    top_k = np.lexsort((entries, -scores))[:, :k]
                    top_entries[query_ids] = np.take_along_axis(entries, top_k, axis=1)
                    similarity[query_ids] = np.take_along_axis(scores, top_k, axis=1)
                    kth_position = (
                        np.cumsum(self.copies[top_entries[query_ids]], axis=1) >= k
                    ).argmax(axis=1)
                    thresholds[query_ids] = similarity[query_ids, kth_position]
        example_counts = np.where(similarity > 0, self.copies[top_entries], 0)
        return (
            top_entries,
            similarity,
            np.clip(
                k - (np.cumsum(example_counts, axis=1) - example_counts),
                0,
                example_counts,
            ),
        )

    def _score(self, block: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score one block's entries against the queries, reading only the postings of the query terms."""
        terms = np.flatnonzero((self.maxima[:, block] > 0) & queries.any(axis=0))
        term_block_ids = terms * self.maxima.shape[1] + block
        lengths = self.starts[term_block_ids + 1] - self.starts[term_block_ids]
        postings = concat_ranges(self.starts[term_block_ids], lengths)
        entries = np.arange(
            block * BLOCK_ENTRIES, min((block + 1) * BLOCK_ENTRIES, len(self.copies))
        )
        weights = np.zeros((len(terms), len(entries)))
        weights[
            np.repeat(np.arange(len(terms)), lengths),
            self.entries[postings] - entries[0],
        ] = self.weights[postings]
        return np.tile(entries, (len(queries), 1)), np.round(
            queries[:, terms] @ weights, _DECIMALS
        )
