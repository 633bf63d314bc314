"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of remainders modulo a period whose pairwise differences produce every remainder.
For any two identical windows, some shift smaller than the period therefore aligns both with cover positions.
Hashing anchors at those positions is sufficient, provided an anchor still fits in the window after the shift:

1. Hash anchors at cover positions only, and count them across the corpus.
2. Extend each anchor that occurs more than once to every window that contains it.
3. Bucket and group the windows by a 96-bit fingerprint, keeping the occurrence with the smallest ``doc_id``.

Occurrences are never compared pairwise, so the cost is linear: a passage in a million documents produces a
million claim records.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wayrank.llm.arrays import lengths_to_offsets, span_mask, to_binary_array
from wayrank.llm.blocks import BLOCK_BYTES, MESSAGE_SCHEMA, Block, PartitionedCorpus
from wayrank.llm.claims import (
    make_claim_dtype,
    resolve_claims,
    build_removal_mask,
    route_claims,
)
from wayrank.llm.words import MIX_B, Words, count_per_segment

_EXTENSION_DTYPE = make_claim_dtype(12)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of remainders whose pairwise differences cover every remainder modulo ``period``."""

    period: int
    remainders: tuple[int, ...]

    def __post_init__(self):
        if (
            len(
                {
                    (a - b) % self.period
                    for a in self.remainders
                    for b in self.remainders
                }
            )
            < self.period
        ):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )

    @classmethod
    def for_period(cls, period: int) -> "DifferenceCover":
        """Build a cover with about ``2 * sqrt(period)`` elements, suitable for long windows."""
        step = math.isqrt(period - 1) + 1
        return cls(
            period,
            tuple(
                sorted(
                    {
                        pos % period
                        for pos in (*range(step), *range(0, period + step, step))
                    }
                )
            ),
        )


# Minimal cover modulo 7. It gives 7-word anchors for a 13-word window.
THREE_OF_SEVEN = DifferenceCover(7, (0, 1, 3))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    cover: DifferenceCover = THREE_OF_SEVEN,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization; matching uses the original input.
    Returns one row per document with ``doc_id``, the ``carry`` columns, the remaining ``text``, ``n_words``
    and ``n_removed``. Words are removed along with their trailing whitespace; all other text is unchanged.

    Null texts are returned as empty strings. Empty texts and texts shorter than the window are unchanged.
    Repeats within a document or between rows with the same id do not count as duplicates. Rows with a null id
    are dropped, and other columns are ignored.
    """
    if not cover.period <= window <= 255:
        raise ValueError(
            "the window must have at least the cover's period, and at most 255 words"
        )
    corpus = PartitionedCorpus(docs, block_bytes, carry)
    anchor_counts = corpus.count_keys(
        lambda block: _find_anchors(Words.split(*block.texts()), window, cover)[1]
    )
    claims = corpus.receive(
        anchor_counts,
        partial(_extend_anchors, window=window, cover=cover),
        MESSAGE_SCHEMA,
    )
    schema = StructType(
        [
            corpus.carried,
            *StructType.fromDDL("text string, n_words long, n_removed long"),
        ]
    )
    deduped = corpus.receive(
        resolve_claims(claims, _EXTENSION_DTYPE),
        partial(_remove_duplicate_words, window=window),
        schema,
    )
    return deduped.select("carried.*", "text", "n_words", "n_removed")


def _find_anchors(
    words: Words, window: int, cover: DifferenceCover
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each anchor."""
    anchor_length = window - cover.period + 1
    in_cover = np.isin(np.arange(cover.period), np.mod(cover.remainders, cover.period))
    starts = words.windows(anchor_length)
    starts = starts[
        in_cover[(starts - words.bounds[words.text_of[starts]]) % cover.period]
    ]
    return starts, words.window_hashes(starts, anchor_length)


def _extend_anchors(
    block: Block, totals: pa.Table, window: int, cover: DifferenceCover
) -> pa.Table:
    words = Words.split(*block.texts())
    anchors, keys = _find_anchors(words, window, cover)
    anchors = anchors[block.frequencies(keys, totals) > 1]
    text_idx = words.text_of[anchors]
    min_start = np.maximum(anchors - cover.period + 1, words.bounds[text_idx])
    max_start = np.minimum(anchors, words.bounds[text_idx + 1] - window)
    is_valid = min_start <= max_start
    starts = np.flatnonzero(
        span_mask(len(words.starts), min_start[is_valid], max_start[is_valid] + 1)
    )

    hashes = np.column_stack(
        [
            words.window_hashes(starts, window),
            words.window_hashes(starts, window, MIX_B),
        ]
    )
    claims = np.empty(len(starts), _EXTENSION_DTYPE)
    claims["start"], claims["length"], claims["doc_id"] = (
        starts,
        window,
        block.doc_ids[words.text_of[starts]],
    )
    claims["content"] = hashes.view(np.uint8)[:, :12]
    return route_claims(block, claims, hashes[:, 1])


def _remove_duplicate_words(block: Block, verdicts: pa.Table, window: int) -> pa.Table:
    data, offsets = block.texts(with_copies=True)
    words = Words.split(data, offsets)
    removal_mask = build_removal_mask(block, verdicts, words.bounds, window)
    removed_idx = np.flatnonzero(removal_mask)
    starts = words.starts[removed_idx]
    ends = np.minimum(
        np.append(words.starts, len(data))[removed_idx + 1],
        offsets[words.text_of[removed_idx] + 1],
    )
    output_offsets = (
        offsets
        - lengths_to_offsets(ends - starts)[np.searchsorted(removed_idx, words.bounds)]
    )
    return pa.table(
        {
            "carried": block.rows["carried"],
            "text": to_binary_array(
                data[~span_mask(len(data), starts, ends)], output_offsets
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": count_per_segment(removal_mask, words.bounds),
        }
    )
