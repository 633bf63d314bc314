"""Find duplicate text spans by determining which document contains each one first.

A *claim* records one occurrence of a span in a document. Claims are shuffled from blocks to buckets so that
potential matches are co-located. Each bucket returns the spans that also occur in an earlier document.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayrank.llm.arrays import span_mask, group_minimum, factorize_rows
from wayrank.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    hash_to_bucket,
    pack_messages,
    unpack_messages,
)

# A contiguous range of bytes or words in a block.
SPAN_DTYPE = np.dtype([("start", "u4"), ("length", "u1")])


def make_claim_dtype(content_bytes: int, *extra_fields: tuple) -> np.dtype:
    """Build the dtype of a claim: a span, its document id, and its content or content fingerprint."""
    return np.dtype(
        [
            *SPAN_DTYPE.descr,
            ("doc_id", "i8"),
            ("lost", "?"),
            ("content", "u1", (content_bytes,)),
            *extra_fields,
        ]
    )


def extract_spans(claims: np.ndarray) -> np.ndarray:
    return claims[list(SPAN_DTYPE.names)].astype(SPAN_DTYPE)


def route_claims(block: Block, claims: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Route each claim to the bucket for its key.

    Claims that are already duplicates within the block have their content zeroed and are routed by block
    number instead. This avoids skew: a very common passage sends only one claim per block to its own bucket.
    """
    is_duplicate = _is_duplicate_claim(claims)
    claims["lost"] = is_duplicate
    claims["content"][is_duplicate] = 0
    return pack_messages(
        claims,
        np.where(
            is_duplicate,
            block.number,
            hash_to_bucket(keys, block.among).astype(np.int64),
        ),
        block.number,
    )


def resolve_claims(
    messages: DataFrame,
    dtype: np.dtype,
    find_partial_matches: Callable[[np.ndarray], tuple] | None = None,
) -> DataFrame:
    """Return messages listing the duplicate spans in each block.

    A claim is a full duplicate if an equal claim has a smaller ``doc_id``. ``find_partial_matches`` takes the
    remaining claims and returns additional duplicate spans, with the index of the claim that each belongs to.
    """

    def resolve_bucket(bucket_messages: pa.Table) -> pa.Table:
        claims, block_ids = unpack_messages(bucket_messages, dtype)
        is_duplicate = claims["lost"].copy()
        is_duplicate[~is_duplicate] = _is_duplicate_claim(
            claims.compress(~is_duplicate)
        )
        spans = extract_spans(claims.compress(is_duplicate))
        destinations = block_ids[is_duplicate]
        if find_partial_matches is not None:
            partial_spans, claim_indices = find_partial_matches(
                claims.compress(~is_duplicate)
            )
            spans = np.concatenate([spans, partial_spans])
            destinations = np.concatenate(
                [destinations, block_ids[~is_duplicate][claim_indices]]
            )
        return pack_messages(spans, destinations, bucket_messages["to"][0].as_py())

    return messages.groupBy("to").applyInArrow(resolve_bucket, MESSAGE_SCHEMA)


def build_removal_mask(
    block: Block, messages: pa.Table, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Flag the bytes or words to remove: duplicate spans, and whole duplicate documents of at least ``min_length``."""
    spans = unpack_messages(messages, SPAN_DTYPE)[0]
    starts = spans["start"].astype(np.int64)
    duplicate_docs = block.originals + np.flatnonzero(
        np.diff(offsets)[block.originals :] >= min_length
    )
    return span_mask(
        offsets[-1],
        np.r_[starts, offsets[duplicate_docs]],
        np.r_[starts + spans["length"], offsets[duplicate_docs + 1]],
    )


def _is_duplicate_claim(claims: np.ndarray) -> np.ndarray:
    return claims["doc_id"] > group_minimum(
        factorize_rows(claims["content"]), claims["doc_id"]
    )
