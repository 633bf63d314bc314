"""Deduplicate byte substrings across documents using suffix arrays.

Column-wise index construction takes one pass per byte of the longest string and rewrites the whole index on
each pass, so it does not scale to whole documents. The corpus is instead split into short, overlapping
fragments that are partitioned into many independent collections without missing any match:

1. Each window of ``min_bytes`` gets an anchor based only on its content (its minimizer). Adjacent windows
   with the same anchor form a fragment. Identical windows have identical anchors.
2. Anchors are counted. A fragment whose anchor is unique in the corpus cannot match and is not shuffled.
3. The remaining fragments are partitioned into collections by anchor and deduplicated, keeping the earliest.
4. Each collection builds its Burrows-Wheeler transform and longest common prefix (LCP) array. Suffixes in an
   interval with LCP >= ``min_bytes`` start with the same window, which is kept only for the smallest ``doc_id``.

Hashes are used only to route fragments. Matches are always determined by comparing bytes.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wayrank.llm import bwt
from wayrank.llm.arrays import (
    lengths_to_offsets,
    group_minimum,
    concat_ranges,
    run_starts,
    to_binary_array,
)
from wayrank.llm.blocks import BLOCK_BYTES, MESSAGE_SCHEMA, Block, PartitionedCorpus
from wayrank.llm.claims import (
    SPAN_DTYPE,
    make_claim_dtype,
    resolve_claims,
    build_removal_mask,
    route_claims,
)
from wayrank.llm.files import qualify_path
from wayrank.llm.words import sliding_uint64, hash_spans, mix64
from wayrank.sources.workspace import create_scratch_dir

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_ANCHOR_BYTES = 24
_MAX_FRAGMENT_WINDOWS = 64

# Minimizers are computed in chunks small enough to pack each position into the low bits of its priority.
_POSITION_BITS = 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    crowded: int = 20_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal, half-open byte
    ranges) and the ``kept`` bytes, which may start or end mid-character. Matching uses the original input and
    never crosses document boundaries. Nothing is removed from texts that are null, empty or shorter than
    ``min_bytes``. Repeats within a document or between rows with the same id do not count as duplicates. Rows
    with a null id are dropped, and other columns are ignored.

    An anchor that occurs more than ``crowded`` times is a hot key that would overload its collection, so its
    fragments are split into single windows and partitioned by their full content. Neither ``crowded`` nor
    ``block_bytes`` affects the result.
    """
    if not 8 <= min_bytes <= bwt.MAX_LENGTH - _MAX_FRAGMENT_WINDOWS:
        raise ValueError(
            f"min_bytes must be from 8 to {bwt.MAX_LENGTH - _MAX_FRAGMENT_WINDOWS}"
        )
    spark = docs.sparkSession
    scratch_dir = qualify_path(spark, create_scratch_dir(spark, "suffixes"))
    corpus = PartitionedCorpus(docs, block_bytes)
    anchor_counts = corpus.count_keys(
        lambda block: _find_fragments(*block.texts(), min_bytes)[2]
    )
    claims = corpus.receive(
        anchor_counts,
        partial(_claim_fragments, min_bytes=min_bytes, crowded=crowded),
        MESSAGE_SCHEMA,
    )
    find_matches = partial(
        _matches_in_collection, min_bytes=min_bytes, folder=scratch_dir
    )
    verdicts = resolve_claims(claims, _make_fragment_dtype(min_bytes), find_matches)
    return corpus.receive(
        verdicts, partial(_remove_duplicate_spans, min_bytes=min_bytes), _RESULT_SCHEMA
    )


def _num_anchor_positions(min_bytes: int) -> int:
    """Return the number of candidate anchor positions per window, which is also the maximum windows per fragment."""
    return min(max(min_bytes - _ANCHOR_BYTES + 1, 1), _MAX_FRAGMENT_WINDOWS)


def _make_fragment_dtype(min_bytes: int) -> np.dtype:
    return make_claim_dtype(
        min_bytes + _num_anchor_positions(min_bytes) - 1, ("anchor", "u4")
    )


def _find_fragments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor hash of each fragment."""
    num_positions = _num_anchor_positions(min_bytes)
    num_windows = len(data) - min_bytes + 1
    if num_windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    starts, anchors = _find_minimizers(data, num_windows, num_positions)
    ends = np.append(starts[1:], num_windows)

    # A fragment has fewer than min_bytes windows, so only the text where its last window starts can contain a full one.
    text_idx = np.searchsorted(offsets, ends - 1, "right") - 1
    starts = np.maximum(starts, offsets[text_idx])
    ends = np.minimum(ends, offsets[text_idx + 1] - min_bytes + 1)
    valid_idx = np.flatnonzero(ends > starts)
    lanes = sliding_uint64(data)
    anchors = anchors[valid_idx]
    last_lane = min_bytes - num_positions - 7
    keys = np.zeros(len(valid_idx), np.uint64)
    for lane_offset in (0, last_lane // 2, last_lane):
        keys = mix64(keys + lanes[lane_offset:][anchors])
    return starts[valid_idx], (ends - starts)[valid_idx], keys


def _find_minimizers(
    data: np.ndarray, num_windows: int, num_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the anchor changes, and each new anchor (the leftmost minimum-priority position)."""
    uint32_view = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    positions = np.arange(1 << _POSITION_BITS, dtype=np.uint32)
    pos_mask = np.uint32((1 << _POSITION_BITS) - 1)
    step = len(positions) - num_positions
    starts = []
    anchors = []
    for chunk_start in range(0, num_windows, step):
        size = min(step, num_windows - chunk_start) + num_positions - 1
        lanes = uint32_view[chunk_start : chunk_start + size + 4].copy()
        priority = lanes[:-4] * np.uint32(0x9E3779B1)
        priority += lanes[4:]
        priority *= np.uint32(0x85EBCA6B)
        priority &= ~pos_mask
        priority |= positions[:size]
        width, buffer = 1, lanes
        while width < num_positions:
            shift = min(width, num_positions - width)
            buffer, priority = priority, np.minimum(
                priority[:-shift], priority[shift:], out=buffer[: len(priority) - shift]
            )
            width += shift
        change_idx = run_starts(priority)
        starts.append(chunk_start + change_idx)
        anchors.append(chunk_start + (priority[change_idx] & pos_mask).astype(np.int64))
    return np.concatenate(starts), np.concatenate(anchors)


def _claim_fragments(
    block: Block, totals: pa.Table, min_bytes: int, crowded: int
) -> pa.Table:
    data, offsets = block.texts()
    starts, window_counts, keys = _find_fragments(data, offsets, min_bytes)
    frequency = block.frequencies(keys, totals)
    is_hot = frequency > crowded
    is_shared = (frequency > 1) & ~is_hot
    hot_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
    starts = np.r_[starts[is_shared], hot_starts]
    lengths = np.r_[window_counts[is_shared], np.ones_like(hot_starts)] + min_bytes - 1
    keys = np.r_[keys[is_shared], hash_spans(data, hot_starts, hot_starts + min_bytes)]

    claims = np.empty(len(starts), _make_fragment_dtype(min_bytes))
    width = claims["content"].shape[1]
    padding = np.where(
        np.arange(width) >= np.arange(width + 1)[:, None], bwt.PAD, 0
    ).astype(np.uint8)
    content = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    content |= padding.take(lengths, axis=0)
    claims["content"] = content
    claims["start"], claims["length"], claims["anchor"] = (
        starts,
        lengths,
        keys.astype(np.uint32),
    )
    claims["doc_id"] = block.doc_ids[np.searchsorted(offsets, starts, "right") - 1]
    return route_claims(block, claims, keys)


def _matches_in_collection(
    claims: np.ndarray, min_bytes: int, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans that also occur in an earlier document's fragment, and the fragment index of each span."""
    anchor_codes = pd.factorize(np.ascontiguousarray(claims["anchor"]))[0]
    is_later_doc = claims["doc_id"] > group_minimum(anchor_codes, claims["doc_id"])
    candidate_idx = np.flatnonzero(np.isin(anchor_codes, anchor_codes[is_later_doc]))
    if not len(candidate_idx):
        return np.empty(0, SPAN_DTYPE), candidate_idx
    with bwt.suffix_index(claims["content"][candidate_idx], min_bytes, folder) as index:
        interval_ids = np.cumsum(index.common_prefixes() < min_bytes)
    fragment_idx = candidate_idx[index.strings]
    doc_ids = claims["doc_id"][fragment_idx]
    is_duplicate = doc_ids > group_minimum(interval_ids, doc_ids)

    # Merge consecutive duplicate windows within a fragment into one span.
    windows = np.sort(fragment_idx[is_duplicate] << 8 | index.starts[is_duplicate])
    run_offsets = run_starts(windows - np.arange(len(windows)))
    fragment_idx = windows[run_offsets] >> 8
    spans = np.empty(len(run_offsets), SPAN_DTYPE)
    spans["start"] = claims["start"][fragment_idx] + (windows[run_offsets] & 0xFF)
    spans["length"] = np.diff(np.r_[run_offsets, len(windows)]) + min_bytes - 1
    return spans, fragment_idx


def _remove_duplicate_spans(
    block: Block, verdicts: pa.Table, min_bytes: int
) -> pa.Table:
    data, offsets = block.texts(with_copies=True)
    removal_mask = build_removal_mask(block, verdicts, offsets, min_bytes)
    boundaries = np.union1d(run_starts(removal_mask), offsets)
    removed_idx = np.flatnonzero(removal_mask[boundaries[:-1]])
    starts = boundaries[removed_idx]
    ends = boundaries[removed_idx + 1]
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                data[~removal_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
