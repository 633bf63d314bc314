"""Vectorized tokenization and word hashing for batches of texts, used inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wayrank.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    reuse_freed_memory,
    run_starts,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SPANS_PER_BATCH = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values, in place."""
    values ^= values >> np.uint64(30)
    values *= MIX_A
    values ^= values >> np.uint64(27)
    values *= MIX_B
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lanes = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        hashes[batch] = _hash_lanes(lanes, starts[batch], ends[batch] - starts[batch])
    return hashes


def _hash_lanes(
    lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = (
        mix64(lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN
    )
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = mix64(
        lanes[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS.take(lengths[span_idx] - offsets, mode="clip")
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tails + offsets.astype(np.uint64) * GOLDEN),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def slice_by_bytes(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes``, to bound intermediate array sizes."""
    reuse_freed_memory()
    starts = run_starts(from_binary_array(texts)[1][:-1] // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


@dataclass
class Words:
    """A tokenized batch of texts: each word's byte span in ``data``, in order, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_blank,
    ) -> "Words":
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        in_word = ~is_separator(data)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(
        self, window_starts: np.ndarray, width: int, multiplier: np.uint64 = GOLDEN
    ) -> np.ndarray:
        """Hash the n-gram of ``width`` words at each of ``window_starts``. Each multiplier gives a different hash."""
        hashes = np.zeros(len(window_starts), np.uint64)
        for batch_start in range(0, len(window_starts), _SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
            for offset in range(width):
                hashes[batch] *= multiplier
                hashes[batch] += self.hashes[offset:].take(window_starts[batch])
            mix64(hashes[batch])
        return hashes


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags that are set between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
