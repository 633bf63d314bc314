"""Small NumPy and Arrow helpers for work inside tasks."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts if runs of these lengths lie end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each ``start`` up to ``start + length``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in some half-open span. Spans may overlap and come in any order."""
    if not len(starts):
        return np.zeros(size, bool)
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    edges = np.r_[
        0,
        starts[0],
        np.column_stack([ends[gaps], starts[gaps + 1]]).ravel(),
        ends[-1],
        size,
    ]
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, the smallest value in its group. Groups are numbered from zero."""
    smallest = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, groups, np.ascontiguousarray(values, np.int64))
    return smallest[groups]


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the rows of a matrix so that equal rows, and only those, get equal numbers."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of each run of ``values`` as one binary cell."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def from_binary_array(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The content of text or binary cells without nulls, as one array, and the bounds of each cell in it."""
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.chunk(0) if cells.num_chunks == 1 else cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    cells = cells.cast(pa.large_binary())
    _, offsets, content = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def reuse_freed_memory() -> None:
    """Keep a worker's memory level from one block to the next.

    The C allocator maps large arrays anew each time, page by page, until it has seen a larger one freed.
    Arrow's allocator has the opposite habit, and holds on to whatever earlier blocks needed.
    """
    np.empty(31 << 20, np.uint8)
    pa.default_memory_pool().release_unused()
