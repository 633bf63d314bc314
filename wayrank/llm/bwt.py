"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a set of short strings.

Uses the algorithm of Bauer, Cox and Rosone, with the LCP extension of Cox, Garofalo, Rosone and Sciortino.
Columns are processed from last to first, and each round inserts one symbol from every string that is long
enough. A round reads the previous round's file sequentially, merges in the new rows and writes the next
file, so only one chunk of the index is in memory at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from wayrank.llm.arrays import lengths_to_offsets
from wayrank.llm.files import get_filesystem

# Pads short strings and is the sentinel before each string's first byte. Never occurs in valid UTF-8.
PAD = 0xFF
MAX_LENGTH = 254
CHUNK_ROWS = 1 << 17

# One row per suffix: its preceding byte (the BWT symbol) and its LCP length with the previous row.
ROW_DTYPE = np.dtype([("symbol", "u1"), ("common", "u1")])


@dataclass(frozen=True)
class SuffixIndex:
    """The BWT/LCP file and the suffix array of the long suffixes: row, string id and start offset, sorted by row."""

    store: fs.FileSystem
    path: str
    rows: np.ndarray
    strings: np.ndarray
    starts: np.ndarray

    def stretches(self) -> Iterator[np.ndarray]:
        with self.store.open_input_stream(self.path) as source:
            while content := source.read(CHUNK_ROWS * ROW_DTYPE.itemsize):
                yield np.frombuffer(content, ROW_DTYPE)

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP length, in bytes, of each long suffix and its predecessor in sort order."""
        lcp = np.empty(len(self.rows), np.uint8)
        chunk_start = 0
        for chunk in self.stretches():
            in_chunk = slice(
                *np.searchsorted(self.rows, [chunk_start, chunk_start + len(chunk)])
            )
            lcp[in_chunk] = chunk["common"][self.rows[in_chunk] - chunk_start]
            chunk_start += len(chunk)
        return lcp


@dataclass(frozen=True)
class _RoundChanges:
    """One round's changes: the ``rows`` to insert for ``strings``, and new LCP values for the ``edited`` rows."""

    rows: np.ndarray
    strings: np.ndarray
    edited: np.ndarray
    common: np.ndarray


@contextmanager
def suffix_index(
    strings: np.ndarray, long: int, folder: str, stretch_rows: int = CHUNK_ROWS
) -> Iterator[SuffixIndex]:
    """Build a suffix index over a byte matrix whose rows are strings right-padded with ``PAD``.

    Suffixes of at least ``long`` bytes can be mapped back to their strings. Among equal suffixes, those of longer
    strings sort first. Files are written to a temporary directory under ``folder``, which is deleted on exit.
    """
    if strings.shape[1] > MAX_LENGTH:
        raise ValueError(f"strings may have at most {MAX_LENGTH} bytes")
    lengths = np.count_nonzero(strings != PAD, axis=1)
    preceding_symbols = np.vstack([np.full(len(strings), PAD, np.uint8), strings.T])
    rows = np.empty(0, np.int64)
    string_ids = []
    starts = []
    filesystem, parent_dir = get_filesystem(folder)
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        path, n_rows, next_round = f"{temp_dir}/empty", 0, _NextRoundBuilder(0)
        filesystem.open_output_stream(path).close()
        for column in range(lengths.max(), -1, -1):
            changes = next_round.changes(np.flatnonzero(lengths == column))
            long_suffixes = np.flatnonzero(lengths[changes.strings] >= column + long)
            rows += np.searchsorted(
                changes.rows - np.arange(len(changes.rows)), rows, "right"
            )
            rows = np.concatenate([rows, changes.rows[long_suffixes]])
            string_ids.append(changes.strings[long_suffixes])
            starts.append(np.full(len(long_suffixes), column, np.uint8))

            previous_path, path, n_rows = (
                path,
                f"{temp_dir}/column-{column}",
                n_rows + len(changes.rows),
            )
            next_round = _NextRoundBuilder(len(changes.rows))
            with filesystem.open_input_stream(
                previous_path
            ) as source, filesystem.open_output_stream(path) as sink:
                for start in range(0, n_rows, stretch_rows):
                    end = min(n_rows, start + stretch_rows)
                    chunk, new_rows, new_string_ids = _merge_chunk(
                        source, start, end, changes, preceding_symbols[column]
                    )
                    sink.write(chunk.view(np.uint8))
                    next_round.scan(chunk, new_rows, new_string_ids)
            filesystem.delete_file(previous_path)
        order = np.argsort(rows)
        yield SuffixIndex(
            filesystem,
            path,
            rows[order],
            np.concatenate(string_ids)[order],
            np.concatenate(starts)[order],
        )
    finally:
        filesystem.delete_dir(temp_dir)


def _merge_chunk(
    source, start: int, end: int, changes: _RoundChanges, symbols: np.ndarray
) -> tuple:
    """Return rows ``[start, end)`` of the new file, with the positions and string ids of the inserted rows."""
    inserted = slice(*np.searchsorted(changes.rows, [start, end]))
    edited = slice(*np.searchsorted(changes.edited, [start, end]))
    new_rows = changes.rows[inserted] - start
    string_ids = changes.strings[inserted]
    chunk = np.empty(end - start, ROW_DTYPE)
    is_existing = np.ones(end - start, bool)
    is_existing[new_rows] = False
    chunk.view(np.uint16)[is_existing] = np.frombuffer(
        source.read((len(chunk) - len(new_rows)) * ROW_DTYPE.itemsize), np.uint16
    )
    chunk["symbol"][new_rows] = symbols[string_ids]
    chunk["common"][changes.edited[edited] - start] = changes.common[edited]
    return chunk, new_rows, string_ids


class _NextRoundBuilder:
    """Computes the next round's changes while streaming over the current round's rows.

    By the LF mapping, the k-th occurrence of a symbol maps to the k-th suffix starting with that symbol. The LCP
    of two such adjacent suffixes is one plus the minimum LCP of the rows between the two occurrences.
    """

    def __init__(self, n_empty_suffixes: int):
        self._empty_suffixes = n_empty_suffixes
        self._seen = np.zeros(PAD, np.int64)
        self._least_since = np.full(PAD, -1, np.int16)
        self._found = [
            (
                np.empty(0, np.uint8),
                np.empty(0, np.int64),
                np.empty(0, np.int16),
                np.empty(0, np.int32),
            )
        ]

    def scan(
        self, chunk: np.ndarray, new_rows: np.ndarray, strings: np.ndarray
    ) -> None:
        # Each key packs a row's symbol, its position in the chunk and an is-new flag. Sorting groups keys by symbol.
        packed_rows = chunk.view("<u2")
        keys = np.left_shift(packed_rows, 24, dtype=np.uint32)
        keys |= np.arange(0, 2 * len(keys), 2, dtype=np.uint32)
        keys[new_rows] |= 1
        keys.sort()
        offsets = np.searchsorted(keys, np.arange(PAD + 1, dtype=np.uint32) << 24)
        keys, present_symbols = keys[: offsets[-1]], np.flatnonzero(np.diff(offsets))
        lcp = np.append((packed_rows >> 8).astype(np.uint8), np.uint8(MAX_LENGTH))

        def decode_rows(key_indices: np.ndarray) -> np.ndarray:
            return (keys[key_indices] & 0xFFFFFF).astype(np.intp) >> 1

        # An LCP value can only change at or directly after a new suffix, which may be in an earlier chunk.
        is_new = (keys.astype(np.uint8) & 1).view(bool)
        needs_update = is_new | np.roll(is_new, 1)
        needs_update[offsets[present_symbols]] = True
        key_indices = np.flatnonzero(needs_update)
        rows = decode_rows(key_indices)
        symbols = chunk["symbol"][rows]
        ranks = key_indices - offsets.take(symbols)
        range_starts = decode_rows(key_indices - 1) + 1
        first_occurrences = np.flatnonzero(ranks == 0)
        range_starts[first_occurrences] = 0
        min_lcp = lcp[rows].astype(np.int16)
        multi_row = np.flatnonzero(range_starts < rows)
        min_lcp[multi_row] = _range_minima(
            lcp, range_starts[multi_row], rows[multi_row] + 1
        )
        min_lcp[first_occurrences] = np.minimum(
            min_lcp[first_occurrences], self._least_since[present_symbols]
        )
        string_id_by_row = np.empty(len(chunk), np.int32)
        string_id_by_row[rows] = -1
        string_id_by_row[new_rows] = strings
        self._found.append(
            (
                symbols,
                ranks + self._seen.take(symbols),
                min_lcp + 1,
                string_id_by_row[rows],
            )
        )

        self._seen += np.diff(offsets)
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        last_rows = decode_rows(offsets[present_symbols + 1] - 1)
        self._least_since[present_symbols] = _range_minima(
            lcp, last_rows + 1, np.full(len(last_rows), len(chunk))
        )

    def changes(self, new_string_ids: np.ndarray) -> _RoundChanges:
        """Return the accumulated changes, plus the empty suffixes of the strings that start in the next round."""
        fields = [np.concatenate(parts) for parts in zip(*self._found)]
        order = np.argsort(fields[0], kind="stable")
        symbols, ranks, lcp, string_ids = (values[order] for values in fields)
        lf_positions = lengths_to_offsets(self._seen).take(symbols) + ranks
        rows = (
            self._empty_suffixes
            + np.r_[: len(new_string_ids), len(new_string_ids) + lf_positions]
        )
        string_ids = np.r_[new_string_ids, string_ids]
        lcp = np.r_[np.zeros(len(new_string_ids), np.int16), lcp]
        inserted = np.flatnonzero(string_ids >= 0)
        return _RoundChanges(rows[inserted], string_ids[inserted], rows, lcp)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(values, np.column_stack([starts, ends]).ravel())[::2]
