"""Token counts and token ids, computed on Arrow batches.

Texts are cut at *safe boundaries*, places where the tokenizer itself starts afresh. That serves twice. Batches
hold the same number of bytes whatever the lengths of the texts, since a long text simply spans several. And
the pieces between boundaries are mostly words that a worker has met before, so the tokenizer library only sees
the new ones. The ids are those that the library gives for the whole text.
"""

import codecs
import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayrank.errors import MissingInputError
from wayrank.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    reuse_freed_memory,
    to_binary_array,
)
from wayrank.llm.documents import select_texts
from wayrank.llm.words import hash_spans, is_blank, is_ascii_upper, slice_by_bytes
from wayrank.session import broadcast_with_code

BATCH_BYTES = 2 << 20

# Texts whose ids are wanted are taken in slices of about this size, which nearly always fit one batch.
SLICE_BYTES = BATCH_BYTES * 7 // 8

# The most ids that a worker remembers; it forgets them all beyond that.
_MAX_CACHED_IDS = 16 << 20
_PIECES_PER_BATCH = 256
_SCAN_BYTES = 1 << 17

# The split pattern of tokenizers that mark word ends: contractions, letters, one digit, or other signs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_PUNCTUATION = ".,;:!?)#$%&*"

# Latin and Cyrillic letters that are already in composed form, and whose lower case needs no context.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+\z"

# Byte-level models spell the bytes that have no visible Latin-1 character with the code points from 256 on.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document, in one pass without a shuffle.

    ``tokenizer`` is a ``.json`` file of tokenizers or a ``.model`` file of sentencepiece. Nothing is added,
    padded or truncated, and only lengths leave the Python workers. A null or empty text has no tokens.
    Repeated rows are each counted. Rows without an id are left out, and other columns are ignored.
    """
    shared = broadcast_with_code(docs.sparkSession, Encoder(tokenizer, batch_bytes))

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.count(texts))

    n_bytes = F.octet_length("text").cast("long")
    return select_texts(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), token_count("text").alias("n_tokens")
    )


def encode_documents(
    docs: DataFrame, encoder: "Encoder", end_id: int, carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, the carried columns, ``n_tokens``, and ``ids`` as the bytes of an ``encoder.id_type`` array."""
    shared = broadcast_with_code(docs.sparkSession, encoder)
    rows = select_texts(docs, *carry)
    kept = ["doc_id", *carry]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"], SLICE_BYTES):
                ids, bounds = shared.value.encode(batch["text"][part], end_id)
                columns = {name: batch[name][part] for name in kept}
                yield pa.record_batch(
                    {
                        **columns,
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(ids, bounds),
                    }
                )

    added = StructType.fromDDL("n_tokens long, ids binary")
    return rows.mapInArrow(encode, StructType([*rows.select(*kept).schema, *added]))


class Encoder:
    """A tokenizer with a bounded memory of the pieces that it has encoded, keyed by their 64-bit hashes.

    It holds the tokenizer's file, so a broadcast brings that to the executors, and keeps the memory from one
    task of a job to the next.
    """

    def __init__(self, path: str, batch_bytes: int = BATCH_BYTES):
        self._file = Path(path).read_bytes()
        self._is_json = path.endswith(".json")
        self._batch_bytes = batch_bytes
        if self._is_json:
            self._cuts_words = _supports_safe_splitting(json.loads(self._file))
            highest = max(Tokenizer.from_buffer(self._file).get_vocab().values())
        else:
            self._cuts_words, highest = (
                False,
                SentencePieceProcessor(model_proto=self._file).vocab_size() - 1,
            )
        self.id_type = np.dtype("<u2" if highest < 1 << 16 else "<u4")
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        data, bounds = from_binary_array(texts)
        counts = np.zeros(len(texts), np.int64)
        for cuts in self._batches(data, bounds):
            counts += _sum_per_text(self._look_up(data, cuts)[1], cuts, bounds)
        return counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text followed by ``end_id``, and the bounds of each."""
        data, bounds = from_binary_array(texts)
        counts = np.zeros(len(texts), np.int64)
        ids = [np.empty(0, self.id_type)]
        for cuts in self._batches(data, bounds):
            starts, lengths = self._look_up(data, cuts)
            ids.append(self._ids.take(concat_ranges(starts, lengths)))
            counts += _sum_per_text(lengths, cuts, bounds)
        return np.insert(
            np.concatenate(ids), np.cumsum(counts), end_id
        ), lengths_to_offsets(counts + 1)

    def _batches(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """The piece boundaries of each batch. A batch grows only if no piece fits into it."""
        start, reach = 0, self._batch_bytes
        while start < len(data):
            stretch = data[start : start + reach]
            is_cut = np.zeros(len(stretch) + 1, bool)
            for first in range(3, len(stretch) if self._cuts_words else 0, _SCAN_BYTES):
                is_cut[:-1][first : first + _SCAN_BYTES] = _safe_boundaries(
                    stretch[first - 3 : first + _SCAN_BYTES]
                )
            is_cut[0] = is_cut[
                bounds[(bounds >= start) & (bounds <= start + len(stretch))] - start
            ] = True
            cuts = start + np.flatnonzero(is_cut)
            if len(cuts) > 1:
                yield cuts
            start = cuts[-1]
            reach = self._batch_bytes if len(cuts) > 1 else 2 * reach

    def _look_up(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece start in the memory, and how many there are."""
        if len(self._ids) + len(self._keys) > _MAX_CACHED_IDS:
            self._forget()
        reuse_freed_memory()
        data = data[cuts[0] : cuts[-1]]
        cuts = cuts - cuts[0]
        codes, keys = pd.factorize(hash_spans(data, cuts[:-1], cuts[1:]), sort=True)
        places = np.searchsorted(self._keys, keys)
        entries = self._entries[places]
        new = np.flatnonzero(self._keys[places] != keys)
        if len(new):
            example = np.empty(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            sizes = np.diff(cuts)[example[new]]
            pieces = to_binary_array(
                data[concat_ranges(cuts[example[new]], sizes)],
                lengths_to_offsets(sizes),
            ).view(pa.string())
            entries[new] = self._remember(pieces)
            self._keys = np.insert(self._keys, places[new], keys[new])
            self._entries = np.insert(self._entries, places[new], entries[new])
        entries = entries[codes]
        return entries >> 32, entries & 0xFFFFFFFF

    def _forget(self) -> None:
        """Keys are sorted, and end with the largest one possible. An entry packs a start and a length."""
        self._keys, self._entries = np.array([np.iinfo(np.uint64).max]), np.zeros(
            1, np.int64
        )
        self._ids = np.empty(0, self.id_type)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Add the ids of new pieces to the memory, and return their entries."""
        is_word = (
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._cuts_words
        )
        texts = pieces.to_numpy(zero_copy_only=False)
        ids = []
        lengths = []
        for chosen, encode in (
            (texts[~is_word], self._encode_texts),
            (texts[is_word], self._encode_words),
        ):
            for first in range(0, len(chosen), _PIECES_PER_BATCH):
                flat, counts = encode(
                    chosen[first : first + _PIECES_PER_BATCH].tolist()
                )
                ids.append(np.fromiter(flat, self.id_type))
                lengths += counts
        entries = np.empty(len(pieces), np.int64)
        entries[np.argsort(is_word, kind="stable")] = (
            len(self._ids) + lengths_to_offsets(lengths)[:-1]
        ) << 32 | lengths
        self._ids = np.concatenate([self._ids, *ids])
        return entries

    def _encode_texts(self, texts: list[str]) -> tuple[Iterator[int], Iterator[int]]:
        """All ids end to end, and how many each text has."""
        if self._is_json:
            encoded = [
                found.ids
                for found in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        else:
            encoded = self._library.encode(texts)
        return chain.from_iterable(encoded), map(len, encoded)

    def _encode_words(self, words: list[str]) -> tuple[Iterator[int], Iterator[int]]:
        """A plain word cannot be split further, so it goes straight to the library's model, at a fifth of the cost.

        A probe shows whether the steps before the model would drop its leading space and lower its case.
        """
        tokenizer, lines = self._library, "\n".join(words)
        probe = (
            " A"
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(" A")
        )
        ((probe, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        if probe.endswith("a"):
            lines = lines.lower()
        if len(probe) == 1:
            lines = lines.replace(" ", "")
        spelled, _ = codecs.charmap_decode(lines.encode(), "strict", _BYTE_TO_UNICODE)
        encoded = [
            *map(tokenizer.model.tokenize, spelled.split(_BYTE_TO_UNICODE[ord("\n")]))
        ]
        return map(attrgetter("id"), chain.from_iterable(encoded)), map(len, encoded)

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        """A task has one core, so the libraries' own threads stay off."""
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._file, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _sum_per_text(
    lengths: np.ndarray, cuts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return np.diff(lengths_to_offsets(lengths)[np.searchsorted(cuts[:-1], bounds)])


def _safe_boundaries(data: np.ndarray) -> np.ndarray:
    """For each byte from the fourth on, whether the tokenizer starts afresh there.

    It does at a blank after a visible character, at a sign after a letter, and at a letter after a lone line
    break. Unicode's other blanks begin with the bytes C2 and E1 to E3, so those never count as visible.
    """
    letter = is_ascii_upper(data & 0xDF)
    before = data[2:-1]
    visible = (
        (before > 0x20)
        & (data[1:-2] != 0xC2)
        & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
    )
    accented = (data[1:-2] == 0xC3) & (before & 0xDF != 0x97)
    sign = reduce(np.logical_or, (data[3:] == byte for byte in _PUNCTUATION.encode()))
    safe = is_blank(data[3:]) & visible | sign & (letter[2:-1] | accented)
    safe[1:] |= safe[:-1] & (data[3:-1] == ord("\n")) & letter[4:]
    return safe


def _supports_safe_splitting(config: dict) -> bool:
    """Whether every step of a tokenizer is known to respect the safe boundaries. Others get whole texts."""

    def steps(step: dict | None, members: str) -> list[dict]:
        return [] if step is None else step.get(members, [step])

    def is_local(step: dict) -> bool:
        squeezes_blanks = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return squeezes_blanks or step["type"] in ("NFC", "Lowercase")

    def splits_words(step: dict) -> bool:
        keeps_words = (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["behavior"] == "Removed"
        )
        return (
            step.get("use_regex", True)
            if step["type"] == "ByteLevel"
            else keeps_words and step["invert"]
        )

    def blurs_words(token: dict) -> bool:
        looks_around = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            looks_around
            or token["content"].isalpha()
            or bool(re.search(rf"[\s{_PUNCTUATION}]", token["content"]))
        )

    splitters = steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(map(is_local, steps(config["normalizer"], "normalizers")))
        and any(map(splits_words, splitters[:1]))
        and [step["type"] for step in splitters]
        in (["ByteLevel"], ["Split", "ByteLevel"])
        and not any(step.get("add_prefix_space") for step in splitters)
        and not any(map(blurs_words, config["added_tokens"]))
    )
