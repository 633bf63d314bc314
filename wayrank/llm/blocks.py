"""Partition a corpus into bounded-size blocks for all-pairs document comparison.

These comparisons generate several keys per word. One Spark row per key would be many times larger than the text,
so a task batches the records for each destination into one binary message (a parcel). Texts are shuffled into
blocks once; later stages of the same plan reuse that shuffle and cogroup each block with its messages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wayrank.llm.arrays import (
    from_binary_array,
    reuse_freed_memory,
    run_starts,
    to_binary_array,
)
from wayrank.llm.documents import choose_num_partitions, select_texts
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.workspace import materialize

BLOCK_BYTES = 6 << 20
MESSAGE_SCHEMA = "to int, sender int, records binary"

# Only a key's low 32 bits are shuffled; the high bits select its bucket. Collisions can only inflate counts.
_LOCAL_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u1")])
_TOTAL_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u4")])
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def pack_messages(
    records: np.ndarray, destinations: np.ndarray, sender: int
) -> pa.Table:
    """Serialize records into one message per distinct destination."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    destinations = destinations[order].astype(np.int32)
    starts = run_starts(destinations)
    payloads = to_binary_array(records.take(order), np.r_[starts, len(destinations)])
    return pa.table(
        {
            "to": destinations[starts],
            "sender": np.full(len(starts), sender, np.int32),
            "records": payloads,
        }
    )


def unpack_messages(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into their records and the sender of each record."""
    records, offsets = from_binary_array(parcels["records"], dtype)
    return records, np.repeat(parcels["sender"].to_numpy(), np.diff(offsets))


def hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets using their high 32 bits."""
    return (keys >> _HALF) * np.uint64(n_buckets) >> _HALF


@dataclass(frozen=True)
class Block:
    """One block's documents, in an order that is deterministic across stages and task retries.

    The first ``originals`` rows are followed by exact duplicates of documents with a smaller id. Duplicates
    add no new content, so searches skip them regardless of how many there are.
    """

    number: int
    among: int
    rows: pa.Table
    originals: int

    def texts(self, with_copies: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated text bytes and the offsets of each text."""
        return from_binary_array(
            self.rows["text"] if with_copies else self.rows["text"][: self.originals]
        )

    @property
    def doc_ids(self) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()

    def frequencies(self, keys: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Look up each key's corpus frequency in this block's messages from ``PartitionedCorpus.count_keys``."""
        totals, buckets = unpack_messages(messages, _TOTAL_COUNT_DTYPE)
        indices = pd.Index(
            buckets.astype(np.uint64) << _HALF | totals["tag"]
        ).get_indexer(_compact_keys(keys, self.among))
        return np.append(totals["count"], np.uint32(1))[indices]


class PartitionedCorpus:
    """Documents hash-partitioned by id, so that each source or group of duplicates is spread across blocks."""

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: Sequence[str] = ()
    ):
        rows = select_texts(docs, F.struct("doc_id", *carry).alias("carried"))
        rows = rows.withColumn("stamp", F.xxhash64("doc_id", "text"))
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        size = F.octet_length("text").alias("size")
        digests = materialize(rows.select("doc_id", "stamp", digest, size))
        self.count = choose_num_partitions(
            docs.sparkSession, digests.agg(F.sum("size")).first()[0], block_bytes
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        )
        duplicates = digests.join(
            broadcast_if_small(digest_groups.where("copies > 1")), "digest"
        ).where("doc_id > original")
        with_markers = rows.unionByName(
            duplicates.select("doc_id", "stamp"), allowMissingColumns=True
        )
        self._rows = with_markers.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")
        )

    @property
    def carried(self) -> StructField:
        """The struct field holding ``doc_id`` and the pass-through columns listed in ``carry``."""
        return self._rows.schema["carried"]

    def count_keys(self, extract_keys: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return messages giving each block the counts of its 64-bit keys that occur more than once in the corpus.

        Counts are pre-aggregated per block, so a hot key costs one record per block. A total of 1 guarantees
        that a key is unique. Larger totals are approximate but consistent across blocks.
        """
        n_blocks = self.count

        def count_block_keys(rows: pa.Table) -> pa.Table:
            block = _load_block(rows, n_blocks)
            keys, counts = np.unique(
                _compact_keys(extract_keys(block), n_blocks), return_counts=True
            )
            return pack_messages(
                _make_count_records(keys & _LOW_HALF, counts, _LOCAL_COUNT_DTYPE),
                keys >> _HALF,
                block.number,
            )

        local_counts = self._rows.groupBy("block").applyInArrow(
            count_block_keys, MESSAGE_SCHEMA
        )
        return local_counts.groupBy("to").applyInArrow(
            _aggregate_counts, MESSAGE_SCHEMA
        )

    def receive(
        self,
        parcels: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the messages addressed to it."""
        n_blocks = self.count
        cogrouped = self._rows.groupBy(F.col("block")).cogroup(
            parcels.groupBy(F.col("to"))
        )
        return cogrouped.applyInArrow(
            lambda rows, messages: func(_load_block(rows, n_blocks), messages), schema
        )


def _load_block(table: pa.Table, n_blocks: int) -> Block:
    """Build a sorted block. Null-text rows are markers that flag documents with the same ``stamp`` as duplicates."""
    reuse_freed_memory()
    is_marker = table["text"].is_null()
    is_duplicate = pc.is_in(table["stamp"], table["stamp"].filter(is_marker))
    sort_keys = pa.table(
        {
            "mark": is_marker,
            "copy": is_duplicate,
            "doc_id": table["doc_id"],
            "stamp": table["stamp"],
        }
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    rows = table.take(order[: len(table) - pc.sum(is_marker).as_py()])
    return Block(
        table["block"][0].as_py(),
        n_blocks,
        rows,
        len(table) - pc.sum(is_duplicate).as_py(),
    )


def _compact_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return hash_to_bucket(keys, n_buckets) << _HALF | keys & _LOW_HALF


def _make_count_records(
    tags: np.ndarray, counts: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    return np.rec.fromarrays(
        [tags, np.minimum(counts, np.iinfo(dtype["count"]).max)], dtype
    )


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    local_counts, block_ids = unpack_messages(parcels, _LOCAL_COUNT_DTYPE)
    codes = pd.factorize(np.ascontiguousarray(local_counts["tag"]))[0]
    totals = np.bincount(codes, local_counts["count"])[codes]
    repeated = np.flatnonzero(totals > 1)
    total_records = _make_count_records(
        local_counts["tag"][repeated], totals[repeated], _TOTAL_COUNT_DTYPE
    )
    return pack_messages(total_records, block_ids[repeated], parcels["to"][0].as_py())
