"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and Varghese).
In each round a queue is credited its share of one window, emits as many whole tokens as its credit allows, and
carries the remainder over as its deficit. The output is split into windows, so only the last one is padded.

After ``r`` rounds a queue has emitted ``floor(r * quantum)`` tokens, capped at its total. A task can therefore
derive every deficit at any point from the queue totals alone, and resume the global schedule exactly where the
previous task ends. The result matches a sequential run regardless of partitioning.

With very many sources, it is too expensive for a task to scan all other queues for each of its own. The queues
then stay in a DataFrame, and a running total over all their turns produces the same schedule.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayrank.llm.arrays import (
    from_binary_array,
    concat_ranges,
    reuse_freed_memory,
    run_starts,
    to_binary_array,
)
from wayrank.llm.documents import choose_num_partitions
from wayrank.llm.tokens import Encoder, encode_documents
from wayrank.operators.ordering import add_range_partitioned_total
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.tables import create_literal_df
from wayrank.sources.workspace import materialize

BLOCK_TOKENS = 2 << 20

_PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Quanta and deficits are fixed-point token counts with this many fractional bits, which keeps them exact.
_FRACTION_BITS = 16


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule for queues that hold ``totals`` tokens and are credited ``quanta`` per round."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(cls, totals: list[int], shares: list[float], window: int) -> "Schedule":
        quanta = np.rint(
            np.array(shares) / (sum(shares) or 1) * (window << _FRACTION_BITS)
        )
        return cls(np.array(totals, np.int64), np.maximum(quanta, 1).astype(np.int64))

    def round_of(self, queue: int, positions: np.ndarray | int) -> np.ndarray:
        """Return the zero-based round in which a queue has enough credit to emit the token at each position."""
        return (((positions + 1) << _FRACTION_BITS) - 1) // self.quanta[queue]

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        total = self.totals[queue]
        credit = (
            np.minimum(rounds, self.round_of(queue, total) + 1) * self.quanta[queue]
        )
        return np.minimum(credit >> _FRACTION_BITS, total)

    def turns(self, queue: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Split a queue's token range into turns wherever other queues interleave.

        Returns each turn's start position and the number of tokens emitted by other queues before it.
        """
        if self.quanta[queue] >> _FRACTION_BITS:
            rounds = np.arange(
                self.round_of(queue, start), self.round_of(queue, end - 1) + 1
            )
        else:
            rounds = self.round_of(queue, np.arange(start, end))
        tokens_ahead = np.zeros(len(rounds), np.int64)
        for other in range(len(self.totals)):
            if other != queue:
                tokens_ahead += self.sent(other, rounds + (other < queue))
        turn_indices = run_starts(tokens_ahead)
        return (
            np.maximum(self.sent(queue, rounds[turn_indices]), start),
            tokens_ahead[turn_indices],
        )


def pack_by_mixture(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
    max_queues: int = 256,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces of ``window``-token sequences.

    Returns one row per piece with ``doc_id``, ``source``, ``start`` (within its document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (within its sequence) and ``ids`` (little-endian uint32).

    ``shares`` maps sources to their fraction of every window. Unlisted sources split the remainder in proportion
    to their token counts, so by default every window matches the corpus mixture. Every token is used exactly
    once, so an exhausted source's share is redistributed to the others. Each source, including null, has its own
    queue. Within a queue, documents are shuffled by ``seed``. Up to ``max_queues`` queues are scheduled in each
    task's memory; beyond that, they are scheduled in a DataFrame. This doesn't affect the result.

    A null or empty text encodes to just ``end_id``, and a long one spans multiple sequences. Duplicate rows are
    each packed. Rows with a null id are dropped, and other columns are ignored.
    """
    shares = dict(shares or {})
    if (
        window < 1
        or min(shares.values(), default=0) < 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "the window must be positive, and the shares must be parts of 1"
        )
    encoder = Encoder(tokenizer)
    id_type = encoder.id_type
    input_docs = docs.select(
        "doc_id", "text", F.col("source").cast("string").alias("source")
    )
    tokens = materialize(encode_documents(input_docs, encoder, end_id, ["source"]))
    lengths = materialize(tokens.drop("ids"))
    queues, total_tokens = _plan_queues(lengths, shares)
    queue_rows = queues.orderBy("source").limit(max_queues + 1).collect()
    in_memory = len(queue_rows) <= max_queues
    queue_indices = {queue.source: idx for idx, queue in enumerate(queue_rows)}
    schedule = (
        Schedule.of(
            [q.total for q in queue_rows], [q.share for q in queue_rows], window
        )
        if in_memory
        else None
    )

    # Blocks range-partition the shuffled order, so each holds one segment of every queue regardless of source skew.
    num_blocks = choose_num_partitions(docs.sparkSession, total_tokens, block_tokens)
    rank_sql = f"shiftrightunsigned(xxhash64(doc_id, {seed}), 2)"
    block_cols = {
        "rank": F.expr(rank_sql),
        "block": F.expr(f"{rank_sql} div {(1 << 62) // num_blocks + 1}"),
    }
    ranked_docs = tokens.withColumns(block_cols)
    sizes = (
        lengths.withColumns(block_cols)
        .groupBy("block", "source")
        .agg(F.sum("n_tokens").alias("size"))
    )
    tokens_before = F.sum("size").over(
        Window.partitionBy("source").orderBy("block")
    ) - F.col("size")
    segments = sizes.withColumn("before", tokens_before)
    positions = segments if in_memory else _schedule_turns(segments, queues, window)
    positions = positions.withColumnsRenamed(
        {"block": "of_block", "source": "of_source"}
    )

    def get_turns(queue_positions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not in_memory:
            return (
                queue_positions["before"].to_numpy(),
                queue_positions["ahead"].to_numpy(),
            )
        (segment,) = queue_positions.to_pylist()
        return schedule.turns(
            queue_indices[segment["of_source"]],
            segment["before"],
            segment["before"] + segment["size"],
        )

    def pack_block(rows: pa.Table, block_positions: pa.Table) -> pa.Table:
        reuse_freed_memory()
        pairs = zip(
            _split_by_key(rows, "source", "rank", "doc_id", "ids"),
            _split_by_key(block_positions, "of_source", "before"),
            strict=True,
        )
        pieces = pa.concat_tables(
            _split_into_pieces(queue, *get_turns(queue_positions), window, id_type)
            for queue, queue_positions in pairs
        )
        return pieces if in_memory else pieces.combine_chunks()

    return (
        ranked_docs.groupBy("block")
        .cogroup(positions.groupBy("of_block"))
        .applyInArrow(pack_block, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Build one row per sequence: ``n_tokens``, ``ids`` padded to ``window``, and ``pieces`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _plan_queues(lengths: DataFrame, shares: dict) -> tuple[DataFrame, int]:
    """Return the token ``total`` and window ``share`` of each ``source``, along with the overall token count."""
    explicit_shares = [(name, float(share)) for name, share in shares.items()]
    explicit_shares = F.broadcast(
        create_literal_df(
            lengths.sparkSession, explicit_shares, "name string, given double"
        )
    )
    totals = lengths.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    totals = materialize(
        totals.join(explicit_shares, F.expr("source <=> name"), "left")
    )
    total_tokens, unlisted_tokens, matched_shares = totals.selectExpr(
        "coalesce(sum(total), 0)",
        "coalesce(sum(total) FILTER (WHERE given IS NULL), 0)",
        "collect_list(given)",
    ).first()
    share_per_token = max(0, 1 - sum(shares.values())) / max(unlisted_tokens, 1)
    share = F.coalesce("given", share_per_token * F.col("total")) / (
        sum(sorted(matched_shares)) + share_per_token * unlisted_tokens or 1
    )
    return totals.select("source", "total", share.alias("share")), total_tokens


def _schedule_turns(segments: DataFrame, queues: DataFrame, window: int) -> DataFrame:
    """Compute the schedule as a DataFrame with one row per turn.

    Returns ``block``, ``source``, and the number of tokens already emitted by the turn's own queue
    (``before``) and by other queues (``ahead``).
    """
    scale = 1 << _FRACTION_BITS
    quanta = queues.selectExpr(
        "source AS name",
        f"greatest(bigint(rint(share * {window * scale})), 1) AS quantum",
    )

    def build_round_sql(position: str) -> str:
        return f"(({position} + 1) * {scale} - 1) div quantum"

    # A queue with a quantum below one token skips most rounds, so enumerate its turns by token instead of by round.
    rounds_sql = (
        f"sequence({build_round_sql('before')}, {build_round_sql('before + size - 1')})"
    )
    steps_sql = f"explode(if(quantum < {scale}, sequence(before, before + size - 1), {rounds_sql})) AS step"
    start_sql = f"greatest(round * quantum div {scale}, before)"
    end_sql = f"least((round + 1) * quantum div {scale}, before + size)"
    num_partitions = choose_num_partitions(
        queues.sparkSession, queues.agg(F.sum("total")).first()[0], BLOCK_TOKENS
    )
    turns = (
        segments.join(broadcast_if_small(quanta), F.expr("source <=> name"))
        .repartition(num_partitions, "block", "source")
        .selectExpr("*", steps_sql)
        .selectExpr(
            "*", f"if(quantum < {scale}, {build_round_sql('step')}, step) AS round"
        )
        .selectExpr(
            "block",
            "source",
            "round",
            f"{start_sql} AS before",
            f"{end_sql} - {start_sql} AS size",
        )
    )
    running_totals = add_range_partitioned_total(
        turns, "sent", ["round", "source", "before"], weight="size"
    )
    return running_totals.selectExpr(
        "block", "source", "before", "sent - size - before AS ahead"
    )


def _split_by_key(rows: pa.Table, key: str, *sort_cols: str) -> list[pa.Table]:
    """Split rows into one table per ``key`` value (including null), in key order, each sorted by ``sort_cols``."""
    rows = rows.sort_by([(name, "ascending") for name in (key, *sort_cols)])
    group_starts = run_starts(
        rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    ).tolist()
    return [
        rows[start:end]
        for start, end in zip(group_starts, [*group_starts[1:], len(rows)])
    ]


def _split_into_pieces(
    rows: pa.Table,
    turn_starts: np.ndarray,
    tokens_ahead: np.ndarray,
    window: int,
    id_type: np.dtype,
) -> pa.Table:
    """Split one queue's consecutive documents into pieces at document, window and turn boundaries."""
    ids, doc_offsets = from_binary_array(rows["ids"], id_type)
    start = turn_starts[0]
    turn_indices = run_starts(tokens_ahead)
    turn_starts = turn_starts[turn_indices] - start
    shifts = tokens_ahead[turn_indices] + start
    first_window = (turn_starts + shifts) // window
    last_window = (np.append(turn_starts[1:], len(ids)) - 1 + shifts) // window
    crossings = last_window - first_window
    window_starts = concat_ranges(first_window + 1, crossings) * window - np.repeat(
        shifts, crossings
    )
    split_points = np.sort(np.concatenate([doc_offsets, turn_starts, window_starts]))
    split_points = split_points[run_starts(split_points)]
    doc_idx = np.searchsorted(doc_offsets, split_points[:-1], "right") - 1
    sequence_id, offset = np.divmod(
        split_points[:-1]
        + shifts[np.searchsorted(turn_starts, split_points[:-1], "right") - 1],
        window,
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc_idx),
            "source": rows["source"].take(doc_idx),
            "start": split_points[:-1] - doc_offsets[doc_idx],
            "length": np.diff(split_points),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": to_binary_array(ids.astype("<u4"), split_points),
        }
    )
