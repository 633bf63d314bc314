"""Detect benchmark contamination in training documents, allowing for token substitutions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and Li).
The masks are chosen so that, wherever the allowed substitutions fall in a window, at least one mask covers only
unchanged tokens. Joining both sides on their seeds therefore finds every overlap. Each hit gives a candidate
alignment of an item with a document, which is then verified token by token.

An item shorter than a window is treated as a single window. It is split into one more part than the number of
substitutions allowed, so at least one part is unchanged, and each part is used as a seed.

A seed from a phrase shared by many items, such as a question template, would align every document containing
the phrase with all of those items. These hot seeds are only used to flag candidate positions. The surrounding
windows are joined using masks that ignore only as many tokens as may be substituted, so only true matches join.

This module uses only built-in Spark operators.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayrank.llm.documents import select_texts, sanitize_text
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.workspace import materialize

_IDEOGRAPHS = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"

# Thai, Lao, Myanmar and Khmer have no spaces between words, so their vowel and tone marks end a token.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"

# Listing a-z first lets the most common letters skip the slower Unicode class checks.
_TOKEN_PATTERN = "|".join(
    [
        r"[a-z[\p{L}\p{N}\p{M}&&[^" + _IDEOGRAPHS + _UNSPACED_SCRIPTS + "]]]+",
        f"[{_IDEOGRAPHS}]",
        r"[\p{L}\p{N}&&[" + _UNSPACED_SCRIPTS + r"]]+\p{M}*",
    ]
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks guaranteed to detect any run of ``window`` tokens with up to ``substitutions`` mismatches.

    A seed occurring more than ``crowded`` times in the benchmark is treated as hot; this doesn't affect the result.
    """

    masks: tuple[str, ...] = ("11101011", "110100111")
    window: int = 13
    substitutions: int = 2
    crowded: int = 64

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose tokens {replaced} are replaced"
                )

    def allowed(self, length: int) -> int:
        """Return the maximum substitutions in ``length`` tokens that stay within the per-window rate."""
        return self.substitutions * length // self.window

    def part(self, length: int) -> int:
        """Return the number of tokens per part for an item shorter than a window."""
        return length // (self.allowed(length) + 1)

    def all_masks(self, short_lengths: list[int]) -> list[str]:
        """Return the spaced masks, followed by the contiguous masks for the parts of short items."""
        return [
            *self.masks,
            *sorted({"1" * self.part(length) for length in short_lengths}),
        ]

    def exact_masks(self, short_lengths: list[int]) -> list[str]:
        """Return one mask per combination of substituted positions, for a full window and each short item length."""
        return [
            "".join("0" if offset in replaced else "1" for offset in range(length))
            for length in (self.window, *short_lengths)
            for replaced in combinations(range(length), self.allowed(length))
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per alignment of a benchmark item with a document that has at least one matching window.

    The columns are ``doc_id``, ``item_id``, the document token range ``[start, end)`` spanned by the matching
    windows, and ``n_windows``. Tokens are lower-cased runs of letters and digits or, in scripts without
    spaces, single ideographs and runs up to a vowel or tone mark. An item shorter than a window must match in
    full, within the per-window substitution rate: by default one substitution for 7 or more tokens, else none.
    Only items with no tokens can never match. The benchmark's seeds are broadcast if their measured size
    allows, and shuffled otherwise.
    """
    texts = select_texts(docs)
    items = benchmark.select(
        "item_id", _tokenize(sanitize_text()).alias("wanted")
    ).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "wanted"))
    lengths = broadcast_if_small(items.select("item", F.size("wanted").alias("length")))
    alignments = _find_candidate_alignments(texts, items, seeds).join(lengths, "item")
    candidate_docs = alignments.groupBy("doc_id").agg(
        F.collect_list(F.struct("item", "shift", "length")).alias("alignments")
    )
    aligned_tokens = F.expr(
        "slice(tokens, greatest(shift, 0) + 1, length + least(shift, 0))"
    )
    aligned = (
        texts.join(broadcast_if_small(candidate_docs), "doc_id")
        .select("doc_id", "alignments", _tokenize(F.col("text")).alias("tokens"))
        .select("doc_id", "tokens", F.inline("alignments"))
        .select("doc_id", "item", "shift", aligned_tokens.alias("found"))
        .join(broadcast_if_small(items), "item")
    )
    return _verify_alignments(aligned, seeds)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the match count ``n_windows`` and sorted ``item_ids`` per document.

    Null, empty and too-short texts are not flagged, and nothing is flagged if the benchmark is empty. Rows with
    the same id get the same result. Rows with a null id are dropped, and other columns are ignored.
    """
    overlaps = find_overlaps(docs, benchmark, seeds).groupBy("doc_id")
    overlaps = overlaps.agg(
        F.sum("n_windows").alias("n_windows"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        select_texts(docs)
        .join(broadcast_if_small(overlaps), "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_windows").isNotNull().alias("contaminated"),
            F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the distinct ``doc_id``, ``item`` and ``shift`` (the item's offset in the document) of seed hits."""
    text_tokens = _tokenize(F.col("text"))
    item_tokens = F.col("wanted")
    lengths = items.select(F.size(item_tokens).alias("length")).filter(
        f"length BETWEEN 1 AND {seeds.window - 1}"
    )
    short_lengths = sorted(row.length for row in lengths.distinct().collect())
    item_seeds = materialize(
        _hash_seeds(items, "item", item_tokens, seeds, short_lengths, whole_only=True)
    )
    hot_seeds = broadcast_if_small(
        item_seeds.groupBy("seed")
        .count()
        .filter(f"count > {seeds.crowded}")
        .select("seed")
    )
    rare_seeds = item_seeds.join(hot_seeds, "seed", "left_anti").withColumnRenamed(
        "at", "item_at"
    )
    lookup = rare_seeds.unionByName(
        hot_seeds.withColumn("item_at", F.lit(0)), allowMissingColumns=True
    )
    hits = _hash_seeds(texts, "doc_id", text_tokens, seeds, short_lengths).join(
        broadcast_if_small(lookup), "seed"
    )
    hits = hits.selectExpr("doc_id", "item", "at - item_at AS shift").distinct()
    if hot_seeds.isEmpty():
        return hits

    hits = materialize(hits)
    hot_positions = hits.filter("item IS NULL").withColumnRenamed("shift", "at")
    text_windows = _extract_candidate_windows(
        hot_positions, texts, "doc_id", text_tokens, seeds, short_lengths
    )
    item_windows = _extract_candidate_windows(
        item_seeds.join(hot_seeds, "seed"),
        items,
        "item",
        item_tokens,
        seeds,
        short_lengths,
    )
    item_windows = item_windows.filter(f"size(tokens) = {seeds.window} OR at = 0")
    exact_item_seeds = (
        _hash_exact_seeds(item_windows, seeds, short_lengths)
        .filter("whole")
        .selectExpr("seed", "window AS item_window")
    )
    window_pairs = _hash_exact_seeds(text_windows, seeds, short_lengths).join(
        broadcast_if_small(exact_item_seeds), "seed"
    )
    matched = (
        text_windows.select("doc_id", "at", "window")
        .join(
            broadcast_if_small(window_pairs.select("window", "item_window").distinct()),
            "window",
        )
        .join(
            item_windows.selectExpr("item", "at AS item_at", "window AS item_window"),
            "item_window",
        )
        .selectExpr("doc_id", "item", "at - item_at AS shift")
    )
    return hits.filter("item IS NOT NULL").union(matched).distinct()


def _extract_candidate_windows(
    positions: DataFrame,
    rows: DataFrame,
    key: str,
    tokens: Column,
    seeds: SpacedSeeds,
    short_lengths: list[int],
) -> DataFrame:
    """Return ``key``, ``at``, ``tokens`` and their hash ``window`` for windows that may cover a seed at ``positions``."""
    min_mask_length = min(map(len, seeds.all_masks(short_lengths)))
    start_expr = F.expr(
        f"explode(sequence(greatest(at - {seeds.window - min_mask_length}, 0), at)) AS at"
    )
    starts = (
        positions.select(key, start_expr)
        .groupBy(key)
        .agg(F.collect_set("at").alias("starts"))
    )
    windows = (
        rows.join(broadcast_if_small(starts), key)
        .select(key, "starts", tokens.alias("tokens"))
        .select(key, "tokens", F.explode("starts").alias("at"))
        .withColumn("tokens", F.slice("tokens", F.col("at") + 1, seeds.window))
    )
    return materialize(windows.withColumn("window", F.xxhash64("tokens")))


def _hash_exact_seeds(
    windows: DataFrame, seeds: SpacedSeeds, short_lengths: list[int]
) -> DataFrame:
    """Compute a ``seed`` per distinct ``window`` and exact mask that fits it. ``whole`` flags full-length masks."""
    masks = F.lit(seeds.exact_masks(short_lengths))
    masked = (
        windows.select("window", "tokens")
        .distinct()
        .withColumn("mask", F.explode(masks))
    )
    return masked.filter("length(mask) <= size(tokens)").selectExpr(
        "window",
        "xxhash64(mask, filter(tokens, (token, i) -> substring(mask, i + 1, 1) = '1')) AS seed",
        "length(mask) = size(tokens) AS whole",
    )


def _hash_seeds(
    rows: DataFrame,
    key: str,
    tokens: Column,
    seeds: SpacedSeeds,
    short_lengths: list[int],
    whole_only: bool = False,
) -> DataFrame:
    """Return ``key``, ``at`` and ``seed`` for each mask at each token position.

    A mask that extends past the end hashes fewer tokens, so it cannot match a seed built with ``whole_only``.
    With ``whole_only``, a row whose length is in ``short_lengths`` gets only the seeds of its parts. Using
    ``posexplode_outer`` stops the optimizer from adding a non-empty filter, which would tokenize everything again.
    """
    hashed = rows.select(
        key, F.transform(tokens, lambda token: F.xxhash64(token)).alias("hashes")
    )
    exploded = hashed.select(
        key, "hashes", F.posexplode_outer("hashes").alias("at", "hash")
    )

    def is_applicable(mask_index: int, mask: str) -> Column:
        position, size = F.col("at"), F.size("hashes")
        is_part = size.isin(
            [length for length in short_lengths if seeds.part(length) == len(mask)]
        ) & (position % len(mask) == 0)
        return (position + len(mask) <= size) & (
            size >= seeds.window if mask_index < len(seeds.masks) else is_part
        )

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_hash = F.xxhash64(
            F.lit(mask_index),
            *(F.get("hashes", F.col("at") + offset) for offset in _mask_offsets(mask)),
        )
        return (
            F.when(is_applicable(mask_index, mask), seed_hash)
            if whole_only
            else seed_hash
        )

    seed_hashes = F.array(
        *(
            hash_seed(mask_index, mask)
            for mask_index, mask in enumerate(seeds.all_masks(short_lengths))
        )
    )
    return exploded.select(key, "at", F.explode(seed_hashes).alias("seed")).dropna(
        subset="seed"
    )


def _verify_alignments(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep alignments with at least one window that lies inside both texts and is within the substitution limit."""
    compared = aligned.selectExpr(
        "doc_id",
        "item_id",
        "shift",
        f"least(size(wanted), {seeds.window}) AS width",
        "transform(found, (token, i) -> token = get(wanted, i - least(shift, 0))) AS same",
        "size(found) AS length",
    )
    windows = compared.filter("width <= length").withColumn(
        "at", F.expr("explode(sequence(0, length - width))")
    )
    n_mismatches = F.size(
        F.array_remove(F.slice("same", F.col("at") + 1, F.col("width")), True)
    )
    max_mismatches = F.expr(f"{seeds.substitutions} * width div {seeds.window}")
    return (
        windows.filter(n_mismatches <= max_mismatches)
        .groupBy("doc_id", "item_id", "shift")
        .agg(
            F.min(F.expr("at + greatest(shift, 0)")).alias("start"),
            F.max(F.expr("at + greatest(shift, 0) + width")).alias("end"),
            F.count_distinct("at").alias("n_windows"),
        )
        .drop("shift")
    )
