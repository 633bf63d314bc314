"""Quality rules with adaptive thresholds per language and source.

Typical word length varies by language, and a symbol density that is normal in code indicates low quality in
prose. Each metric therefore gets a quantile sketch per language and source, and a document is rejected if it
falls far outside the interquartile range (IQR) of its own group.

The sketch is a histogram with geometrically growing buckets (Masson, Rim and Lee's DDSketch). Its size is
bounded, its quantiles have a fixed relative error, and merging adds counts, so the result never depends on
partitioning or retries. Sketches are plain tables: the union of two corpora's sketches is the sketch of both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayrank.llm.arrays import lengths_to_offsets, span_mask, from_binary_array
from wayrank.llm.documents import select_texts
from wayrank.llm.words import (
    GOLDEN,
    Words,
    count_per_segment,
    is_ascii_upper,
    slice_by_bytes,
)
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Ratio between consecutive bucket boundaries, and the minimum value to which smaller values are clamped.
_GROWTH, _LEAST = 1.01, 1e-6

_GROUP_COLUMNS = ("lang", "source")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """A per-group outlier check on a ratio of two counts. Flags high values, and low ones too if ``two_sided``.

    ``min_spread`` is a floor on the IQR for groups with little variance, so that a single symbol doesn't
    cause a document to be rejected in a group that has almost none.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Compute quality metrics, learn per-group thresholds from them, and apply those to each document.

    Returns the columns of ``compute_quality_metrics`` plus ``failed_rules`` and ``kept``. A null language or
    source forms its own group. Null and empty texts have all-zero counts and fail the base rules. Thresholds are
    inclusive. Duplicate rows are each counted. Rows with a null id are dropped, and other columns are ignored.
    """
    metrics = materialize(compute_quality_metrics(docs))
    return apply_thresholds(
        metrics,
        learn_thresholds(
            build_metric_histograms(metrics, rules), rules, fence, min_group
        ),
        rules,
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts used by the rules, and ``base_failed`` per document.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored.
    ``n_repeat_words`` counts the words in trigrams that occur more than once in the text. A document that is
    too short or too repetitive fails the base rules regardless of its group.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(
        f"{name} long" for name in _COUNT_COLUMNS
    )
    metrics = select_texts(
        docs, *(F.col(name).cast("string").alias(name) for name in _GROUP_COLUMNS)
    ).mapInArrow(_compute_batch_metrics, schema)
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed_sql))


def build_metric_histograms(
    metrics: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count documents per ``lang``, ``source``, ``rule`` and ``bucket``, excluding those that fail the base rules."""
    buckets = (
        F.ceil(F.log(_GROWTH, F.greatest(rule.value(), F.lit(_LEAST)))).alias(rule.name)
        for rule in rules
    )
    bucketed = metrics.where("NOT base_failed").select(*_GROUP_COLUMNS, *buckets)
    return (
        bucketed.unpivot(list(_GROUP_COLUMNS), None, "rule", "bucket")
        .groupBy(*_GROUP_COLUMNS, "rule", "bucket")
        .count()
    )


def learn_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per ``lang`` and ``source``, as one struct column per rule.

    Thresholds lie ``fence`` IQRs beyond the quartiles. A group with fewer than ``min_group`` documents falls
    back to the merged sketch of its language, or of the whole corpus if that is also too small.
    """
    sketches = materialize(sketches)
    merged = sketches.rollup("rule", "bucket", *_GROUP_COLUMNS).agg(
        F.sum("count").alias("n"), F.grouping_id().alias("level")
    )
    group_window = Window.partitionBy("level", *_GROUP_COLUMNS, "rule")
    cumulative = merged.where("level <= 3").withColumns(
        {
            "through": F.sum("n").over(group_window.orderBy("bucket")),
            "size": F.sum("n").over(group_window),
        }
    )

    def build_thresholds(rule: Rule) -> Column:
        midpoint = F.pow(F.lit(_GROWTH), F.col("bucket") - 0.5)
        quartile_conditions = (
            (F.col("rule") == rule.name)
            & (F.col("through") >= quantile * F.col("size"))
            for quantile in (0.25, 0.75)
        )
        q1, q3 = (
            F.min(F.when(condition, midpoint)) for condition in quartile_conditions
        )
        margin = fence * F.greatest(q3 - q1, F.lit(rule.min_spread))
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    eligible_groups = cumulative.where(f"size >= {min_group} OR level = 3").groupBy(
        "level", *_GROUP_COLUMNS
    )
    thresholds = eligible_groups.agg(F.struct(*map(build_thresholds, rules))).toDF(
        "level", "of_lang", "of_source", "limits"
    )
    candidates = (
        sketches.select(*_GROUP_COLUMNS)
        .distinct()
        .withColumn("level", F.explode(F.lit([0, 1, 3])))
    )
    matched = candidates.join(
        thresholds,
        (candidates["level"] == thresholds["level"])
        & F.when(candidates["level"] < 3, F.col("lang")).eqNullSafe(F.col("of_lang"))
        & F.when(candidates["level"] < 1, F.col("source")).eqNullSafe(
            F.col("of_source")
        ),
    )
    most_specific = matched.groupBy(*_GROUP_COLUMNS).agg(
        F.min_by("limits", candidates["level"]).alias("limits")
    )
    return most_specific.select(*_GROUP_COLUMNS, "limits.*")


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rules apply to a group without thresholds."""
    threshold_struct = F.struct(*(rule.name for rule in rules))
    lookup = broadcast_if_small(
        thresholds.select(*_GROUP_COLUMNS, threshold_struct).toDF(
            "of_lang", "of_source", "limits"
        )
    )
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in _GROUP_COLUMNS)
    )
    violations = (
        F.when(
            ~rule.value().between(
                F.col(f"limits.{rule.name}.low"), F.col(f"limits.{rule.name}.high")
            ),
            rule.name,
        )
        for rule in rules
    )
    evaluated = metrics.join(lookup, join_condition, "left").withColumn(
        "failed_rules", F.array_compact(F.array(*violations))
    )
    passes_all_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.drop(*lookup.columns).withColumn("kept", passes_all_rules)


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            keys = {
                name: batch[name][row_slice] for name in ("doc_id", *_GROUP_COLUMNS)
            }
            yield pa.record_batch(
                {**keys, **_counts(*from_binary_array(batch["text"][row_slice]))}
            )


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    words = Words.split(data, offsets)
    lines = Words.split(data, offsets, lambda content: content == ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line = pd.Index(
        lines.hashes + lines.text_of.astype(np.uint64) * GOLDEN
    ).duplicated()
    trigram_starts = words.windows(3)
    trigram_hashes = (
        words.window_hashes(trigram_starts, 3)
        + words.text_of[trigram_starts].astype(np.uint64) * GOLDEN
    )
    repeat_starts = trigram_starts[pd.Index(trigram_hashes).duplicated(keep=False)]
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.bounds])
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_per_segment(data & 0xC0 == 0x80, offsets),
        "n_symbols": count_per_segment(
            reduce(np.logical_or, (data == symbol for symbol in SYMBOLS)), offsets
        ),
        "n_capitals": count_per_segment(is_ascii_upper(data), offsets),
        "n_lines": count_per_segment(has_word, lines.bounds),
        "n_dup_lines": count_per_segment(has_word & is_duplicate_line, lines.bounds),
        "n_repeat_words": count_per_segment(
            span_mask(len(words.starts), repeat_starts, repeat_starts + 3), words.bounds
        ),
    }
