"""Text features from user actions: documents, term counts and TF-IDF. Each action is a single term."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.functions.sql import exprs
from wayrank.operators.events import add_event_time, event_order
from wayrank.operators.ordering import add_row_number
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.workspace import materialize

ACTIONS_PER_CHUNK = 1_000


def filter_valid_actions(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id`` and ``action``."""
    return events.filter("user_id IS NOT NULL AND action IS NOT NULL")


def action_documents(
    events: DataFrame, piece_actions: int = ACTIONS_PER_CHUNK
) -> DataFrame:
    """Build space-separated documents of each user's time-ordered actions, in numbered chunks of ``piece_actions``."""
    actions_df = add_event_time(filter_valid_actions(events)).select(
        "user_id", "event_time", "seq", "action"
    )
    return (
        add_row_number(actions_df, "place", event_order(), "user_id")
        .groupBy("user_id", F.expr(f"(place - 1) div {piece_actions} + 1 AS piece"))
        .agg(F.expr("sort_array(collect_list(struct(place, action))).action AS words"))
        .selectExpr(
            "user_id",
            "piece",
            "size(words) AS actions",
            "array_join(words, ' ') AS document",
        )
    )


def count_terms(events: DataFrame) -> DataFrame:
    """Count each action per user, returning ``user_id``, ``term`` and ``term_count``."""
    user_terms_df = filter_valid_actions(events).selectExpr("user_id", "action AS term")
    return user_terms_df.groupBy("user_id", "term").agg(
        F.expr("count(*) AS term_count")
    )


@dataclass(frozen=True)
class TermVocabulary:
    """A fitted vocabulary with each term's ``term_id`` (zero-based, code-point order), ``term_users`` and ``idf``."""

    terms: DataFrame
    size: int

    @classmethod
    def fit(cls, counts_df: DataFrame) -> "TermVocabulary":
        """Fit the vocabulary on the output of ``count_terms``."""
        total_users = counts_df.selectExpr("count(DISTINCT user_id)").scalar()
        doc_freq_df = (
            counts_df.groupBy("term")
            .agg(F.expr("count(*) AS term_users"))
            .withColumn("all_users", total_users)
        )
        terms_df = add_row_number(
            materialize(doc_freq_df), "place", ["term"]
        ).selectExpr(
            "term",
            "int(place - 1) AS term_id",
            "term_users",
            "ln((all_users + 1) / (term_users + 1)) AS idf",
        )
        terms_df = broadcast_if_small(terms_df)
        return cls(terms_df, terms_df.count())

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Join term counts to the vocabulary and add ``tfidf``. Out-of-vocabulary terms are dropped."""
        return counts_df.join(self.terms, "term").withColumn(
            "tfidf", F.expr("term_count * idf")
        )

    def vectors(self, counts_df: DataFrame, value_col: str) -> DataFrame:
        """Build one sparse vector per user, with ascending ``term_ids`` and ``term_values`` from ``value_col``."""
        return (
            self.weigh(counts_df)
            .groupBy("user_id")
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(term_id, {value_col} AS value))) AS terms"
                )
            )
            .selectExpr(
                "user_id", "terms.term_id AS term_ids", "terms.value AS term_values"
            )
        )


def approx_action_reach(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count events per action and estimate its distinct users and IDF from HyperLogLog sketches, in a single scan.

    The relative standard error is about 1.04/sqrt(2**``lg_config_k``).
    """
    sketches_df = materialize(
        filter_valid_actions(events)
        .groupBy("action")
        .agg(
            *exprs(
                "count(*) AS events",
                f"hll_sketch_agg(xxhash64(user_id), {lg_config_k}) AS sketch",
            )
        )
    )
    total_users = sketches_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).scalar()
    return (
        sketches_df.selectExpr(
            "action", "events", "hll_sketch_estimate(sketch) AS users"
        )
        .withColumn("all_users", total_users)
        .withColumn("idf", F.expr("greatest(ln((all_users + 1) / (users + 1)), 0)"))
    )
