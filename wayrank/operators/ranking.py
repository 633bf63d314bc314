"""Convert class probability vectors into ranked destinations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.domain import DESTINATIONS, TOP_K
from wayrank.functions.probabilities import best_class, round_probabilities, top_classes
from wayrank.functions.sql import exprs

ENSEMBLE = "ensemble"
ENSEMBLE_MEMBERS = ("boosted", "boosted_balanced", "forest")
RESPONSE_DECIMALS = 6


def explode_ranking(
    df: DataFrame, ranking_column: str, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode a ranking into rows of ``keep_columns``, ``rank``, ``country`` and ``probability``.

    With an inner explode, the optimizer would recompute the ranking just to check that it isn't empty.
    """
    exploded_df = df.select(*keep_columns, F.posexplode_outer(ranking_column)).filter(
        "pos IS NOT NULL"
    )
    return exploded_df.selectExpr(
        *keep_columns,
        "pos + 1 AS rank",
        "col.country AS country",
        "col.probability AS probability",
    )


def explode_top_classes(
    scores_df: DataFrame,
    classes: Sequence[str],
    keep_columns: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Explode each row's ``probabilities`` into one row for each of its top ``k`` classes."""
    return explode_ranking(
        scores_df.withColumn("ranking", top_classes("probabilities", classes, k)),
        "ranking",
        keep_columns,
    )


def add_predictions(
    scores_df: DataFrame, classes: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Add ``predictions`` in the service's response format: the top five classes, rounded after ranking."""
    ranked_df = scores_df.withColumn(
        "predictions", top_classes("probabilities", classes, order_by=order_by)
    )
    return ranked_df.withColumn(
        "predictions",
        round_probabilities("predictions", min(TOP_K, len(classes)), RESPONSE_DECIMALS),
    )


def soft_vote(
    scores_df: DataFrame,
    classes: Sequence[str] = DESTINATIONS,
    members: Sequence[str] = ENSEMBLE_MEMBERS,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return the mean ``probabilities`` and resulting ``prediction`` for users scored by every ensemble member.

    The vectors are summed in the order of ``members``, so ties don't depend on input row order.
    """
    vote_columns = [f"vote_{position}" for position in range(len(members))]
    vote_exprs = [
        F.first(
            F.when(F.col("model") == member, F.col("probabilities")), ignorenulls=True
        ).alias(column)
        for member, column in zip(members, vote_columns)
    ]
    class_indices = range(len(classes))
    sums_sql = ", ".join(
        " + ".join(f"{column}[{index}]" for column in vote_columns)
        for index in class_indices
    )
    means_sql = ", ".join(f"sums[{index}] / {len(members)}" for index in class_indices)
    return (
        scores_df.filter(F.col("model").isin(*members))
        .groupBy(*keys)
        .agg(*vote_exprs)
        .dropna(subset=vote_columns)
        .selectExpr(*keys, f"array({sums_sql}) AS sums")
        .select(
            *keys,
            F.expr(f"array({means_sql}) AS probabilities"),
            best_class("sums", classes).alias("prediction"),
        )
    )


def with_ensemble(
    scores_df: DataFrame,
    classes: Sequence[str] = DESTINATIONS,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Append the soft-voting ensemble's scores as an additional model."""
    columns = [*keys, "model", "probabilities"]
    ensemble_df = soft_vote(scores_df, classes, keys=keys).withColumn(
        "model", F.lit(ENSEMBLE)
    )
    return scores_df.select(*columns).union(ensemble_df.select(*columns))


def get_model_scores(
    scores_df: DataFrame, model: str | None, classes: Sequence[str] = DESTINATIONS
) -> DataFrame:
    """Filter stored scores to one model, computing the soft vote only if that model is the ensemble."""
    return (
        with_ensemble(scores_df, classes) if model == ENSEMBLE else scores_df
    ).filter(F.col("model") == model)


def get_user_rankings(
    users_df: DataFrame, scores_df: DataFrame, classes: Sequence[str] = DESTINATIONS
) -> DataFrame:
    """Return one model's ranked ``countries`` and ``probabilities`` per user; unscored users get empty arrays."""
    rankings_df = scores_df.select(
        F.col("user_id").alias("id"), top_classes("probabilities", classes).alias("top")
    )
    return users_df.join(rankings_df, "id", "left").selectExpr(
        "id",
        "coalesce(top.country, array()) AS countries",
        "coalesce(top.probability, array()) AS probabilities",
    )


def count_ranked_countries(ranked_df: DataFrame) -> DataFrame:
    """Count how often each destination is ranked and ranked first, alongside overall row and user totals."""
    counts_df = ranked_df.groupBy("country").agg(
        *exprs("count(*) AS listed", "count_if(rank = 1) AS listed_first")
    )
    return counts_df.selectExpr(
        "collect_list(struct(country, listed, listed_first)) AS classes",
        "sum(listed) AS total_rows",
        "sum(listed_first) AS total_users",
    ).selectExpr("inline(classes)", "total_rows", "total_users")
