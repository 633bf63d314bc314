"""Per-feature drift between training users and new users."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.functions.sql import exprs
from wayrank.operators.ordering import add_running_total
from wayrank.operators.skew import broadcast_if_small
from wayrank.sources.workspace import materialize


def compute_feature_drift(
    train_df: DataFrame,
    new_df: DataFrame,
    feature_columns: Sequence[str],
    categorical_columns: Collection[str],
) -> DataFrame:
    """Return ``kind``, ``distance`` and ``outside_share`` per feature, using 32-bit floats to match model inputs.

    The distance ranges from 0 to 1: total variation distance for ``categorical_columns`` and the Kolmogorov-Smirnov
    statistic for numeric features. Both are exact. ``outside_share`` is the fraction of new users with a value
    outside the training range or an unseen category. Both metrics are null if ``new_df`` is empty.
    """

    def unpivot_features(users: DataFrame, is_new: bool) -> DataFrame:
        float_df = users.selectExpr(
            *(f"float(`{name}`) AS `{name}`" for name in feature_columns)
        )
        return float_df.unpivot([], None, "feature", "value").withColumn(
            "is_new", F.lit(is_new)
        )

    counts = materialize(
        unpivot_features(train_df, False)
        .union(unpivot_features(new_df, True))
        .groupBy("feature", "value")
        .agg(*exprs("count_if(NOT is_new) AS old", "count_if(is_new) AS new"))
    )
    feature_stats = counts.groupBy("feature").agg(
        *exprs("sum(old) AS all_old", "sum(new) AS all_new"),
        *exprs(
            "min(value) FILTER (WHERE old > 0) AS low",
            "max(value) FILTER (WHERE old > 0) AS high",
        ),
    )
    share_diff = F.expr("try_divide(old, all_old) - try_divide(new, all_new)")
    shares = counts.join(broadcast_if_small(feature_stats), "feature").withColumn(
        "surplus", share_diff
    )
    drift_metrics = (
        add_running_total(shares, "lead", ["value"], "feature", "surplus")
        .groupBy("feature")
        .agg(
            *exprs(
                "sum(abs(surplus)) / 2 AS variation", "max(abs(lead)) AS largest_lead"
            ),
            F.expr(
                "try_divide(sum(if(value BETWEEN low AND high, 0, new)), sum(new)) AS outside_share"
            ),
        )
    )
    is_categorical = F.col("feature").isin(list(categorical_columns))
    distance = F.when(is_categorical, F.col("variation")).otherwise(
        F.col("largest_lead")
    )
    return drift_metrics.select(
        "feature",
        F.when(is_categorical, "category").otherwise("number").alias("kind"),
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        "outside_share",
    )
