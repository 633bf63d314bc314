"""Views of the prediction log, for display and for monitoring the served model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayrank.domain import DESTINATION_NAMES
from wayrank.functions.numbers import round_half_up
from wayrank.functions.sql import exprs, literal_map
from wayrank.operators.ranking import explode_ranking

HISTORY_LENGTH = 20


def get_recent_entries(log_df: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return the ``n`` most recent entries, excluding the client's IP address and user agent."""
    newest_first = [F.desc("created_at"), "log_id"]
    display_columns = (
        "input",
        "predictions",
        "top1_country",
        "created_at",
        "updated_at",
    )
    recent_entries = (
        log_df.select("log_id", *display_columns).orderBy(*newest_first).limit(n)
    )
    return recent_entries.select(
        "log_id",
        F.row_number().over(Window.orderBy(*newest_first)).alias("place"),
        *display_columns
    )


def build_prediction_cards(log_df: DataFrame) -> DataFrame:
    """Return one row per logged destination with its display name, percentage and score relative to the top one."""
    with_top_probability = log_df.withColumn(
        "top", F.expr("get(predictions, 0).probability")
    )
    display_name = F.coalesce(
        F.try_element_at(literal_map(DESTINATION_NAMES, "string"), "country"), "country"
    )
    return explode_ranking(
        with_top_probability, "predictions", ["log_id", "top"]
    ).select(
        "log_id",
        "rank",
        "country",
        display_name.alias("country_name"),
        round_half_up(F.expr("100 * probability"), 1).alias("pct"),
        round_half_up(F.expr("100 * probability / if(top = 0, 1, top)"), 1).alias(
            "relative_pct"
        ),
        F.expr("rank = 1 AS is_top"),
    )


def summarize_daily_top_predictions(log_df: DataFrame) -> DataFrame:
    """Compute the count, daily share and mean probability of top-1 predictions per day and destination."""
    return (
        log_df.filter("top1_country IS NOT NULL AND size(predictions) > 0")
        .groupBy(F.expr("date(created_at) AS log_date"), "top1_country")
        .agg(
            *exprs(
                "count(*) AS entries",
                "avg(get(predictions, 0).probability) AS mean_probability",
            )
        )
        .selectExpr(
            "log_date",
            "top1_country",
            "entries",
            "entries / sum(entries) OVER (PARTITION BY log_date) AS share",
            "mean_probability",
        )
    )
