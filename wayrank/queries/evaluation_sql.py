"""DuckDB reference SQL for the evaluation queries."""

from wayrank.domain import DESTINATIONS

_PROBABILITIES = f"""
SELECT user_id, model, unnest({list(DESTINATIONS)}) AS country, unnest(probabilities) AS probability FROM model_scores
"""

_ENSEMBLE_PROBABILITIES = f"""
SELECT user_id, 'ensemble' AS model, country, sum(probability ORDER BY model) / 3 AS probability
FROM ({_PROBABILITIES}) WHERE model IN ('boosted', 'boosted_balanced', 'forest')
GROUP BY user_id, country HAVING count(*) = 3
"""


def _ranking_sql(scores_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY user_id, model ORDER BY probability DESC, country)::INT AS rank
    FROM ({scores_sql})
    """


def _evaluation_sql(scores_sql: str) -> str:
    return f"""
    SELECT user_id, model, country_destination AS label, max(country) FILTER (rank = 1) AS prediction,
        coalesce(max(rank) FILTER (country = country_destination), 99) AS label_rank,
        coalesce(max(probability) FILTER (country = country_destination), 0) AS label_probability
    FROM ({_ranking_sql(scores_sql)}) JOIN train_users ON id = user_id
    WHERE country_destination IS NOT NULL GROUP BY ALL
    """


def _f1_sql(scores_sql: str) -> str:
    return f"""
    SELECT *, avg(f1) OVER (PARTITION BY model) AS macro_f1 FROM (
        SELECT model, country, count(*) FILTER (label = country) AS actual,
            count(*) FILTER (prediction = country) AS predicted, count(*) FILTER (label = prediction) AS correct,
            2 * correct / (actual + predicted) AS f1
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS country FROM ({_evaluation_sql(scores_sql)}))
        GROUP BY model, country)
    """


def _ndcg_sql(k: str) -> str:
    return f"avg(CASE WHEN label_rank <= {k} THEN 1 / log2(1 + label_rank) ELSE 0 END)"


_WITH_ENSEMBLE = f"{_PROBABILITIES} UNION ALL {_ENSEMBLE_PROBABILITIES}"
_RANKING_METRICS = f"count(*) AS users, avg((label = prediction)::INT) AS accuracy, {_ndcg_sql('5')} AS ndcg5"

TOP_CLASSES = f"""
SELECT user_id, model, list(struct_pack(country, probability) ORDER BY rank) AS top5
FROM ({_ranking_sql(_PROBABILITIES)}) WHERE rank <= 5 GROUP BY ALL
"""

SOFT_VOTE = f"""
SELECT user_id, list(probability ORDER BY country) AS probabilities, arg_min(country, rank) AS prediction
FROM ({_ranking_sql(_ENSEMBLE_PROBABILITIES)}) GROUP BY user_id
"""

NDCG_AT_K = f"""
SELECT model, k, count(*) AS users, {_ndcg_sql("k")} AS ndcg
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM ({_evaluation_sql(_PROBABILITIES)})) GROUP BY model, k
"""

PER_CLASS_F1 = _f1_sql(_PROBABILITIES)

LOG_LOSS = f"""
SELECT model, count(*) AS users, avg(-ln(greatest(label_probability, 1e-15))) AS log_loss
FROM ({_evaluation_sql(_PROBABILITIES)}) GROUP BY model
"""

CONFUSION_MATRIX = f"SELECT model, label, prediction, count(*) AS users FROM ({_evaluation_sql(_PROBABILITIES)}) GROUP BY ALL"

LEADERBOARD = f"""
SELECT model, row_number() OVER (ORDER BY round(ndcg5, 13) DESC, model)::INT AS place, users, accuracy, macro_f1, ndcg5
FROM (SELECT model, {_RANKING_METRICS} FROM ({_evaluation_sql(_WITH_ENSEMBLE)}) GROUP BY model)
JOIN (SELECT model, max(macro_f1) AS macro_f1 FROM ({_f1_sql(_WITH_ENSEMBLE)}) GROUP BY model) USING (model)
"""

COLD_START_METRICS = f"""
SELECT model, has_session, {_RANKING_METRICS}
FROM (SELECT *, EXISTS (SELECT 1 FROM session_events e WHERE e.user_id = scored.user_id)::INT AS has_session
    FROM ({_evaluation_sql(_PROBABILITIES)}) scored)
GROUP BY model, has_session
"""

CHAMPION_PREDICTIONS = f"""
SELECT id, rank, country, probability, model FROM ({_ranking_sql(_WITH_ENSEMBLE)}) JOIN test_users ON id = user_id
WHERE rank <= 5 AND model = (SELECT model FROM ({LEADERBOARD}) WHERE place = 1)
"""

PREDICTED_COUNTRY_COUNTS = f"""
WITH submitted AS MATERIALIZED ({CHAMPION_PREDICTIONS})
SELECT country, count(*) AS listed, count(*) FILTER (rank = 1) AS listed_first,
    (SELECT count(*) FROM submitted) AS total_rows, (SELECT count(DISTINCT id) FROM submitted) AS total_users
FROM submitted GROUP BY country
"""

PREDICTIONS_FOR_USERS = f"""
SELECT id, coalesce(countries, []) AS countries, coalesce(probabilities, []) AS probabilities
FROM test_users LEFT JOIN (
    SELECT id, list(country ORDER BY rank) AS countries, list(probability ORDER BY rank) AS probabilities
    FROM ({CHAMPION_PREDICTIONS}) GROUP BY id) USING (id)
"""
