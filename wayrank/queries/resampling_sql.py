"""DuckDB SQL equivalents of the deterministic resampling queries."""

_LABELLED_USERS = "SELECT id, country_destination AS label FROM train_users WHERE country_destination IS NOT NULL"

CLASS_BALANCE = f"""
SELECT label, (rank() OVER (ORDER BY label) - 1)::INT AS label_code, users,
    100 * users / sum(users) OVER () AS pct, max(users) OVER () - users AS shortfall
FROM (SELECT label, count(*) AS users FROM ({_LABELLED_USERS}) GROUP BY label)
"""

BALANCED_WEIGHTS = f"""
SELECT id, label, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM ({_LABELLED_USERS})
"""
