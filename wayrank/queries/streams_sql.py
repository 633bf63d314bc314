"""DuckDB SQL for the expected contents of each streaming sink after all input is processed."""

from wayrank.queries import clickstream_sql, service_sql
from wayrank.queries.features_sql import SERVING_FIELDS

RESPONSES = service_sql.RESPONSES

USER_ACTIVITY = clickstream_sql.USER_ACTIVITY

DISTINCT_EVENTS = f"SELECT * EXCLUDE (seq) FROM ({clickstream_sql.DISTINCT_EVENTS})"

QUOTA_WINDOWS = """
SELECT ip_address, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(DISTINCT request_id) AS requests, greatest(requests - 100, 0) AS excess
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start FROM predict_requests)
WHERE ip_address IS NOT NULL GROUP BY ip_address, window_start
"""

USER_RANKINGS = f"""
WITH signups AS MATERIALIZED (SELECT * FROM ({SERVING_FIELDS}) WHERE cohort = 'test')
SELECT id, rank, country, probability, total_actions, total_time
FROM ({service_sql.scoring_sql("SELECT * FROM signups", "id")}) JOIN signups USING (id)
"""
