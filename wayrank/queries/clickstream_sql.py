"""DuckDB reference SQL for the clickstream queries."""

from wayrank.domain import BOOKING_DETAILS, REVIEW_ACTIONS, SEARCH_ACTIONS
from wayrank.queries.common_sql import (
    expand_template,
    coalesce_numeric,
    strict_timestamp,
)

_TEXT_COLUMNS = ("user_id", "action", "action_type", "action_detail", "device_type")
_FILL_TEMPLATE = "coalesce(nullif(@, 'nan'), 'Unknown') AS @"
_SECONDS = coalesce_numeric("secs_elapsed", "0")

DISTINCT_EVENTS = f"""
SELECT *, {strict_timestamp("timestamp")} AS event_time FROM (
    SELECT min(seq) AS seq, {expand_template(_FILL_TEMPLATE, _TEXT_COLUMNS)}, {_SECONDS} AS secs_elapsed, {expand_template(_FILL_TEMPLATE, ["timestamp"])}
    FROM session_events GROUP BY ALL)
"""

CLEAN_SESSIONS = f"""
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time NULLS LAST, seq) AS event_no,
    action, action_type, action_detail, device_type, secs_elapsed, event_time
FROM ({DISTINCT_EVENTS})
"""

SESSION_ACTION_PROFILE = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
        count(*) OVER (PARTITION BY user_id, action) AS with_action,
        count(*) OVER (PARTITION BY user_id, device_type) AS with_device
    FROM ({CLEAN_SESSIONS}))
SELECT user_id, count(*) AS total_actions, count(DISTINCT action) AS unique_actions,
    count(DISTINCT action_type) AS unique_action_types, count(DISTINCT device_type) AS unique_devices,
    first(action ORDER BY with_action DESC, event_no) AS top_action,
    first(action ORDER BY event_no) AS first_action,
    last(action ORDER BY event_no) AS last_action,
    first(device_type ORDER BY with_device DESC, event_no) AS most_used_device,
    avg(-log2(greatest(with_action / n, 1e-9))) AS action_entropy,
    unique_actions / (total_actions + 1) AS action_diversity_ratio,
    unique_devices / total_actions AS device_diversity_ratio,
    CAST(total_actions > 50 AS INT) AS high_activity_flag
FROM counted GROUP BY user_id
"""

SESSION_TIME_PROFILE = f"""
WITH gaps AS (
    SELECT *, max(event_time) OVER () AS latest,
        epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY user_id ORDER BY event_no) AS gap
    FROM ({CLEAN_SESSIONS}))
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    epoch(session_end) - epoch(session_start) AS session_duration,
    avg(gap) AS avg_time_between_actions,
    epoch(max(latest)) - epoch(session_end) AS recency_gap,
    CASE WHEN session_start IS NOT NULL THEN count(*) / greatest(session_duration / 86400, 1) END
        AS session_count_per_day,
    count(*) / greatest(coalesce(session_duration, 0), 1) AS actions_per_second,
    CASE WHEN hour(session_start) BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS tod_morning,
    CASE WHEN hour(session_start) BETWEEN 12 AND 17 THEN 1 ELSE 0 END AS tod_afternoon,
    CASE WHEN hour(session_start) BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS tod_evening,
    CASE WHEN hour(session_start) < 6 OR hour(session_start) > 21 THEN 1 ELSE 0 END AS tod_night,
    sum(secs_elapsed) AS total_secs_elapsed, avg(secs_elapsed) AS avg_secs_elapsed
FROM gaps GROUP BY user_id
"""

SESSION_FEATURES = f"""
SELECT user_id, total_actions, unique_actions, unique_action_types, unique_devices,
    top_action, first_action, last_action, most_used_device,
    {expand_template("coalesce(strftime(@, '%Y-%m-%d %H:%M:%S'), 'NaT') AS @", ["session_start", "session_end"])},
    session_duration, avg_time_between_actions, recency_gap, session_count_per_day,
    tod_morning, tod_afternoon, tod_evening, tod_night, total_secs_elapsed, avg_secs_elapsed,
    action_entropy, actions_per_second, action_diversity_ratio, device_diversity_ratio, high_activity_flag
FROM ({SESSION_ACTION_PROFILE}) JOIN ({SESSION_TIME_PROFILE}) USING (user_id)
"""

SESSION_STATS = f"""
WITH filled AS (
    SELECT user_id, {expand_template("coalesce(@, 'unknown') AS @", ["action", "action_type", "action_detail"])},
        device_type, {_SECONDS} AS secs
    FROM session_events WHERE user_id IS NOT NULL),
counted AS (
    SELECT *, {expand_template("count(@) OVER (PARTITION BY user_id, @) AS with_@", ["action", "action_type", "device_type"])}
    FROM filled)
SELECT user_id, count(*) AS session_count, sum(secs) AS total_secs, avg(secs) AS mean_secs,
    median(secs) AS median_secs, max(secs) AS max_secs, coalesce(stddev_samp(secs), 0) AS std_secs,
    count(DISTINCT action) AS unique_actions, count(DISTINCT device_type) AS unique_devices,
    count(DISTINCT action_type) AS unique_types, count(DISTINCT action_detail) AS unique_details,
    count(*) FILTER (action_detail IN {BOOKING_DETAILS}) AS booking_intent_count,
    count(*) FILTER (action IN {SEARCH_ACTIONS}) AS search_count,
    count(*) FILTER (action IN {REVIEW_ACTIONS}) AS review_count,
    first(action ORDER BY with_action DESC, action) AS most_common_action,
    coalesce(first(device_type ORDER BY with_device_type DESC, device_type), 'unknown') AS most_common_device,
    first(action_type ORDER BY with_action_type DESC, action_type) AS most_common_type
FROM counted GROUP BY user_id
"""

BEHAVIOUR_RATIOS = f"""
SELECT user_id, count(*) AS total_actions,
    count(*) FILTER (action IN {SEARCH_ACTIONS}) / count(*) AS search_ratio,
    count(*) FILTER (action_detail IN {BOOKING_DETAILS}) / count(*) AS booking_ratio,
    count(*) FILTER (contains(action, 'message')) / count(*) AS message_ratio
FROM session_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ACTIVITY = f"""
SELECT user_id, count(action) AS total_actions, sum({_SECONDS}) AS total_time,
    min({strict_timestamp("timestamp")}) AS first_seen, max({strict_timestamp("timestamp")}) AS last_seen
FROM session_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

_VALID_ACTIONS = (
    "SELECT * FROM session_events WHERE user_id IS NOT NULL AND action IS NOT NULL"
)
_TERM_COUNTS = f"SELECT user_id, action AS term, count(*) AS term_count FROM ({_VALID_ACTIONS}) GROUP BY ALL"

ACTION_DOCUMENTS = f"""
SELECT user_id, (place - 1) // 1000 + 1 AS piece, CAST(count(*) AS INT) AS actions,
    string_agg(action, ' ' ORDER BY place) AS document
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {strict_timestamp("timestamp")} NULLS LAST, seq) AS place
    FROM ({_VALID_ACTIONS}))
GROUP BY ALL
"""

ACTION_COUNT_VECTORS = f"""
SELECT user_id, (SELECT CAST(count(DISTINCT action) AS INT) FROM ({_VALID_ACTIONS})) AS vocabulary_size,
    list(term_id ORDER BY term_id) AS term_ids, list(term_count ORDER BY term_id) AS term_counts
FROM (SELECT *, CAST(dense_rank() OVER (ORDER BY term) - 1 AS INT) AS term_id FROM ({_TERM_COUNTS}))
GROUP BY user_id
"""

ACTION_TFIDF = f"""
SELECT *, term_count * ln(((SELECT count(DISTINCT user_id) FROM ({_VALID_ACTIONS})) + 1) / (term_users + 1)) AS tfidf
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS term_users FROM ({_TERM_COUNTS}))
"""
