"""DuckDB SQL equivalents of the scoring service queries."""

from wayrank.domain import (
    DEVICE_TYPES,
    GENDERS,
    SERVING_CATEGORIES,
    SERVING_NUMBERS,
    SIGNUP_METHODS,
)
from wayrank.queries.common_sql import expand_template, strip_whitespace

_JSON_NUMBER_TEMPLATE = r"""CASE WHEN json_type(document, '$.@') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR json_type(document, '$.@') = 'VARCHAR' AND regexp_full_match(document ->> '$.@', '[+-]?[0-9]+(\.[0-9]+)?')
    THEN document ->> '$.@' END AS @"""
_JSON_STRING_TEMPLATE = (
    "CASE WHEN json_type(document, '$.@') = 'VARCHAR' THEN document ->> '$.@' END AS @"
)


def _canonicalize_sql(field: str, canonical_values: tuple[str, ...]) -> str:
    position = f"list_position({[name.lower() for name in canonical_values]}, lower({strip_whitespace(f'input.{field}')}))"
    return f"{list(canonical_values)}[{position}]"


_PARSED_REQUESTS = f"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM (SELECT DISTINCT * FROM predict_requests)),
sent AS (SELECT *, {expand_template(_JSON_NUMBER_TEMPLATE, SERVING_NUMBERS)}, {expand_template(_JSON_STRING_TEMPLATE, SERVING_CATEGORIES)} FROM documents),
typed AS (
    SELECT request_id, received_at, ip_address, user_agent, document, struct_pack(
        age := TRY_CAST(age AS DOUBLE), gender, signup_method, device_type,
        total_actions := CASE WHEN TRY_CAST(total_actions AS DOUBLE) % 1 = 0 THEN TRY_CAST(total_actions AS BIGINT) END,
        total_time := TRY_CAST(total_time AS DOUBLE)) AS input
    FROM sent)
SELECT *, len(errors) = 0 AS accepted FROM (
    SELECT *, CASE WHEN document IS NULL THEN ['body'] ELSE flatten([
        if(input.age BETWEEN 15 AND 90, [], ['age']),
        if(input.gender <> '', [], ['gender']),
        if({_canonicalize_sql("signup_method", SIGNUP_METHODS)} IS NOT NULL, [], ['signup_method']),
        if(input.device_type <> '', [], ['device_type']),
        if(input.total_actions >= 0, [], ['total_actions']),
        if(input.total_time >= 0 AND isfinite(input.total_time), [], ['total_time'])]) END AS errors
    FROM typed)
"""

REQUEST_VERDICTS = f"SELECT request_id, accepted, errors FROM ({_PARSED_REQUESTS})"

_CANONICAL_FIELDS = f"""input.age AS age, coalesce({_canonicalize_sql("gender", GENDERS)}, '-unknown-') AS gender,
    {_canonicalize_sql("signup_method", SIGNUP_METHODS)} AS signup_method,
    coalesce({_canonicalize_sql("device_type", DEVICE_TYPES)}, '-unknown-') AS device_type,
    input.total_actions AS total_actions, input.total_time AS total_time"""

CANONICAL_REQUESTS = (
    f"SELECT request_id, {_CANONICAL_FIELDS} FROM ({_PARSED_REQUESTS}) WHERE accepted"
)

_MODE_TEMPLATE = "(SELECT @ FROM train_users WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) AS @"

ALIGNED_REQUESTS = f"""
SELECT request_id, gender, age, signup_method, (SELECT median(signup_flow::DOUBLE) FROM train_users) AS signup_flow,
    {expand_template(_MODE_TEMPLATE, ["language", "affiliate_channel", "affiliate_provider", "first_affiliate_tracked", "signup_app"])},
    device_type AS first_device_type, {expand_template(_MODE_TEMPLATE, ["first_browser"])},
    total_actions AS session_count, total_time AS total_secs
FROM ({CANONICAL_REQUESTS})
"""


def scoring_sql(features_query: str, key: str) -> str:
    """Build SQL for the deployed model's top five destinations, given rows with ``key`` and the six serving features."""
    numeric_value = f"CASE c.field {expand_template('''WHEN '@' THEN @''', SERVING_NUMBERS, ' ')} END"
    category_value = f"CASE c.field {expand_template('''WHEN '@' THEN @''', SERVING_CATEGORIES, ' ')} END"
    condition_fails = f"""NOT CASE c.op WHEN '<' THEN {numeric_value} < c.threshold WHEN '>=' THEN {numeric_value} >= c.threshold
        WHEN '=' THEN {category_value} = c.category ELSE {category_value} <> c.category END"""
    return f"""
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY score DESC, country)::INT AS rank, country,
        round(exp(score) / sum(exp(score)) OVER (PARTITION BY {key}), 6) AS probability
    FROM (
        SELECT {key}, country, sum(if(len([c FOR c IN conditions IF {condition_fails}]) = 0, leaf_value, 0)) AS score
        FROM ({features_query}), serving_model GROUP BY {key}, country)
    QUALIFY rank <= 5
    """


SCORED_REQUESTS = scoring_sql(CANONICAL_REQUESTS, "request_id")

RESPONSES = f"""
SELECT request_id, input, predictions, predictions[1].country AS top1_country, ip_address, user_agent,
    received_at AS created_at
FROM ({_PARSED_REQUESTS}) JOIN (
    SELECT request_id, list(struct_pack(country, probability) ORDER BY rank) AS predictions
    FROM ({SCORED_REQUESTS}) GROUP BY request_id) USING (request_id)
"""

EXTENDED_LOG = f"""
SELECT *, created_at::DATE AS log_date FROM (
    SELECT * FROM prediction_log
    UNION ALL SELECT 'req-' || request_id, * EXCLUDE (request_id), created_at FROM ({RESPONSES}))
"""

MODEL_CHANGES = f"""
WITH replayed AS MATERIALIZED (
    SELECT log_id, [pick.country FOR pick IN predictions] AS logged, {_CANONICAL_FIELDS} FROM prediction_log
    WHERE input.age BETWEEN 15 AND 90 AND input.gender <> '' AND input.device_type <> '' AND input.total_actions >= 0
        AND {_canonicalize_sql("signup_method", SIGNUP_METHODS)} IS NOT NULL
        AND input.total_time >= 0 AND isfinite(input.total_time)),
compared AS (
    SELECT coalesce(logged[1], 'None') AS logged_pick, arg_min(country, rank) AS new_pick,
        count(*) FILTER (list_contains(logged, country)) AS overlap
    FROM replayed JOIN ({scoring_sql("FROM replayed", "log_id")}) USING (log_id) GROUP BY log_id, logged)
SELECT logged_pick, new_pick, count(*) AS entries, count(*) / (SELECT count(*) FROM replayed) AS share,
    avg(overlap) AS mean_overlap
FROM compared GROUP BY logged_pick, new_pick
"""

RECENT_PREDICTIONS = """
SELECT log_id, row_number() OVER (ORDER BY created_at DESC, log_id)::INT AS place,
    input, predictions, top1_country, created_at, updated_at
FROM prediction_log QUALIFY place <= 20
"""

# Logged probabilities have six decimal places, so scaling them to integers by 1e6 makes rounding exact.
PREDICTION_CARDS = """
WITH picks AS (
    SELECT log_id, generate_subscripts(predictions, 1)::INT AS rank, unnest(predictions, recursive := true),
        coalesce(nullif(round(predictions[1].probability * 1e6), 0), 1e6)::BIGINT AS top
    FROM prediction_log)
SELECT log_id, rank, country,
    CASE country WHEN 'US' THEN 'United States' WHEN 'FR' THEN 'France' WHEN 'IT' THEN 'Italy'
        WHEN 'GB' THEN 'United Kingdom' WHEN 'ES' THEN 'Spain' WHEN 'DE' THEN 'Germany' WHEN 'CA' THEN 'Canada'
        WHEN 'AU' THEN 'Australia' WHEN 'NL' THEN 'Netherlands' WHEN 'PT' THEN 'Portugal'
        WHEN 'NDF' THEN 'No Destination Found' WHEN 'other' THEN 'Other Country' ELSE country END AS country_name,
    (round(probability * 1e6)::BIGINT + 500) // 1000 / 10 AS pct,
    (2000 * round(probability * 1e6)::BIGINT + top) // (2 * top) / 10 AS relative_pct,
    rank = 1 AS is_top
FROM picks
"""

DAILY_TOP_PICKS = """
SELECT log_date, top1_country, entries, entries / sum(entries) OVER (PARTITION BY log_date) AS share, mean_probability
FROM (
    SELECT created_at::DATE AS log_date, top1_country, count(*) AS entries,
        avg(predictions[1].probability) AS mean_probability
    FROM prediction_log WHERE top1_country IS NOT NULL AND len(predictions) > 0 GROUP BY ALL)
"""

RATE_LIMIT_DECISIONS = """
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT DISTINCT request_id, ip_address, received_at FROM predict_requests WHERE ip_address IS NOT NULL),
windows (ip_address, window_start) AS (
    SELECT ip_address, min(received_at) FROM hits GROUP BY ip_address
    UNION ALL
    SELECT ip_address, min(received_at) FROM windows JOIN hits USING (ip_address)
    WHERE received_at >= window_start + INTERVAL 15 MINUTE GROUP BY ip_address)
SELECT *, hit_no <= 100 AS allowed FROM (
    SELECT request_id, ip_address, received_at, window_start,
        row_number() OVER (PARTITION BY ip_address, window_start ORDER BY received_at, request_id) AS hit_no
    FROM hits JOIN windows USING (ip_address)
    WHERE received_at >= window_start AND received_at < window_start + INTERVAL 15 MINUTE)
"""
