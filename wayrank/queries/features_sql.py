"""DuckDB reference SQL for the feature queries."""

from wayrank.domain import SERVING_CATEGORIES, SERVING_NUMBERS, USER_CATEGORIES
from wayrank.operators.behaviour import (
    BEHAVIOUR_FEATURES,
    DAY_PARTS,
    CATEGORICAL_FEATURES,
    SPAN_FEATURES,
    VOLUME_FEATURES,
)
from wayrank.operators.session_stats import MODE_COLUMNS, SESSION_STATS
from wayrank.plans.matrices import COMPACT, RICH
from wayrank.queries import clickstream_sql
from wayrank.queries.common_sql import (
    ALL_USERS,
    expand_template,
    strict_date,
    strip_whitespace,
)

_ORDINAL_COLUMNS = (*USER_CATEGORIES, "signup_flow")
_DATE_PARTS = ("dac_year", "dac_month", "dac_day", "dac_weekday", "dac_quarter")
_ORDINAL_TEMPLATE = "CAST(dense_rank() OVER (ORDER BY @) - 1 AS INT) AS @"
_FILL_UNKNOWN_TEMPLATE = "coalesce(nullif(@, '-unknown-'), 'Unknown') AS @"
_FLOW_AS_TEXT = "coalesce(CAST(signup_flow AS VARCHAR), 'nan') AS signup_flow"

NUMERIC_FEATURES = sorted(
    {"age", *_ORDINAL_COLUMNS, *_DATE_PARTS, *BEHAVIOUR_FEATURES, "no_session"}
    - set(SPAN_FEATURES)
)


def _clean_users_sql(users_table: str) -> str:
    return f"""
    SELECT {strip_whitespace("id")} AS id,
        CASE WHEN age BETWEEN 15 AND 90 THEN age
            ELSE (SELECT median(age) FROM train_users WHERE age BETWEEN 15 AND 90) END AS age,
        {expand_template(_FILL_UNKNOWN_TEMPLATE, USER_CATEGORIES)}, signup_flow,
        year(created)::INT AS dac_year, month(created)::INT AS dac_month, day(created)::INT AS dac_day,
        (isodow(created) - 1)::INT AS dac_weekday, quarter(created)::INT AS dac_quarter, country_destination
    FROM (SELECT *, {strict_date("date_account_created")} AS created FROM {users_table})
    """


def _join_behaviour_sql(users_table: str, behaviour_table: str = "behaviour") -> str:
    """Return SQL that joins cleaned users to their behaviour features and fills nulls, without encoding."""
    fill_values = {
        name: "'None'" if name in (*CATEGORICAL_FEATURES, *SPAN_FEATURES) else "0"
        for name in BEHAVIOUR_FEATURES
    }
    return f"""
    SELECT id, age, {expand_template("@", USER_CATEGORIES)}, {_FLOW_AS_TEXT}, {expand_template("coalesce(@, 0) AS @", _DATE_PARTS)},
        {", ".join(f"coalesce({name}, {default}) AS {name}" for name, default in fill_values.items())},
        CAST(user_id IS NULL AS INT) AS no_session, coalesce(country_destination, 'None') AS country_destination
    FROM ({_clean_users_sql(users_table)}) LEFT JOIN {behaviour_table} ON id = user_id
    """


def _feature_ctes_sql(test_behaviour_table: str = "behaviour") -> str:
    return f"""
    behaviour AS MATERIALIZED ({clickstream_sql.SESSION_FEATURES}),
    seen AS MATERIALIZED ({_join_behaviour_sql("train_users")}),
    fresh AS ({_join_behaviour_sql("(SELECT *, NULL::VARCHAR AS country_destination FROM test_users)", test_behaviour_table)})
    """


def new_user_features(behaviour_table: str = "behaviour") -> str:
    """Return SQL for the test users' features, using ``behaviour_table`` and the fitted training state."""
    return f"""
    WITH {_feature_ctes_sql(behaviour_table)}
    SELECT * EXCLUDE (country_destination) REPLACE ({expand_template(_FITTED_ORDINAL_TEMPLATE, _ORDINAL_COLUMNS)}, {expand_template(_FITTED_FREQUENCY_TEMPLATE, CATEGORICAL_FEATURES)})
    FROM fresh
    """


_FEATURE_CTES = _feature_ctes_sql()
_FITTED_ORDINAL_TEMPLATE = "CAST(coalesce(list_position((SELECT list_sort(list(DISTINCT s.@)) FROM seen s), @), 0) - 1 AS INT) AS @"
_FITTED_FREQUENCY_TEMPLATE = "(SELECT count(*) FROM seen s WHERE s.@ = fresh.@) / (SELECT count(*) FROM seen) AS @"

CLEAN_USERS = _clean_users_sql("train_users")

FEATURE_TABLE = f"""
WITH {_FEATURE_CTES}
SELECT * REPLACE ({expand_template(_ORDINAL_TEMPLATE, _ORDINAL_COLUMNS)},
    {expand_template("count(*) OVER (PARTITION BY @) / count(*) OVER () AS @", CATEGORICAL_FEATURES)})
FROM seen
"""

_FLOAT_FEATURES = sorted(
    set(BEHAVIOUR_FEATURES)
    - {*VOLUME_FEATURES, *SPAN_FEATURES, *DAY_PARTS, "high_activity_flag"}
)

NARROW_FEATURE_TABLE = f"""
SELECT * REPLACE ({expand_template("@::INT AS @", VOLUME_FEATURES)}, {expand_template("@::FLOAT AS @", _FLOAT_FEATURES)}) FROM ({FEATURE_TABLE})
"""

NEW_USER_FEATURES = new_user_features()

_UNPIVOT_TEMPLATE = f"UNPIVOT (SELECT {expand_template('@::FLOAT AS @', NUMERIC_FEATURES)} FROM {{}}) ON COLUMNS(*) INTO NAME feature VALUE x"

FEATURE_DRIFT = f"""
WITH trained AS MATERIALIZED ({FEATURE_TABLE}), later AS MATERIALIZED ({NEW_USER_FEATURES}),
shares AS (
    SELECT feature, x, count(*) FILTER (NOT is_new) / (SELECT count(*) FROM trained) AS p,
        count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM later) AS q
    FROM (SELECT *, false AS is_new FROM ({_UNPIVOT_TEMPLATE.format("trained")})
        UNION ALL SELECT *, true FROM ({_UNPIVOT_TEMPLATE.format("later")}))
    GROUP BY feature, x),
walked AS (
    SELECT *, sum(p - q) OVER (PARTITION BY feature ORDER BY x) AS gap,
        x BETWEEN min(x) FILTER (p > 0) OVER whole AND max(x) FILTER (p > 0) OVER whole AS inside
    FROM shares WINDOW whole AS (PARTITION BY feature))
SELECT feature, if(feature IN {_ORDINAL_COLUMNS}, 'category', 'number') AS kind,
    if(feature IN {_ORDINAL_COLUMNS}, sum(abs(p - q)) / 2, max(abs(gap))) AS distance,
    sum(q * (NOT inside)::INT) AS outside_share
FROM walked GROUP BY feature
"""

_ORDINAL_STATE_TEMPLATE = (
    "SELECT 'ordinal', '@', @, rank() OVER (ORDER BY @) - 1 FROM seen GROUP BY @"
)
_FREQUENCY_STATE_TEMPLATE = "SELECT 'frequency', '@', @, count(*) / (SELECT count(*) FROM seen) FROM seen GROUP BY @"

FEATURE_STATE = f"""
WITH {_FEATURE_CTES}
SELECT 'median' AS kind, 'age' AS column_name, '' AS category, median(age) AS value
FROM train_users WHERE age BETWEEN 15 AND 90
UNION ALL {expand_template(_ORDINAL_STATE_TEMPLATE, _ORDINAL_COLUMNS, " UNION ALL ")}
UNION ALL {expand_template(_FREQUENCY_STATE_TEMPLATE, CATEGORICAL_FEATURES, " UNION ALL ")}
"""

ORDINAL_CODES = f"""
WITH prepared AS (SELECT cohort, id, {expand_template(_FILL_UNKNOWN_TEMPLATE, USER_CATEGORIES)}, {_FLOW_AS_TEXT} FROM ({ALL_USERS})),
seen AS (SELECT * FROM prepared WHERE cohort = 'train')
SELECT id, {expand_template(_FITTED_ORDINAL_TEMPLATE, _ORDINAL_COLUMNS)} FROM prepared WHERE cohort = 'test'
"""

FREQUENCY_SHARES = f"WITH {_FEATURE_CTES} SELECT id, {expand_template(_FITTED_FREQUENCY_TEMPLATE, CATEGORICAL_FEATURES)} FROM fresh"

TRAINING_MATRIX = f"""
SELECT id, country_destination AS label,
    CAST(dense_rank() OVER (ORDER BY country_destination) - 1 AS INT) AS label_code,
    [{expand_template("CAST(@ AS FLOAT)", NUMERIC_FEATURES)}] AS features
FROM ({FEATURE_TABLE}) WHERE country_destination <> 'None'
"""

ACCOUNT_FEATURES = f"""
WITH parsed AS (
    SELECT cohort, id, CASE WHEN age BETWEEN 15 AND 90 THEN age END AS valid_age,
        {strict_date("date_account_created")} AS created,
        CASE WHEN timestamp_first_active >= 1000000000 THEN timestamp_first_active::VARCHAR END AS digits
    FROM ({ALL_USERS})),
filled AS (SELECT *, coalesce(valid_age, median(valid_age) OVER (PARTITION BY cohort), 0) AS age FROM parsed)
SELECT cohort, id, age, CAST(valid_age IS NULL AS INT) AS age_missing,
    {expand_template("(age > @)::INT", "24 29 34 39 44 54 64".split(), " + ")} AS age_bucket,
    coalesce(year(created), 2012)::INT AS dac_year, coalesce(month(created), 1)::INT AS dac_month,
    coalesce(day(created), 1)::INT AS dac_day, coalesce(isodow(created) - 1, 0)::INT AS dac_weekday,
    coalesce(quarter(created), 1)::INT AS dac_quarter,
    greatest(coalesce(DATE '2014-06-30' - created, 0), 0)::INT AS days_since_created,
    coalesce(digits[1:4]::INT, 0) AS tfa_year, coalesce(digits[5:6]::INT, 0) AS tfa_month,
    coalesce(digits[7:8]::INT, 0) AS tfa_day, coalesce(digits[9:10]::INT, 0) AS tfa_hour,
    coalesce(created - {strict_date("digits[1:8]", "%Y%m%d")}, 0)::INT AS tfa_dac_gap
FROM filled
"""

SHARED_CODES = f"""
SELECT cohort, id, {expand_template("CAST(dense_rank() OVER (ORDER BY coalesce(@, 'nan')) - 1 AS INT) AS @", USER_CATEGORIES)}
FROM (SELECT * REPLACE (coalesce(gender, '-unknown-') AS gender,
        coalesce(first_affiliate_tracked, 'untracked') AS first_affiliate_tracked)
    FROM ({ALL_USERS}))
"""

_CATEGORY_GROUP_TEMPLATE = """CASE WHEN @ IS NULL OR @ = '-unknown-' THEN 'unknown'
    ELSE coalesce((SELECT group_name FROM category_groups WHERE column_name = '@' AND category = @), 'other') END"""

CATEGORY_GROUPS = f"""
SELECT cohort, id, {expand_template(_CATEGORY_GROUP_TEMPLATE, ["affiliate_channel"])} AS channel_group,
    {expand_template(_CATEGORY_GROUP_TEMPLATE, ["affiliate_provider"])} AS provider_group, {expand_template(_CATEGORY_GROUP_TEMPLATE, ["first_browser"])} AS browser_group
FROM ({ALL_USERS})
"""

RICH_MATRIX = f"""
SELECT cohort, id, country_destination AS label, account.* EXCLUDE (cohort, id), codes.* EXCLUDE (cohort, id),
    coalesce(signup_flow, 0) AS signup_flow, {expand_template("coalesce(@, 0) AS @", SESSION_STATS)},
    CAST(user_id IS NOT NULL AS INT) AS has_session
FROM ({ALL_USERS}) JOIN ({ACCOUNT_FEATURES}) account USING (cohort, id) JOIN ({SHARED_CODES}) codes USING (cohort, id)
LEFT JOIN (SELECT * REPLACE ({expand_template(_ORDINAL_TEMPLATE, MODE_COLUMNS)}) FROM ({clickstream_sql.SESSION_STATS})) ON id = user_id
"""

COMPACT_MATRIX = f"""
SELECT cohort, id, label, {expand_template("@", COMPACT.inputs)} FROM (
    SELECT * REPLACE ({expand_template("(age > @)::INT", "24 34 44 54 64".split(), " + ")} AS age_bucket) FROM ({RICH_MATRIX}))
"""

_STANDARDIZE_TEMPLATE = """(@ - (SELECT avg(k.@) FROM known k))
    / (SELECT CASE WHEN min(k.@) = max(k.@) THEN 1 ELSE stddev_pop(k.@) END FROM known k)"""

SCALED_MATRIX = f"""
WITH matrix AS MATERIALIZED ({RICH_MATRIX}), known AS (SELECT * FROM matrix WHERE label IS NOT NULL)
SELECT cohort, id, {expand_template(_STANDARDIZE_TEMPLATE + " AS @", RICH.inputs)} FROM matrix
"""

SERVING_FIELDS = f"""
SELECT cohort, id,
    CASE WHEN age BETWEEN 15 AND 100 THEN age
        ELSE (SELECT coalesce(median(age), 0) FROM train_users WHERE age BETWEEN 15 AND 100) END AS age,
    coalesce(total_actions, 0) AS total_actions, coalesce(total_time, 0) AS total_time,
    CASE WHEN upper({strip_whitespace("gender")}) IN ('MALE', 'FEMALE', 'OTHER') THEN upper({strip_whitespace("gender")})
        ELSE '-unknown-' END AS gender,
    CASE WHEN lower(signup_method) IN ('facebook', 'google') THEN lower(signup_method) ELSE 'basic' END
        AS signup_method,
    coalesce(first_device_type, '-unknown-') AS device_type, country_destination AS label
FROM ({ALL_USERS}) LEFT JOIN ({clickstream_sql.USER_ACTIVITY}) ON id = user_id
"""

SERVING_TRAINING_ROWS = (
    f"SELECT * EXCLUDE (cohort) FROM ({SERVING_FIELDS}) WHERE label IS NOT NULL"
)

_ONE_HOT_TEMPLATE = "[(value = @)::DOUBLE FOR value IN @_values]"

SERVING_VECTORS = f"""
WITH fields AS MATERIALIZED ({SERVING_FIELDS}), known AS (SELECT * FROM fields WHERE label IS NOT NULL)
SELECT cohort, id, [{expand_template(_STANDARDIZE_TEMPLATE, SERVING_NUMBERS)}] || {expand_template(_ONE_HOT_TEMPLATE, SERVING_CATEGORIES, " || ")} AS features
FROM (SELECT *, {expand_template("(SELECT list_sort(list(DISTINCT k.@)) FROM known k) AS @_values", SERVING_CATEGORIES)}
    FROM fields WHERE label IS NOT NULL OR cohort = 'test')
"""
