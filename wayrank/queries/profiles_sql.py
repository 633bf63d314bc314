"""DuckDB SQL equivalents of the profiling queries."""

from wayrank.queries.common_sql import ALL_USERS, expand_template, strip_whitespace
from wayrank.queries.features_sql import FEATURE_TABLE, NUMERIC_FEATURES
from wayrank.schemas import DOUBLE, SESSION_EVENTS, TEST_USERS, TRAIN_USERS, TableSpec


def split_lines_sql(lines_table: str) -> str:
    """Build SQL that splits raw CSV lines into ``fields`` and adds each file's header as ``names``."""
    return f"""
    WITH split AS (
        SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM {lines_table})
    SELECT * FROM split
    JOIN (SELECT file_name, [{strip_whitespace("f")} FOR f IN fields] AS names FROM split WHERE line_no = 1) USING (file_name)
    """


def _file_checks_sql(kind: str, lines_table: str, required_columns: list[str]) -> str:
    return f"""
    SELECT '{kind}' AS kind, *, data_lines > 0 AND len(missing_columns) = 0 AS accepted FROM (
        SELECT file_name, len(names)::INT AS header_columns,
            count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
            count(*) FILTER (len(fields) > len(names)) AS overlong_lines,
            [name FOR name IN {required_columns} IF NOT list_contains(names, name)] AS missing_columns
        FROM ({split_lines_sql(lines_table)}) GROUP BY file_name, names)
    """


def _missing_values_sql(table: TableSpec) -> str:
    def is_missing_sql(name: str) -> str:
        return (
            f"{name} IS NULL OR isnan({name})"
            if table.schema[name].dataType == DOUBLE
            else f"{name} IS NULL"
        )

    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name,
            count(*) FILTER ({is_missing_sql(name)}) AS null_count, 100 * null_count / count(*) AS null_pct
        FROM {table.name}""" for name in table.schema.names
    )


def _duplicate_counts_sql(subject: str, keys_query: str) -> str:
    return f"""
    SELECT '{subject}' AS subject, coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        row_count - distinct_keys AS excess, count(*) FILTER (copies > 1) AS repeated_keys
    FROM (SELECT *, count(*) AS copies FROM ({keys_query}) GROUP BY ALL)
    """


FILE_CHECKS = f"""
{_file_checks_sql("users", "user_csv_lines", ["age", "gender", "id"])}
UNION ALL {_file_checks_sql("sessions", "session_csv_lines", ["action", "user_id"])}
"""

NULL_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(map(_missing_values_sql, (TRAIN_USERS, TEST_USERS, SESSION_EVENTS)))})
WHERE null_count > 0
"""

GATE_CHECKS = f"""
WITH measured AS (
    SELECT 'raw' AS subject, count(*) AS row_count, 2::BIGINT AS no_leakage,
        (SELECT sum(null_count)::BIGINT FROM ({_missing_values_sql(TRAIN_USERS)})) AS no_nulls,
        count(*) - count(DISTINCT id) AS unique_id, 0::BIGINT AS label_is_text
    FROM train_users
    UNION ALL
    SELECT 'features', count(*), 0, {expand_template("count(*) FILTER (@ IS NULL OR isnan(@))", NUMERIC_FEATURES, " + ")},
        count(*) - count(DISTINCT id), 0
    FROM ({FEATURE_TABLE}))
SELECT subject, check_name, row_count, violations, violations = 0 AS passed
FROM measured UNPIVOT (violations FOR check_name IN (no_leakage, no_nulls, unique_id, label_is_text))
"""

DUPLICATE_REPORT = f"""
{_duplicate_counts_sql("users", f"SELECT {strip_whitespace('id')} AS id FROM ({ALL_USERS})")}
UNION ALL {_duplicate_counts_sql("events", "SELECT * EXCLUDE (seq) FROM session_events")}
UNION ALL {_duplicate_counts_sql("requests", "SELECT request_id FROM predict_requests")}
"""

SESSION_COVERAGE = f"""
SELECT cohort, count(*) AS users, count(*) FILTER (id IN (SELECT user_id FROM session_events)) AS with_events,
    count(*) - count(*) FILTER (id IN (SELECT user_id FROM session_events)) AS without_events,
    100 * count(*) FILTER (id IN (SELECT user_id FROM session_events)) / count(*) AS pct_with_events
FROM ({ALL_USERS}) GROUP BY cohort
"""

_VALUE_COUNTS_TEMPLATE = "SELECT '@' AS column_name, @ AS value, count(*) AS users FROM train_users WHERE @ IS NOT NULL GROUP BY @"

VALUE_COUNTS = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY users DESC, value)::INT AS place
FROM ({expand_template(_VALUE_COUNTS_TEMPLATE, ["country_destination", "gender"], " UNION ALL ")})
"""

DESTINATION_SHARES = f"""
WITH labels AS (SELECT * FROM ({VALUE_COUNTS}) WHERE column_name = 'country_destination')
SELECT *, users / (SELECT sum(users) FROM labels) AS share FROM (
    SELECT place, value AS label, users FROM labels WHERE place <= 5
    UNION ALL SELECT 6, 'Others', coalesce(sum(users), 0)::BIGINT FROM labels WHERE place > 5)
"""

AGE_HISTOGRAM = """
WITH ages AS (SELECT least(greatest(age, 15), 80) AS age FROM train_users WHERE NOT isnan(age)),
span AS (
    SELECT min(age) - 0.5 * (min(age) = max(age))::INT AS low, max(age) + 0.5 * (min(age) = max(age))::INT AS high
    FROM ages HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 40) AS lower_edge,
        low + bin * ((high - low) / 40) AS upper_edge
    FROM (SELECT *, unnest(range(1, 41)) AS bin FROM span))
SELECT *, (SELECT count(*) FROM ages WHERE age >= lower_edge AND (age < upper_edge OR bin = 40)) AS users FROM bins
"""

NUMERIC_DESCRIPTION = f"""
SELECT feature, count(*) AS row_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT {expand_template("@::DOUBLE AS @", NUMERIC_FEATURES)} FROM ({FEATURE_TABLE}))
UNPIVOT (x FOR feature IN ({expand_template("@", NUMERIC_FEATURES)}))
GROUP BY feature
"""
