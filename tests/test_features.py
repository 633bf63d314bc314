"""Tests for user features, encoders, the fitted feature state and training data quality checks."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, create_table_df, physical_plan, collect_rows
from wayrank import settings
from wayrank.domain import LABEL
from wayrank.errors import DataQualityError, MissingInputError
from wayrank.operators.encoding import Encoder, fit_frequency, fit_ordinal
from wayrank.operators.profiling import (
    compute_clipped_histogram,
    summarize_table,
    compute_top_label_shares,
)
from wayrank.operators.quality import enforce_quality_checks, run_quality_checks
from wayrank.operators.scaling import Scaler
from wayrank.operators.users import (
    COARSE_AGE_EDGES,
    add_account_features,
    clean_users,
    median_age,
    union_cohorts,
)
from wayrank.plans.feature_table import (
    FeatureState,
    fit_features,
    downcast_features,
    select_training_points,
)
from wayrank.schemas import SESSION_EVENTS, TEST_USERS, TRAIN_USERS


@pytest.fixture(scope="module")
def users(spark):
    rows = [
        {
            "id": "a",
            "age": 24.0,
            "date_account_created": "2014-06-29",
            "timestamp_first_active": 20140627235959,
        },
        {
            "id": "\tb\u00a0",
            "age": 95.0,
            "date_account_created": "2014-07-01",
            "gender": "-unknown-",
        },
        {
            "id": "c",
            "date_account_created": "2014-02-30",
            "timestamp_first_active": 20141301090000,
            LABEL: "US",
        },
        {"id": "d", "age": 35.0, "gender": " MALE", LABEL: "other"},
    ]
    return create_table_df(spark, TRAIN_USERS, rows)


def collect_column(df, column: str) -> list:
    return [row[column] for row in collect_rows(df.orderBy("id"))]


def test_clean_users_imputes_median_age_and_drops_leakage_columns(users):
    cleaned_df = clean_users(users, median_age(users))
    assert collect_column(cleaned_df, "id") == ["a", "b", "c", "d"]
    assert collect_column(cleaned_df, "age") == [24, 29.5, 29.5, 35]
    assert collect_column(cleaned_df, "gender") == [
        "Unknown",
        "Unknown",
        "Unknown",
        " MALE",
    ]
    assert collect_column(cleaned_df, "dac_weekday") == [6, 1, None, None]
    assert not {"date_first_booking", "timestamp_first_active"} & set(
        cleaned_df.columns
    )


def test_account_features(spark, users):
    missing_age_df = create_table_df(spark, TEST_USERS, [{"id": "e"}])
    rows = collect_by_key(
        add_account_features(union_cohorts(users, missing_age_df), COARSE_AGE_EDGES),
        "id",
    )
    assert [rows[user_id]["age_bucket"] for user_id in "acde"] == [0, 1, 2, 0]
    assert [rows[user_id]["age_missing"] for user_id in "acde"] == [0, 1, 0, 1]
    assert (
        rows["a"]["days_since_created"],
        rows["a"]["tfa_dac_gap"],
        rows["a"]["tfa_hour"],
    ) == (1, 2, 23)
    assert (
        rows["c"]["dac_year"],
        rows["c"]["tfa_month"],
        rows["c"]["tfa_dac_gap"],
    ) == (2012, 13, 0)
    assert rows["e"]["age"] == 0


@pytest.mark.parametrize("inline_values", [100, 1])
def test_encoders_map_unseen_values_to_default(spark, configure, inline_values):
    configure({settings.MAX_INLINE_VALUES.key: inline_values})
    schema = f"id int, flow int, action string, {LABEL} string"
    long_value = "x" * 60_000
    train_df = spark.createDataFrame(
        [
            (1, 0, "a", "US"),
            (2, 2, "a", "US"),
            (3, 10, long_value, "FR"),
            (4, 2, "", ""),
        ],
        schema,
    )
    test_df = spark.createDataFrame(
        [(1, 10, "a", "US"), (2, 2, long_value, "US"), (3, None, "A", "US")], schema
    )
    ordinal_encoder = fit_ordinal(train_df, ["flow", "absent", LABEL])
    assert ordinal_encoder.columns == ("flow",)
    assert collect_column(ordinal_encoder.transform(test_df), "flow") == [1, 2, -1]
    assert collect_column(
        fit_frequency(train_df, ["action"]).transform(test_df), "action"
    ) == [0.5, 0.25, 0]


def test_encoder_without_columns_is_noop(users):
    assert collect_rows(
        fit_ordinal(users, ["absent"]).transform(users)
    ) == collect_rows(users)


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark):
    df = spark.createDataFrame(
        [(row_id, 0.1) for row_id in (1, 2, 3, 4)], "id int, constant double"
    )
    scaled_exprs = Scaler.fit_columns(df, df.columns).scaled(df.columns)
    assert tuple(df.filter("id = 4").selectExpr(*scaled_exprs).first()) == (
        pytest.approx(1.341641),
        0,
    )


def test_all_users_are_cold_start_without_events(spark, users):
    _, features_df = fit_features(users, create_table_df(spark, SESSION_EVENTS, []))
    enforce_quality_checks(features_df, "features")
    assert len(features_df.columns) == 44
    assert (
        collect_column(features_df, "no_session")
        == collect_column(features_df, "top_action")
        == [1, 1, 1, 1]
    )
    assert collect_column(features_df, LABEL) == ["None", "None", "US", "other"]
    assert [
        len(vector)
        for vector in collect_column(select_training_points(features_df), "features")
    ] == [40, 40]
    assert {"total_actions": "int", "recency_gap": "float"}.items() <= dict(
        downcast_features(features_df).dtypes
    ).items()
    summary = collect_by_key(summarize_table(features_df), "column_name")
    assert (summary["age"]["min"], summary["age"]["max"], summary[LABEL]["role"]) == (
        24,
        35,
        "label",
    )


def test_saved_state_reproduces_features_when_fitted_on_required_columns_only(
    spark, users, tmp_path
):
    events_df = spark.createDataFrame(
        [(1, "b", "search")], "seq long, user_id string, action string"
    )
    state, features_df = fit_features(users.select("id", "age", "gender"), events_df)
    state.save(str(tmp_path))
    loaded_state = FeatureState.load(spark, str(tmp_path))
    assert collect_by_key(
        loaded_state.transform(users.drop(LABEL), events_df), "id"
    ) == collect_by_key(features_df, "id")
    assert collect_column(features_df, "no_session") == [1, 0, 1, 1]
    with pytest.raises(DataQualityError, match=LABEL):
        select_training_points(features_df)


def test_state_must_exist_and_must_not_encode_label(spark, users, tmp_path):
    with pytest.raises(MissingInputError):
        FeatureState.load(spark, str(tmp_path))
    encoder = fit_ordinal(users, ["gender"])
    with pytest.raises(DataQualityError, match="label"):
        FeatureState(30.0, Encoder([LABEL], encoder.entries, -1), encoder, ())


def test_quality_checks_count_each_violation_type(spark):
    rows = [("a", float("nan"), None, 1), ("a", 1.0, "", 2), ("A", None, "None", 3)]
    df = spark.createDataFrame(
        rows, f"id string, age double, date_first_booking string, {LABEL} int"
    )
    violations = {
        name: row["violations"]
        for name, row in collect_by_key(run_quality_checks(df), "check_name").items()
    }
    assert violations == {
        "no_leakage": 1,
        "no_nulls": 3,
        "unique_id": 1,
        "label_is_text": 1,
    }
    with pytest.raises(DataQualityError, match="unique_id"):
        enforce_quality_checks(df, "features")


def test_histogram_handles_single_value_and_all_nulls(users):
    bins = collect_by_key(
        compute_clipped_histogram(users.filter("age > 90"), "age", 15, 80, 40), "bin"
    )
    assert (bins[1]["lower_edge"], bins[40]["upper_edge"], bins[21]["users"]) == (
        79.5,
        80.5,
        1,
    )
    assert compute_clipped_histogram(
        users.filter("age IS NULL"), "age", 15, 80, 40
    ).isEmpty()


def test_label_shares_include_others_row_for_empty_input(users):
    empty_df = users.withColumn("label", F.col(LABEL)).filter("label = 'none of these'")
    assert collect_rows(compute_top_label_shares(empty_df)) == [
        {"place": 6, "label": "Others", "users": 0, "share": None}
    ]


def test_events_are_filtered_before_shuffle_and_recency_uses_all_users(
    spark, users, tmp_path
):
    timestamps = {"a": "2014-01-01 00:00:00", "stranger": "2014-01-01 00:01:00"}
    clicks = [
        {"seq": n, "user_id": user, "action": "x", "timestamp": timestamps[user]}
        for n, user in enumerate(timestamps)
    ]
    create_table_df(spark, SESSION_EVENTS, clicks).write.parquet(
        str(tmp_path / "events")
    )
    events_df = spark.read.parquet(str(tmp_path / "events"))
    features_df = fit_features(users, events_df)[0].transform(
        users.filter("id = 'a'"), events_df
    )
    plan = physical_plan(features_df)
    assert plan.index("LeftSemi") > plan.rindex("Exchange hashpartitioning(user_id")
    assert collect_column(features_df, "recency_gap") == [60]


def test_lenient_transform_skips_missing_optional_columns_with_warning(
    spark, users, caplog
):
    events_df = create_table_df(
        spark, SESSION_EVENTS, [{"seq": 1, "user_id": "a", "action": "x"}]
    )
    state, features_df = fit_features(users, events_df)
    incomplete_inputs = users.drop("language"), events_df.drop("action_type")
    with pytest.raises(DataQualityError, match="language"):
        state.transform(*incomplete_inputs)
    expected_df = features_df.drop("language", "unique_action_types")
    assert collect_by_key(
        state.transform(*incomplete_inputs, lenient=True), "id"
    ) == collect_by_key(expected_df, "id")
    assert "column language" in caplog.text and "column action_type" in caplog.text
    with pytest.raises(DataQualityError, match="gender"):
        state.transform(users.drop("gender"), events_df, lenient=True)


def test_downcast_clamps_counts_to_int32_max(spark):
    assert downcast_features(
        spark.sql("SELECT 3000000000L AS total_actions")
    ).first() == (2**31 - 1,)
