"""Model inputs: cleaned users, encoded categories, the feature table and the numeric matrices."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.domain import USER_CATEGORIES
from wayrank.functions.text import strip
from wayrank.jobs import features as jobs
from wayrank.operators import encoding, users
from wayrank.operators.behaviour import CATEGORICAL_FEATURES, action_profile
from wayrank.operators.sampling import add_label_codes
from wayrank.operators.session_stats import aggregate_activity
from wayrank.plans import serving_inputs
from wayrank.plans.feature_table import (
    ORDINAL_COLUMNS,
    FeatureState,
    join_behaviour_features,
    fit_features,
    downcast_features,
    select_training_points,
)
from wayrank.plans.matrices import COMPACT, RICH, encode_categories
from wayrank.queries.inputs import (
    all_users,
    load_session_events,
    compute_feature_table,
    load_test_users,
    get_table_paths,
    load_raw_inputs,
    train_users,
)
from wayrank.schemas import CATEGORY_GROUPS, SESSION_EVENTS, TEST_USERS, TRAIN_USERS
from wayrank.sources.tables import load
from wayrank.sources.workspace import materialize, create_scratch_dir


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job, and read back the table that it published."""
    work = create_scratch_dir(spark, "features")
    jobs.build_features(
        spark,
        *get_table_paths(data_dir, TRAIN_USERS, SESSION_EVENTS),
        f"{work}/table",
        f"{work}/state",
    )
    return jobs.read_feature_table(spark, f"{work}/table")


def narrow_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with 32-bit behaviour features, for consumers that hold it in memory."""
    return downcast_features(compute_feature_table(spark, data_dir))


def fitted_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age median, category codes and frequency shares, saved and loaded again."""
    return FeatureState.load(spark, _get_saved_state_path(spark, data_dir)).entries()


def transform_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test users' feature table, made with the saved training state."""
    output = create_scratch_dir(spark, "new-users")
    jobs.transform_users(
        spark,
        _get_saved_state_path(spark, data_dir),
        *get_table_paths(data_dir, TEST_USERS, SESSION_EVENTS),
        output,
    )
    return jobs.read_feature_table(spark, output)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published feature table as model input: a vector and a class code per labelled user."""
    points = select_training_points(build_feature_table(spark, data_dir))
    return add_label_codes(points).select("id", "label", "label_code", "features")


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users with stripped ids, imputed ages, filled categories and no leaking column."""
    accounts = train_users(spark, data_dir)
    return users.clean_users(accounts, users.median_age(accounts))


def engineer_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-date, first-activity and age features of training and test users."""
    return users.add_account_features(all_users(spark, data_dir)).selectExpr(
        "cohort", "id", *users.ACCOUNT_FEATURES
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users' categories as the codes learned from training users; -1 where unseen."""
    encoder = encoding.fit_ordinal(
        users.fill_categories(train_users(spark, data_dir)), ORDINAL_COLUMNS
    )
    return encoder.transform(
        users.fill_categories(load_test_users(spark, data_dir))
    ).selectExpr("id", *ORDINAL_COLUMNS)


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users' favourites, first and last action as their shares among training users."""
    accounts = all_users(spark, data_dir).select("cohort", strip("id").alias("id"))
    favourites = action_profile(load_session_events(spark, data_dir)).select(
        "user_id", *CATEGORICAL_FEATURES
    )
    joined = materialize(join_behaviour_features(accounts, favourites))
    encoder = encoding.fit_frequency(
        joined.filter("cohort = 'train'"), CATEGORICAL_FEATURES
    )
    return encoder.transform(joined.filter("cohort = 'test'")).select(
        "id", *CATEGORICAL_FEATURES
    )


def shared_vocabulary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories of training and test users, coded with vocabularies learned from both."""
    return encode_categories(all_users(spark, data_dir)).selectExpr(
        "cohort", "id", *USER_CATEGORIES
    )


def group_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' affiliate sources and browsers as coarser groups."""
    grouped = encoding.group_categories(
        all_users(spark, data_dir), load(spark, data_dir, CATEGORY_GROUPS)
    )
    return grouped.select("cohort", "id", *encoding.GROUPED_COLUMNS)


def rich_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 numeric inputs of the model comparison, for training and test users."""
    return RICH.build(*load_raw_inputs(spark, data_dir))


def compact_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 numeric inputs of the single-model job, for training and test users."""
    return COMPACT.build(*load_raw_inputs(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 rich inputs, centred and scaled by the statistics of the labelled users."""
    return RICH.standardize(rich_feature_matrix(spark, data_dir))


def serving_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production model's six fields and the label of every labelled user."""
    return serving_inputs.training_rows(
        train_users(spark, data_dir), load_session_events(spark, data_dir)
    )


def assemble_serving_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fields of labelled and test users as vectors, learned from the labelled ones."""
    age_median = serving_inputs.serving_age_median(train_users(spark, data_dir))
    accounts = users.union_cohorts(
        serving_inputs.account_fields(train_users(spark, data_dir), age_median).filter(
            "label IS NOT NULL"
        ),
        serving_inputs.account_fields(load_test_users(spark, data_dir), age_median),
    )
    rows = materialize(
        serving_inputs.add_activity(
            accounts, aggregate_activity(load_session_events(spark, data_dir))
        )
    )
    vectorizer = serving_inputs.Vectorizer.fit(rows.filter("cohort = 'train'"))
    return vectorizer.transform(rows).select("cohort", "id", "features")


def _get_saved_state_path(spark: SparkSession, data_dir: str) -> str:
    state, _ = fit_features(
        train_users(spark, data_dir), load_session_events(spark, data_dir)
    )
    location = create_scratch_dir(spark, "feature-state")
    state.save(location)
    return location
