"""Training queries. Each runs its learner with the full default hyperparameters."""

from pyspark.sql import DataFrame, SparkSession

from wayrank.jobs import lifecycle, scoring
from wayrank.jobs import training as jobs
from wayrank.jobs.features import build_features
from wayrank.models import presets, selection
from wayrank.models.action_terms import ActionTermLearner
from wayrank.operators.sampling import stratified_split
from wayrank.plans.matrices import RICH
from wayrank.queries.inputs import load_session_events, get_table_paths, load_raw_inputs
from wayrank.schemas import PREDICT_REQUESTS, SESSION_EVENTS, TEST_USERS, TRAIN_USERS
from wayrank.sources.tables import get_table_path
from wayrank.sources.workspace import materialize, create_scratch_dir


def train_with_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the published feature table, train two boosted models and return their holdout rankings."""
    work_dir = create_scratch_dir(spark, "oversampled")
    build_features(
        spark,
        *get_table_paths(data_dir, TRAIN_USERS, SESSION_EVENTS),
        f"{work_dir}/table",
        f"{work_dir}/state",
    )
    output = jobs.train_with_oversampling(
        spark, f"{work_dir}/table", f"{work_dir}/models"
    )
    return spark.read.parquet(output.part("rankings"))


def train_and_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one boosted model on the compact feature set and return its holdout and test rankings."""
    input_paths = get_table_paths(data_dir, TRAIN_USERS, TEST_USERS, SESSION_EVENTS)
    output = jobs.train_and_submit(
        spark, *input_paths, create_scratch_dir(spark, "submission")
    )
    return spark.read.parquet(output.part("rankings")).drop("model")


def compare_models_and_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout rankings for four models and their ensemble, plus test rankings for the best one."""
    input_paths = get_table_paths(data_dir, TRAIN_USERS, TEST_USERS, SESSION_EVENTS)
    output = jobs.compare_models_and_submit(
        spark, *input_paths, create_scratch_dir(spark, "comparison")
    )
    return spark.read.parquet(output.part("rankings"))


def train_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the six-feature serving model, and return its holdout rankings."""
    input_paths = get_table_paths(data_dir, TRAIN_USERS, SESSION_EVENTS)
    output = jobs.train_serving_model(
        spark, *input_paths, create_scratch_dir(spark, "serving-model")
    )
    return spark.read.parquet(output.part("rankings"))


def retrain_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new serving model, then reload it and score all valid requests."""
    work_dir = create_scratch_dir(spark, "retraining")
    jobs.train_serving_model(
        spark,
        *get_table_paths(data_dir, TRAIN_USERS, SESSION_EVENTS),
        f"{work_dir}/model",
    )
    requests_path = get_table_path(data_dir, PREDICT_REQUESTS)
    output = scoring.score_requests(
        spark, requests_path, f"{work_dir}/model", f"{work_dir}/responses"
    )
    return spark.read.parquet(output.part("responses"))


def score_widened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout users and all valid requests with a reloaded model trained on 13 account features."""
    work_dir = create_scratch_dir(spark, "wide-model")
    training_output = jobs.train_wide_model(
        spark,
        *get_table_paths(data_dir, TRAIN_USERS, SESSION_EVENTS),
        f"{work_dir}/model",
    )
    scoring_output = scoring.score_requests(
        spark,
        get_table_path(data_dir, PREDICT_REQUESTS),
        f"{work_dir}/model",
        f"{work_dir}/answers",
    )
    ranking_columns = ("rank", "country", "probability")
    holdout_df = spark.read.parquet(training_output.part("rankings")).selectExpr(
        "'holdout' AS cohort", "id", *ranking_columns
    )
    responses_df = spark.read.parquet(scoring_output.part("responses"))
    return holdout_df.union(
        responses_df.selectExpr("'request'", "string(request_id)", *ranking_columns)
    )


def train_promote_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout rankings for boosted trees and a random forest, plus test rankings from the reloaded best model."""
    work_dir = create_scratch_dir(spark, "life-cycle")
    train_path, test_path, events_path = get_table_paths(
        data_dir, TRAIN_USERS, TEST_USERS, SESSION_EVENTS
    )
    training_output = lifecycle.train_and_promote(
        spark, train_path, events_path, f"{work_dir}/registry", f"{work_dir}/training"
    )
    ranking_output = lifecycle.rank_new_users(
        spark, f"{work_dir}/registry", test_path, events_path, f"{work_dir}/ranking"
    )
    holdout_df = spark.read.parquet(training_output.part("rankings")).selectExpr(
        "'holdout' AS cohort", "*"
    )
    return holdout_df.union(
        spark.read.parquet(ranking_output.part("rankings")).selectExpr("'test'", "*")
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train unweighted boosted trees and return holdout class probabilities."""
    return selection.holdout_probabilities(
        presets.BOOSTED, _load_labelled_points(spark, data_dir)
    )


def train_boosted_trees_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-weighted boosted trees and return holdout class probabilities."""
    return selection.holdout_probabilities(
        presets.BOOSTED_BALANCED, _load_labelled_points(spark, data_dir)
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted random forest and return holdout class probabilities."""
    return selection.holdout_probabilities(
        presets.FOREST, _load_labelled_points(spark, data_dir)
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted logistic regression baseline and return holdout class probabilities."""
    return selection.holdout_probabilities(
        presets.LOGISTIC, _load_labelled_points(spark, data_dir)
    )


def train_on_action_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rich feature set plus TF-IDF of user actions and return holdout class probabilities."""
    learner = ActionTermLearner(load_session_events(spark, data_dir))
    return selection.holdout_probabilities(
        learner, _load_labelled_points(spark, data_dir)
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression baseline on all labelled users and return its coefficients per destination."""
    return presets.LOGISTIC.fit(_load_labelled_points(spark, data_dir)).coefficients(
        spark, RICH.inputs
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NDCG@5 for both boosted models on five stratified folds, with its mean and spread."""
    return selection.cross_validate(
        presets.BOOSTERS, _load_labelled_points(spark, data_dir)
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout log loss per boosting round to show where overfitting begins."""
    train_df, holdout_df = stratified_split(
        _load_labelled_points(spark, data_dir), presets.HOLDOUT_FRACTION
    )
    model = presets.BOOSTED.fit(train_df)
    train_loss_df = model.loss_curve(train_df).withColumnRenamed("loss", "train_loss")
    return train_loss_df.join(
        model.loss_curve(holdout_df).withColumnRenamed("loss", "holdout_loss"),
        "round_no",
        "left",
    )


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by gain for the unweighted boosted model and by split count for the weighted one."""
    train_df, _ = stratified_split(
        _load_labelled_points(spark, data_dir), presets.HOLDOUT_FRACTION
    )
    models = selection.Contest.train(presets.BOOSTERS, train_df).models

    def get_top_features(model_name: str, importance_type: str) -> DataFrame:
        importance_df = selection.top_inputs(
            spark, models[model_name], RICH.inputs, importance_type
        )
        return importance_df.selectExpr(
            f"'{model_name}' AS model", f"'{importance_type}' AS measure", "*"
        )

    return get_top_features("boosted", "gain").union(
        get_top_features("boosted_balanced", "splits")
    )


def _load_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        RICH.points(RICH.build(*load_raw_inputs(spark, data_dir))).filter(
            "label IS NOT NULL"
        )
    )
