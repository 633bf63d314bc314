"""Check report queries on small synthetic tables against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, write_rows
from wayrank import schemas
from wayrank.domain import DESTINATIONS, LABEL
from wayrank.queries import clickstream, evaluation, features, profiles, service


def score(user_id: str, model: str, **probs: float) -> dict:
    return {
        "user_id": user_id,
        "model": model,
        "probabilities": [probs.get(name, 0.0) for name in DESTINATIONS],
    }


def make_log_entry(log_id: str, day: int, **probs: float) -> dict:
    return {
        "log_id": log_id,
        "input": dict(
            age=30.0,
            gender="x",
            signup_method=" Basic",
            device_type="x",
            total_actions=1,
            total_time=1.0,
        ),
        "predictions": [
            {"country": name, "probability": prob} for name, prob in probs.items()
        ],
        "top1_country": next(iter(probs), None),
        "created_at": datetime(2014, 9, day),
    }


TABLES = [
    (
        schemas.TRAIN_USERS,
        [
            {
                "id": "a",
                LABEL: "US",
                "gender": "MALE",
                "first_browser": "Chrome",
                "affiliate_channel": "Chrome",
            },
            {"id": "b", LABEL: "US", "gender": "male", "first_browser": "-unknown-"},
            {"id": "c", LABEL: "FR"},
        ],
    ),
    (schemas.TEST_USERS, [{"id": " a", "first_browser": "chrome"}]),
    (
        schemas.CATEGORY_GROUPS,
        [{"column_name": "first_browser", "category": "Chrome", "group_name": "major"}],
    ),
    (
        schemas.SESSION_EVENTS,
        [
            {"seq": 1, "user_id": "a", "action": "search"},
            {"seq": 2, "user_id": "a", "action": "search"},
            {
                "seq": 3,
                "user_id": "a",
                "action": "send_message",
                "action_detail": "pending",
            },
            {"seq": 4, "user_id": "a"},
            {"seq": 5, "action": "search"},
        ],
    ),
    (schemas.PREDICT_REQUESTS, [{"request_id": 1}] * 3),
    (
        schemas.MODEL_SCORES,
        [
            score("a", "logistic", US=0.5, FR=0.25, NDF=0.25),
            score("b", "logistic", US=0.5, FR=0.5),
            score("c", "logistic", NDF=1.0),
            score("z", "boosted", US=0.75, DE=0.25),
            score("z", "boosted_balanced", US=0.75, DE=0.25),
            score("z", "forest", DE=1.0),
            score("y", "forest", DE=1.0),
        ],
    ),
    (
        schemas.PREDICTION_LOG,
        [
            make_log_entry("p", 1, US=0.5, XX=0.0625),
            make_log_entry("q", 1, FR=0.0),
            make_log_entry("r", 2),
        ],
    ),
    (
        schemas.SERVING_MODEL,
        [
            {
                "leaf_id": 1,
                "tree_no": 1,
                "country": "US",
                "conditions": [],
                "leaf_value": 1.0,
            }
        ],
    ),
]

EXPECTED = {
    evaluation.confusion_matrix: [
        ("logistic", "US", "US", 1),
        ("logistic", "US", "FR", 1),
        ("logistic", "FR", "NDF", 1),
    ],
    evaluation.per_class_f1: [
        ("logistic", "US", 2, 1, 1, 2 / 3, 2 / 9),
        ("logistic", "FR", 1, 1, 0, 0.0, 2 / 9),
        ("logistic", "NDF", 0, 1, 0, 0.0, 2 / 9),
    ],
    evaluation.log_loss: [("logistic", 3, (2 * math.log(2) + 15 * math.log(10)) / 3)],
    evaluation.soft_vote: [
        ("z", score("z", "", US=0.5, DE=0.5)["probabilities"], "DE")
    ],
    evaluation.cold_start_metrics: [
        ("logistic", 1, 1, 1.0, 1.0),
        ("logistic", 0, 2, 0.0, 0.5 / math.log2(3)),
    ],
    service.prediction_cards: [
        ("p", 1, "US", "United States", 50.0, 100.0, True),
        ("p", 2, "XX", "XX", 6.3, 12.5, False),
        ("q", 1, "FR", "France", 0.0, 0.0, True),
    ],
    service.daily_top_picks: [
        (date(2014, 9, 1), "US", 1, 0.5, 0.5),
        (date(2014, 9, 1), "FR", 1, 0.5, 0.0),
    ],
    service.recent_predictions: [("r", 1), ("p", 2), ("q", 3)],
    service.model_change_report: [
        (old, "US", 1, 1 / 3, float(old == "US")) for old in ("US", "FR", "None")
    ],
    profiles.duplicate_report: [
        ("users", 4, 3, 1, 1),
        ("events", 5, 4, 1, 1),
        ("requests", 3, 1, 2, 1),
    ],
    profiles.value_counts: [
        (LABEL, "US", 2, 1),
        (LABEL, "FR", 1, 2),
        ("gender", "MALE", 1, 1),
        ("gender", "male", 1, 2),
    ],
    features.group_categories: [
        ("train", "a", "other", "unknown", "major"),
        ("train", "b", "unknown", "unknown", "unknown"),
        ("train", "c", "unknown", "unknown", "unknown"),
        ("test", " a", "unknown", "unknown", "other"),
    ],
    clickstream.behaviour_ratios: [("a", 4, 0.5, 0.25, 0.25)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, tmp_path, query):
    for table, rows in TABLES:
        write_rows(tmp_path / f"{table.name}.parquet", table, rows)
    result_df = query(spark, str(tmp_path))
    columns = result_df.columns[: len(EXPECTED[query][0])]
    assert_same_rows(
        collect_rows(result_df.select(*columns)),
        [dict(zip(columns, row)) for row in EXPECTED[query]],
    )
