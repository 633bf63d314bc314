"""Generate a small dataset of edge cases. All values, including the corrupt ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_rows
from wayrank import schemas
from wayrank.domain import DESTINATIONS, LABEL, USER_CATEGORIES

NAN = float("nan")

TEXTS = [
    None,
    "",
    " ",
    "nan",
    "None",
    "Unknown",
    "unknown",
    "-unknown-",
    "a",
    "Z",
    'x,"y"',
    "it's\\",
    "é",
    "～",
    "😀",
]
DATES = [
    None,
    "",
    "2014-06-29",
    "2014-07-01",
    "2012-02-29",
    "2013-02-29",
    "2014-6-1",
    "2014-06-01\n",
    "0000-01-01",
]
PACKED_TIMES = [
    None,
    0,
    -20140101000000,
    999999999,
    2014010123,
    20140628235959,
    20141301090000,
    20140230000000,
]
AGES = [
    None,
    NAN,
    float("inf"),
    -1.0,
    14.9,
    15.0,
    24.0,
    29.5,
    35.0,
    64.0,
    90.0,
    95.0,
    100.0,
    1984.0,
]
TIMES = [
    *(
        None,
        "",
        "nan",
        "bad",
        "2014-02-30 10:00:00",
        "2014-03-01 24:00:00",
        "2014-03-01T10:00:00",
    ),
    *(
        "2014-03-09 01:30:00",
        "2014-03-09 02:30:00",
        "2014-03-10 06:00:00",
        "2014-11-02 01:30:00",
    ),
    *(
        "2014-06-30 23:59:59",
        "2014-07-01 00:00:00",
        "2014-07-01 18:00:00",
        "1582-10-10 22:00:00",
    ),
]
PADDED_IDS = [" u0", "u1\t", "\u00a0u2\u3000", 'u"3,', "u\n4", "None", "Unknown", "nan"]


def write_edge_case_tables(folder: Path) -> str:
    """Write skewed test tables to ``folder``: one user has a third of the events, one IP a third of the requests."""
    rng = random.Random(7)
    ids = PADDED_IDS + [f"u{i}" for i in range(8, 70)]
    labels = [
        None,
        "NDF",
        "NDF",
        "NDF",
        "US",
        "US",
        "other",
        "FR",
        "IT",
        "GB",
        "ES",
        "XX",
    ]
    train_users = [
        {**_random_user(rng, user_id, TEXTS[:-3]), LABEL: rng.choice(labels)}
        for user_id in ids[:50]
    ]
    tables = {
        schemas.TRAIN_USERS: train_users,
        schemas.TEST_USERS: [_random_user(rng, user_id, TEXTS) for user_id in ids[50:]],
        schemas.SESSION_EVENTS: _random_events(
            rng, [None, "stranger", *(user_id.strip() for user_id in ids[::2])]
        ),
        schemas.MODEL_SCORES: _scores(rng, [*ids, "stranger"]),
        schemas.PREDICT_REQUESTS: _random_requests(rng),
        schemas.PREDICTION_LOG: [_random_log_entry(rng, i) for i in range(40)],
        schemas.SERVING_MODEL: _random_leaves(rng),
        schemas.CATEGORY_GROUPS: [
            {
                "column_name": "affiliate_channel",
                "category": "a",
                "group_name": "letters",
            },
            {
                "column_name": "affiliate_provider",
                "category": "nan",
                "group_name": "words",
            },
            {
                "column_name": "first_browser",
                "category": "-unknown-",
                "group_name": "never used",
            },
        ],
    }
    for table, rows in tables.items():
        write_rows(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def _random_user(rng: random.Random, user_id: str, categories: list) -> dict:
    return {
        **{column: rng.choice(categories) for column in USER_CATEGORIES},
        "id": user_id,
        "gender": rng.choice([*categories, "MALE", " female\u00a0"]),
        "signup_method": rng.choice([None, "basic", "Google", " facebook", "sms"]),
        "date_account_created": rng.choice(DATES),
        "timestamp_first_active": rng.choice(PACKED_TIMES),
        "age": rng.choice(AGES),
        "signup_flow": rng.choice([None, -1, 0, 2, 10]),
    }


def _random_events(rng: random.Random, user_ids: list) -> list[dict]:
    events = [
        {
            "user_id": "u8" if i % 3 == 0 else rng.choice(user_ids),
            "action": rng.choice([*TEXTS, "search", "reviews", "message_post"]),
            "action_type": rng.choice(TEXTS[:8]),
            "action_detail": rng.choice([None, "pending", "Pending", "x" * 3000]),
            "device_type": rng.choice([None, None, None, "nan", "iPad", "😀", "～"]),
            "secs_elapsed": rng.choice([None, NAN, 0.0, -0.0, -30.0, 0.1, 7.0, 1e7]),
            "timestamp": rng.choice(TIMES),
        }
        for i in range(150)
    ]
    events += rng.choices(events, k=40)
    rng.shuffle(events)
    return [
        {**event, "seq": 3 * position - 100} for position, event in enumerate(events)
    ]


def _scores(rng: random.Random, user_ids: list[str]) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "model": model,
            "probabilities": rng.choices([0.0, 0.0, 0.125, 0.25], k=12),
        }
        for user_id in user_ids
        for model in ("boosted", "boosted_balanced", "forest", "logistic", "Forest")
        if rng.random() < 0.85
    ]


def _random_request_fields(rng: random.Random) -> dict:
    return {
        "age": rng.choice([15, 33.5, 90]),
        "gender": rng.choice(["MALE", " female\u2003", " ", "x"]),
        "signup_method": rng.choice(["basic", " GOOGLE\n"]),
        "device_type": rng.choice(["iPad", "IPHONE ", "fridge"]),
        "total_actions": rng.choice([0, 50, 3_000_000_000]),
        "total_time": rng.choice([0, 0.5, 1e16]),
    }


def _random_requests(rng: random.Random) -> list[dict]:
    requests = []
    for i in range(120):
        fields = _random_request_fields(rng)
        if i % 3 == 0:
            fields[rng.choice(list(fields))] = rng.choice(
                [None, True, "", "30", "+30.0", 30.5, -1, [], {}]
            )
        requests.append(
            {
                "request_id": i - 5,
                "received_at": datetime(2014, 3, 9, 1, 30)
                + timedelta(minutes=rng.randrange(40) * 2.5),
                "ip_address": rng.choice(
                    [None, "", "192.0.2.1", "192.0.2.1", "2001:db8::1"]
                ),
                "user_agent": rng.choice(TEXTS),
                "body": (
                    rng.choice([None, "", "[]", "null", '{"age":'])
                    if i % 10 == 1
                    else json.dumps(fields)
                ),
            }
        )
    return requests + requests[::4]


def _random_log_entry(rng: random.Random, index: int) -> dict:
    probabilities = sorted(
        rng.choices([0.0, 0.0005, 0.1235, 0.2845, 0.4], k=rng.randrange(4)),
        reverse=True,
    )
    predictions = [
        {"country": rng.choice(["US", "other", "us", "MX"]), "probability": p}
        for p in probabilities
    ]
    created_at = datetime(2014, 9, 1, 23, 59, 59) + timedelta(seconds=rng.randrange(3))
    return {
        "log_id": f"{index * 7919 % 101:024x}",
        "input": _random_request_fields(rng),
        "predictions": predictions,
        "top1_country": (
            predictions[0]["country"] if predictions else rng.choice([None, "US"])
        ),
        "created_at": created_at,
        "updated_at": created_at,
    }


def _random_leaves(rng: random.Random) -> list[dict]:
    conditions = [
        {"field": "age", "op": "<", "threshold": 33.5},
        {"field": "total_actions", "op": ">=", "threshold": 50.0},
        {"field": "total_time", "op": ">=", "threshold": 0.5},
        {"field": "gender", "op": "=", "category": "-unknown-"},
        {"field": "device_type", "op": "!=", "category": "iPhone"},
    ]
    return [
        {
            "leaf_id": i,
            "tree_no": i,
            "country": rng.choice(DESTINATIONS[5:]),
            "conditions": rng.sample(conditions, rng.randrange(3)),
            "leaf_value": rng.choice([-0.5, 0.25, 0.5]),
        }
        for i in range(20)
    ]
