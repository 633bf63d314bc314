"""Test request validation and rate limiting against pure Python references. All requests are synthetic."""

import json
import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import collect_by_key, create_table_df
from wayrank import settings
from wayrank.operators.rate_limit import Quota, apply_rate_limit
from wayrank.schemas import PREDICT_REQUESTS, TRAIN_USERS

VALID_FIELDS = {
    "age": "30",
    "gender": '" male "',
    "signup_method": '"Google"',
    "device_type": '"IPHONE"',
    "total_actions": "50.0",
    "total_time": '"12.5"',
}
EDGE_CASE_VALUES = [
    *(
        "14.9",
        "15",
        "90",
        "90.1",
        "-0",
        "-0.0",
        "3e1",
        "2.5E1",
        "1e-7",
        "1e18",
        "1e19",
        "1e999",
        "12345678.5e0",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "9007199254740993",
        "1" + "0" * 60,
        "50.000000000000000001",
    ),
    *(
        '"+30"',
        '"030.50"',
        '"30."',
        '".5"',
        '"3e1"',
        '" 30"',
        '"30\\n"',
        '"NaN"',
        '"Infinity"',
        '"٣٠"',
        '"\\u00330"',
    ),
    *(
        '""',
        '" "',
        '"\\u00a0BASIC"',
        "true",
        "null",
        "[30]",
        '{"age":30}',
        "NaN",
        "030",
        "+30",
        "'30'",
        '"a\tb"',
    ),
]


def make_request_body(**overrides: str | None) -> str:
    fields = {**VALID_FIELDS, **overrides}
    return (
        "{"
        + ",".join(
            f'"{name}":{value}' for name, value in fields.items() if value is not None
        )
        + "}"
    )


def expected_errors(body: str | None) -> list[str]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        payload = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return ["body"]
    if not isinstance(payload, dict):
        return ["body"]

    def get_number(name: str) -> Decimal:
        value = payload.get(name)
        if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
            return Decimal(value)
        return value if isinstance(value, Decimal) else Decimal(-1)

    def get_string(name: str) -> str:
        return payload[name] if isinstance(payload.get(name), str) else ""

    checks = {
        "age": 15 <= get_number("age") <= 90,
        "gender": get_string("gender"),
        "signup_method": get_string("signup_method").strip().lower()
        in ("basic", "facebook", "google"),
        "device_type": get_string("device_type"),
        "total_actions": 0 <= get_number("total_actions") < 2**63
        and get_number("total_actions") % 1 == 0,
        "total_time": get_number("total_time") >= 0
        and math.isfinite(get_number("total_time")),
    }
    return [name for name, passed in checks.items() if not passed]


def create_requests_df(spark, bodies: list):
    return create_table_df(
        spark,
        PREDICT_REQUESTS,
        [{"request_id": n, "body": body} for n, body in enumerate(bodies)],
    )


@pytest.mark.parametrize("group_rows", [100_000, 100, 1])
def test_rate_limit_matches_sequential_replay(spark, configure, group_rows):
    configure({settings.MAX_GROUP_ROWS.key: group_rows})
    rng = random.Random(9)
    start = datetime(2014, 3, 9)
    quota = Quota(requests=10, minutes=15)
    rows = [
        {
            "request_id": n,
            "ip_address": rng.choice(
                [None, "192.0.2.1", "192.0.2.1", f"192.0.2.{rng.randrange(2, 40)}"]
            ),
            "received_at": start
            + timedelta(
                minutes=rng.randrange(300), microseconds=rng.choice([-1, 0, 0, 1])
            ),
        }
        for n in range(800)
    ]
    expected, open_windows = {}, {}
    for row in sorted(
        (row for row in rows if row["ip_address"]), key=lambda row: row["received_at"]
    ):
        window_start, hits = open_windows.get(row["ip_address"], (datetime.min, 0))
        if row["received_at"] - window_start >= timedelta(minutes=quota.minutes):
            window_start, hits = row["received_at"], 0
        open_windows[row["ip_address"]] = window_start, hits + 1
        expected[row["request_id"]] = window_start, hits + 1, hits < quota.requests

    decisions = collect_by_key(
        apply_rate_limit(
            create_table_df(spark, PREDICT_REQUESTS, rows + rows[:50]), quota
        ),
        "request_id",
    )
    assert {
        n: (row["window_start"], row["hit_no"], row["allowed"])
        for n, row in decisions.items()
    } == expected
    assert not all(allowed for _, _, allowed in expected.values())


def test_rate_limit_handles_ip_address_with_many_windows(spark):
    start = "TIMESTAMP_NTZ'2014-01-01 00:00:00'"
    requests_df = spark.range(99_000).selectExpr(
        "id AS request_id",
        "'192.0.2.1' AS ip_address",
        f"{start} + id * INTERVAL 15 MINUTES AS received_at",
    )
    assert (
        apply_rate_limit(requests_df)
        .filter("window_start = received_at AND hit_no = 1 AND allowed")
        .count()
        == 99_000
    )
