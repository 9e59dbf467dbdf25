"""Fuzz tests comparing feed parsing with a pure Python reference parser on randomly mutated synthetic bodies."""

import json
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.plans.feeds.records import with_records
from tallyhouse.schemas import COUNTERS, FEED_PAYLOADS
from tests.comparing import to_sorted_tuples
from tests.made_up import (
    INT_MAX,
    INT_MIN,
    make_json_array,
    make_df,
    make_payload,
    make_record_json,
)

MUTATION_TOKENS = [
    *"[]{}\",:\\/.-+eE0159 TZ'\n\t\0\x0c\xa0ก",
    "null",
    "true",
    "NaN",
    "\\u0031",
    '"new_case":2,',
    "",
]
NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d", re.ASCII)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


def make_irregular_body(number_literal: str) -> str:
    second_record = make_record_json(
        new_case='"-12.5"',
        total_case="2147483647",
        update_date='"2024-02-29T23:59:59-01:30"',
    )
    return make_json_array(
        make_record_json(
            new_death="null", total_death=number_literal, extra='[{"a": "\\""}]'
        ),
        second_record,
    )


def mutate_body(rng: random.Random, body: str) -> str:
    for _ in range(rng.randint(1, 2)):
        position = rng.choice([0, len(body), *rng.choices(range(len(body)), k=20)])
        body = (
            body[:position]
            + rng.choice(MUTATION_TOKENS)
            + body[position + rng.randint(0, 1) :]
        )
    return body


def reference_parse_counter(text: str | None) -> int | None:
    if text is None:
        return None
    number = Decimal(NUMBER_PATTERN.fullmatch(text)[0]).to_integral_value(ROUND_HALF_UP)
    if not INT_MIN <= number <= INT_MAX:
        raise ValueError(text)
    return int(number)


def reference_parse_element(element: object) -> dict | None:
    try:
        updated_at = datetime.fromisoformat(
            TIMESTAMP_PATTERN.fullmatch(element["update_date"])[0]
        )
        return {
            "txn_date": date.fromisoformat(
                DATE_PATTERN.fullmatch(element["txn_date"])[0]
            ),
            "counters": [reference_parse_counter(element[name]) for name in COUNTERS],
            "updated_dt": (
                updated_at if updated_at.tzinfo else updated_at.replace(tzinfo=UTC)
            ),
        }
    except (KeyError, TypeError, ValueError):
        return None


def reference_parse_body(body: str) -> tuple[str, list | None]:
    try:
        value = json.loads(body, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return "not_json", None
    return (
        ("array", [reference_parse_element(element) for element in value])
        if isinstance(value, list)
        else ("not_array", None)
    )


@pytest.mark.parametrize(
    ("number", "count"), [("1.25e1", 30_000), ("1.2499999999999999999999e1", 5000)]
)
def test_mutated_bodies_match_reference_parser(spark, number, count):
    rng = random.Random(7)
    bodies = [mutate_body(rng, make_irregular_body(number)) for _ in range(count)]
    parsed_df = with_records(
        make_df(
            spark, FEED_PAYLOADS, [make_payload(*item) for item in enumerate(bodies)]
        )
    )
    actual = to_sorted_tuples(parsed_df.select("payload_id", "shape", "records"))
    assert 0.2 < sum(shape == "array" for _, shape, _ in actual) / len(bodies) < 0.8
    for body, (_, shape, records) in zip(bodies, actual, strict=True):
        assert (shape, records) == reference_parse_body(body), body


@pytest.mark.parametrize("first_only", [False, True])
def test_fast_path_and_fallback_match_reference_parser(spark, first_only):
    second_record = make_record_json(
        new_case="-0",
        total_case="999999999",
        new_death="null",
        update_date='"2024-02-29T23:59:59-01:30"',
    )
    rng = random.Random(7)
    fast_path_body = make_json_array(make_record_json(), second_record)
    bodies = [
        fast_path_body,
        make_json_array(*[second_record] * 5000),
        *(mutate_body(rng, fast_path_body) for _ in range(10_000)),
    ]
    parsed_df = with_records(
        make_df(
            spark, FEED_PAYLOADS, [make_payload(*item) for item in enumerate(bodies)]
        ),
        first_only,
    )
    actual = to_sorted_tuples(
        parsed_df.selectExpr(
            "payload_id",
            "shape",
            "records",
            "shape = 'array' AND document IS NULL AS plain",
        )
    )
    fast_path_flags = [used_fast_path for *_, used_fast_path in actual]
    assert all(fast_path_flags[:2]) and 100 < sum(fast_path_flags) < sum(
        shape == "array" for _, shape, *_ in actual
    )
    for body, (_, shape, records, _) in zip(bodies, actual, strict=True):
        expected_shape, expected = reference_parse_body(body)
        assert (shape, records) == (
            expected_shape,
            expected[:1] if first_only and expected else expected,
        ), body


def test_bodies_exceeding_spark_parser_limits_match_reference_parser(spark):
    def nest_arrays(depth: int, content: str = "") -> str:
        return "[" * depth + content + "]" * depth

    extras = [
        nest_arrays(997),
        nest_arrays(998),
        nest_arrays(1001),
        nest_arrays(1001, '{"a": "]"}'),
        "9" * 1001,
        f'{{"{"k" * 50_001}": 1}}',
    ]
    extras += [
        nest_arrays(1001, "1,"),
        nest_arrays(1001, "NaN"),
        nest_arrays(1001)[:-1],
        "0" + "9" * 1001,
        f'"{"k" * 50_001}\t"',
    ]
    numbers = [
        "0.49999999999999999999e0",
        "2147483647.4999999999e0",
        "-2147483648.5000000000000e0",
        "1" + "0" * 30,
    ]
    numbers += [
        "0." + "4" + "9" * 1500,
        "25" + "0" * 60_000 + "e-60001",
        "-0.00000000000000000015e19",
        "0e" + "0" * 20,
    ]
    bodies = [
        make_json_array(make_record_json(extra=extra), make_record_json(new_case="7"))
        for extra in extras
    ]
    bodies += [
        make_json_array(make_record_json(new_case=text))
        for number in numbers
        for text in (number, f'"{number}"')
    ]
    bodies += [f'{bodies[2]}, "a": 1', f"{bodies[4]} x", nest_arrays(1001)]
    parsed_df = with_records(
        make_df(
            spark, FEED_PAYLOADS, [make_payload(*item) for item in enumerate(bodies)]
        )
    )
    actual = to_sorted_tuples(parsed_df.select("payload_id", "shape", "records"))
    assert actual == [
        (payload_id, *reference_parse_body(body))
        for payload_id, body in enumerate(bodies)
    ]
