"""Fuzz the JSON parsers against Python's json module using randomly generated and corrupted documents."""

import json
import random
import re
from collections import Counter
from datetime import date

import pytest

from candlemill.audits.topic import schema_drift
from candlemill.operators.messages import decode_prices
from candlemill.schemas import MESSAGES, PRICE_FIELDS, PRICE_COLUMNS, QUOTE_PAYLOADS
from tests.building import make_dataframe, make_message
from tests.comparing import assert_same_rows

JSON_NUMBERS = [
    "1",
    "-7",
    "1.5",
    "1200.0",
    "9223372036854775807",
    "9223372036854775808",
    "NaN",
    "Infinity",
    "-Infinity",
]
JSON_STRINGS = [
    '"a"',
    '""',
    '" 12 "',
    '"NaN"',
    '"-Infinity"',
    r'"\"NaN\""',
    r'"\u00e9\n\\"',
    '"{}"',
    r'"\"low\": \"NaN\""',
]
OTHER_JSON_VALUES = ["null", "true", "[]", '[1,"x"]', "{}", '{"close":2,"a":[{}]}']
DATE_STRINGS = [
    "2024-01-02",
    "2024-1-2",
    " 2024-01-03T16",
    "2024-01-04",
    "2024-02-30",
    "someday",
]
TRAILING_FRAGMENTS = [" \n", "x", ",", "}", "]", "{}", ",{}", ",null", ",null]"]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def format_json_object(fields: list[tuple[str, str]]) -> str:
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"


def maybe_corrupt_json(text: str, rng: random.Random) -> str:
    split_index = rng.randrange(len(text))
    return rng.choice(
        [
            *[text] * 8,
            text[:split_index],
            text[split_index:],
            text + rng.choice(TRAILING_FRAGMENTS),
            f"[{text}]",
        ]
    )


def read_object(text: str) -> dict | None:
    try:
        document = json.loads(text)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


@pytest.fixture(scope="module")
def price_texts() -> list[str]:
    rng = random.Random(1)
    names = [*PRICE_FIELDS.names, "Close", "remark", ""]

    def generate_fields() -> list[tuple[str, str]]:
        return [
            (name, rng.choice(JSON_NUMBERS + JSON_STRINGS + OTHER_JSON_VALUES))
            for name in rng.sample(names, rng.randrange(12))
        ]

    return [
        maybe_corrupt_json(format_json_object(generate_fields()), rng)
        for _ in range(3000)
    ]


def test_decoded_price_fields_match_python_json(spark, price_texts):
    def cast_field(name: str, value: object) -> object:
        if name in PRICE_COLUMNS:
            return float(value) if type(value) in (int, float) else None
        if name == "volume":
            return value if type(value) is int and value < 2**63 else None
        return (
            value
            if value is None or type(value) is str
            else json.dumps(value, separators=(",", ":"))
        )

    decoded = decode_prices(
        make_dataframe(
            spark, MESSAGES, [make_message(*pair) for pair in enumerate(price_texts)]
        )
    )
    expected = [
        (
            offset,
            *[
                cast_field(name, (read_object(text) or {}).get(name))
                for name in PRICE_FIELDS.names
            ],
        )
        for offset, text in enumerate(price_texts)
    ]
    assert_same_rows(decoded.select("msg_offset", *PRICE_FIELDS.names), expected)


def test_schema_drift_field_types_match_python_json(spark, price_texts):
    expected = Counter()
    for document in map(read_object, price_texts):
        field_types = [
            (name, JSON_TYPES.get(type(value), "null"))
            for name, value in (document or {}).items()
        ]
        expected.update([("", "malformed")] if document is None else field_types)
    drift = schema_drift(
        make_dataframe(
            spark, MESSAGES, [make_message(*pair) for pair in enumerate(price_texts)]
        )
    )
    assert {row[:2]: row.messages for row in drift.collect()} == expected
