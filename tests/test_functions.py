"""Test column functions against plain Python reference results. All malformed inputs are synthetic."""

import csv
import itertools
import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, expr, unix_micros

from candlemill.functions.csv_text import has_unclosed_quote, split_cells, split_lines
from candlemill.functions.json_text import get_member_types, parse_members, parse_record
from candlemill.functions.periods import month_key, utc_day
from candlemill.functions.rounding import (
    exact_sum,
    round_cents,
    rounded_quotient,
    to_units,
)
from candlemill.functions.text import (
    number_text,
    parse_date,
    parse_number,
    parse_utc_instant,
    whole_volume,
)
from candlemill.schemas import DOUBLE, LONG, TEXT, columns
from tests.building import make_dataframe

NAN, INF = float("nan"), float("inf")


def assert_function_outputs(spark, column_fn, input_type: str, cases: dict) -> None:
    rows = (
        make_dataframe(spark, f"value {input_type}", [(value,) for value in cases])
        .select(column_fn(col("value")))
        .collect()
    )
    actual = {
        value: repr(tuple(row[0]) if isinstance(row[0], tuple) else row[0])
        for value, row in zip(cases, rows)
    }
    assert actual == {value: repr(expected) for value, expected in cases.items()}


def test_parse_date(spark):
    expected = date(2024, 5, 7)
    valid = [
        "2024-05-07",
        "2024-5-7",
        "  2024-05-7  ",
        "2024-05-07T",
        "2024-05-07 any\ntext",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-05",
        "2023-02-29",
        "05/07/2024",
        "+2024-05-07",
        "2024-05-07\n",
        "2024-05-071",
    ]
    assert_function_outputs(
        spark,
        parse_date,
        "string",
        dict.fromkeys(valid, expected) | dict.fromkeys(invalid),
    )


def test_parse_number(spark):
    valid = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E+2": -100.0,
        "1e999": INF,
        "nAn": NAN,
        "-Infinity": -INF,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1.5d",
        "1f",
        "0x1p3",
        "1_000",
        "1,5",
        "1e",
        "-nan",
        "infinit",
        "1\n",
        "\u0661",
    ]
    assert_function_outputs(
        spark, parse_number, "string", valid | dict.fromkeys(invalid)
    )


def test_number_text_formats_doubles(spark):
    cases = {
        3e7: "30000000.0",
        -12.0: "-12.0",
        1.25: "1.25",
        -0.0: "-0.0",
        1e30: "1.0E30",
        NAN: "NaN",
        None: None,
    }
    assert_function_outputs(spark, number_text, "double", cases)


def test_whole_volume_truncates_and_returns_null_on_overflow(spark):
    in_range = {12.9: 12, -12.9: -12, 0.9: 0, -(2.0**63): -(2**63), 2.0**62: 2**62}
    assert_function_outputs(
        spark,
        whole_volume,
        "double",
        in_range | dict.fromkeys([2.0**63, -1e19, INF, NAN, None]),
    )


def test_parse_utc_instant(spark):
    valid = {
        "1970-01-01T00:00:01+00:00": 1_000_000,
        "1970-01-01T00:00:00.25+00:00": 250_000,
    }
    invalid = [
        "1970-01-01T00:00:01Z",
        "1970-01-01T24:00:00+00:00",
        "1970-01-01T00:00:00.1234567+00:00",
        "unset",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_function_outputs(
        spark, lambda text: unix_micros(parse_utc_instant(text)), "string", cases
    )


def test_calendar_keys_are_in_utc(spark):
    year_end_timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert_function_outputs(
        spark, utc_day, "timestamp", {ts: ts.date() for ts in year_end_timestamps}
    )
    assert_function_outputs(
        spark,
        month_key,
        "date",
        {date(2024, 1, 31): "2024-01", date(987, 6, 5): "0987-06"},
    )


def reference_scaled_integer(value: float, places: int) -> int:
    return int(Decimal(repr(value)).scaleb(places).quantize(Decimal(1), ROUND_HALF_UP))


@pytest.mark.parametrize("places", [2, 6])
def test_rounding_at_and_near_ties(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(10 ** rng.randrange(1, 14)) + 0.5) / 10**places
        for _ in range(2000)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, INF)
    ]
    values = [
        sign * value
        for value in [0.0, 1.005, 5e-324, 98765432109.8765, *ties, *near_ties]
        for sign in (1, -1)
    ]
    cases = {value: reference_scaled_integer(value, places) for value in values}
    assert_function_outputs(
        spark, lambda _: expr(to_units("value", places)), "double", cases
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.floats(-2e11, 2e11), min_size=50))
def test_round_cents_matches_decimal_rounding(spark, values):
    cases = {value: reference_scaled_integer(value, 2) / 100 for value in values}
    assert_function_outputs(
        spark, lambda _: expr(round_cents("value")), "double", cases
    )


def test_means_are_exact_beyond_64_bits(spark):
    groups = {
        "up": [1, 2],
        "down": [-1, -2],
        "third": [0, 0, 1],
        "huge": [2**63 - 1, 2**63 - 2],
    }
    df = make_dataframe(
        spark,
        "name string, value long",
        [(name, value) for name in groups for value in groups[name]],
    )
    means = df.groupBy("name").agg(
        expr(rounded_quotient(exact_sum("value"), "count(*)"))
    )
    assert dict(means.collect()) == {"up": 2, "down": -2, "third": 0, "huge": 2**63 - 1}


def test_parse_record_keeps_fields_matching_schema(spark):
    cases = {
        '{"s": "a", "d": 1, "n": 2, "other": [3]}': ("a", 1.0, 2),
        '{"s": {"x": [1]}, "d": NaN, "n": 2.0}': ('{"x":[1]}', NAN, None),
        '{"s": true, "d": "NaN", "n": "2"}': ("true", None, None),
        '{"s": "NaN", "d" : "-Infinity", "n": 1e3}': ("NaN", None, None),
        '{"S": "a", "d": -Infinity, "n": 9223372036854775808}': (None, -INF, None),
        " {}\n": (None, None, None),
    }
    non_objects = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        '{"s": "a',
        "{'s': 'a'}",
        '{"s": 1,}',
    ]
    schema = columns(s=TEXT, d=DOUBLE, n=LONG)
    assert_function_outputs(
        spark,
        lambda text: parse_record(text, schema),
        "string",
        cases | dict.fromkeys(non_objects),
    )


def test_parse_record_handles_adversarial_input_and_preserves_nested_json(spark):
    cases = {
        '{"s": {"d": "NaN"}}': ('{"d":"NaN"}', None, None),
        '{"s": {"s": NaN, "x": [1.50, -Infinity]}, "n": -7}': (
            '{"s":NaN,"x":[1.50,-Infinity]}',
            None,
            -7,
        ),
        '{"s": 1.50, "d": 1e400}': ("1.50", INF, None),
        '{"s": Infinity, "d": [NaN], "n": NaN}': ("Infinity", None, None),
        r'{"s": "a", "d": "\u004eaN"}': ("a", None, None),
        r'{"s": "\"d\": NaN,", "d": NaN}': ('"d": NaN,', NAN, None),
    }
    injected_sentinels = [
        f'{{"d": 1}},{{"end_of_untrusted_text":"{marker}"}}{suffix}'
        for marker in ("", "x")
        for suffix in ("", "]")
    ]
    invalid_json = [
        f'{{"d": {token}}}' for token in ("-INF", "+Infinity", "INF", "-NaN", "NaNs")
    ] + ["{NaN: 1}", '{"s": 01}']
    schema = columns(s=TEXT, d=DOUBLE, n=LONG)
    assert_function_outputs(
        spark,
        lambda text: parse_record(text, schema),
        "string",
        cases | dict.fromkeys(injected_sentinels + invalid_json),
    )


def test_parse_members_returns_string_map(spark):
    cases = {
        '{"a": 1, "b": NaN, "c": null, "a": "last"}': "{a -> last, b -> NaN, c -> null}",
        "{}": "{}",
        "[]": None,
    }
    assert_function_outputs(
        spark, lambda text: parse_members(text).cast("string"), "string", cases
    )


def test_get_member_types(spark):
    long_text = '"' + '\\"' * 100_000 + '"'
    values_by_type = {
        "string": ['"1"', '""', '"{"', '"\\\\"', long_text],
        "integer": ["-0", "123456789012345678901234567890"],
        "float": ["1.0", "1e2", "NaN", "-Infinity"],
        "boolean": ["true", "false"],
        "null": ["null"],
        "object": ['{"inner": 1}'],
        "array": ["[]"],
    }
    cases = {
        f'{{"k": 0, "k": {value}}}': f"[{{k, {json_type}}}]"
        for json_type in values_by_type
        for value in values_by_type[json_type]
    }
    assert_function_outputs(
        spark, lambda text: get_member_types(text).cast("string"), "string", cases
    )


def test_split_lines(spark):
    assert_function_outputs(
        spark,
        split_lines,
        "string",
        {"a\r\n\nb\rc\n \n": ["a", "b\rc", " "], "": [], None: None},
    )


def test_csv_parsing_matches_python_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in itertools.product('a," ', repeat=size)
    ]
    assert_function_outputs(
        spark, split_cells, "string", {line: next(csv.reader([line])) for line in lines}
    )
    unclosed_quote_cases = {
        line: len(list(csv.reader([line + "\n", "next"]))) == 1 for line in lines
    }
    assert_function_outputs(spark, has_unclosed_quote, "string", unclosed_quote_cases)
