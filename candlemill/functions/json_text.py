"""Strict parsers for untrusted JSON. Input that isn't exactly one JSON object yields null.

The feeds encode non-finite numbers as unquoted `NaN`, `Infinity` and `-Infinity`. Spark can parse these, but enabling
that also accepts other spellings and quoted forms as numbers. It also reformats numbers that are read as strings.
The parser therefore stays strict, and numeric literals are quoted before parsing where necessary.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    transform_values,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from candlemill.functions.arrays import last_places
from candlemill.functions.binding import let
from candlemill.schemas import TEXT, columns

TEXT_MAP = MapType(TEXT, TEXT)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_untrusted_text"
_STRING_MARKER = "s"

_INSIDE_STRING = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"NaN|-?Infinity|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match resumes where the previous one ended and skips whole strings, so numbers inside strings never match.
_NEXT_BARE_NUMBER = (
    rf'\G((?:"{_INSIDE_STRING}"|[^"NI\d-]++)*+)({_NUMBER})(?=\s*+[,}}\]])'
)


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON object into a struct or map whose leaf values are strings."""

    def normalize(raw: Column) -> Column:
        return when(_contains_non_finite(raw), _quote_numbers(raw)).otherwise(raw)

    return _parse_strictly(let(text, normalize), schema)


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse the fields declared in `schema`. A missing or mistyped field is null and doesn't affect the others.

    String fields accept any value as JSON text, preserving number formatting. Numeric fields reject quoted numbers.
    """
    nonce = _generate_nonce()
    string_fields_regex = "|".join(
        field.name for field in schema if field.dataType == TEXT
    )

    def cast_fields(members: Column) -> Column:
        values = [
            _restore_numbers(members[field.name], nonce, field.dataType).alias(
                field.name
            )
            for field in schema
        ]
        return when(members.isNotNull(), struct(*values))

    def parse(raw: Column) -> Column:
        needs_quoting = _contains_non_finite(raw) | raw.rlike(
            rf'"(?:{string_fields_regex})"\s*+:\s*+[-\d\[{{]'
        )
        string_struct = _parse_strictly(
            _quote_numbers(raw, nonce), columns(**dict.fromkeys(schema.names, TEXT))
        )
        return when(needs_quoting, let(string_struct, cast_fields)).otherwise(
            _parse_strictly(raw, schema)
        )

    return let(text, parse)


def parse_members(text: Column) -> Column:
    """Parse top-level members as strings, preserving order and number format. Duplicate keys keep the last value."""
    nonce = _generate_nonce()
    members = _deduplicate_map_keys(
        _parse_strictly(_quote_numbers(text, nonce), TEXT_MAP)
    )
    return transform_values(
        members, lambda _, value: _restore_numbers(value, nonce, TEXT)
    )


def get_member_types(text: Column) -> Column:
    """Return an array of `(member, json_type)` for the top-level members, distinguishing `1`, `1.0` and `"1"`."""
    return transform(
        map_entries(_deduplicate_map_keys(_parse_marked_members(text))),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("member"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def get_string_member(text: Column, name: str) -> Column:
    """Return the top-level member `name` if it is a JSON string, otherwise null."""
    marked_key = _STRING_MARKER + name
    marked_value = parse_object(_mark_strings(text), columns(**{marked_key: TEXT}))[
        marked_key
    ]
    return let(
        marked_value,
        lambda value: when(value.startswith(_STRING_MARKER), substr(value, lit(2))),
    )


def parse_nested_objects(text: Column) -> Column:
    """Return an array of top-level `(key, value)` pairs, with objects parsed as maps and other values set to null."""

    def parse_entry(entry: Column, marked_value: Column) -> Column:
        members = when(
            marked_value.startswith("{"), parse_object(entry["value"], TEXT_MAP)
        )
        return struct(entry["key"].alias("key"), members.alias("value"))

    return zip_with(
        map_entries(parse_object(text, TEXT_MAP)),
        map_values(_parse_marked_members(text)),
        parse_entry,
    )


def _generate_nonce() -> str:
    """Generate a fresh random marker that won't collide with input data."""
    return uuid.uuid4().hex


def _parse_strictly(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one JSON object, rejecting the trailing content that `from_json` would ignore.

    The text is wrapped in an array with a sentinel, so trailing content breaks the array or displaces the sentinel.
    """
    is_struct = isinstance(schema, StructType)
    nonce = _generate_nonce()

    def extract_object(elements: Column) -> Column:
        is_single_object = (size(elements) == 2) & (
            get(elements, 1)[_END_SENTINEL] == nonce
        )
        return when(
            is_single_object,
            elements[0].dropFields(_END_SENTINEL) if is_struct else elements[0],
        )

    element_type = columns(schema, **{_END_SENTINEL: TEXT}) if is_struct else schema
    json_array = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":"{nonce}"}}]'))
    return let(
        from_json(json_array, ArrayType(element_type), _STRICT_JSON_OPTIONS),
        extract_object,
    )


def _quote_numbers(text: Column, nonce: str = "") -> Column:
    return regexp_replace(text, _NEXT_BARE_NUMBER, f'$1"{nonce}$2"')


def _restore_numbers(value: Column, nonce: str, data_type: DataType) -> Column:
    """Undo `_quote_numbers` on a parsed value, restoring its original text or casting it to a numeric type."""
    if data_type == TEXT:
        return regexp_replace(value, f'"?{nonce}([^"]*+)"?', "$1")
    return when(
        value.startswith(nonce), substr(value, lit(len(nonce) + 1)).try_cast(data_type)
    )


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a marker to distinguish it from numbers and objects that are parsed as text."""
    return regexp_replace(text, f'"({_INSIDE_STRING}"?)', f'"{_STRING_MARKER}$1')


def _parse_marked_members(text: Column) -> Column:
    return parse_object(_mark_strings(text), TEXT_MAP)


def _contains_non_finite(text: Column) -> Column:
    return text.contains("NaN") | text.contains("Infinity")


def _json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )


def _deduplicate_map_keys(members: Column) -> Column:
    """Remove the duplicate map keys that `from_json` can produce, keeping the last value for each."""

    def deduplicate(map_col: Column) -> Column:
        def keep_last_entries(entries: Column) -> Column:
            return map_from_entries(
                transform(last_places(entries["key"]), lambda index: entries[index])
            )

        has_unique_keys = size(array_distinct(map_keys(map_col))) == size(map_col)
        return when(has_unique_keys, map_col).otherwise(
            let(map_entries(map_col), keep_last_entries)
        )

    return let(members, deduplicate)
