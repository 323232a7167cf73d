"""Parse dates and numbers from untrusted text. Invalid input yields null instead of raising an error.

Spark's casts are more lenient than the feed's rules (they accept `2024` as a date and `1.5d` as a number),
so input is validated with a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

_DATE = r"\A *(?!0000)\d{4}-\d\d?-\d\d?(?:\z|[ T])"
_NUMBER = r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|[+-]?inf(?:inity)?)) *+\z"
_UTC_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\+00:00\z"
_EXACT_INTEGER_LIMIT = 2.0**53
_LONG_LIMIT = 2.0**63


def is_blank(text: Column) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not considered blank."""
    return text.isNull() | (text == "")


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above positive infinity."""
    return F.abs(number) < float("inf")


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-M-d` date, ignoring surrounding spaces and any suffix after a space or `T`."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a double from decimal text with optional sign and exponent, or case-insensitive `nan`/`inf`/`infinity`."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def number_text(number: Column) -> Column:
    """Format a double so that it round-trips exactly, avoiding scientific notation (`3.0E7`) for exact integers."""
    long_value = number.try_cast("long")
    use_plain_notation = (long_value == number) & F.abs(number).between(
        1, _EXACT_INTEGER_LIMIT
    )
    return when(
        use_plain_notation, concat(long_value.cast("string"), lit(".0"))
    ).otherwise(number.cast("string"))


def parse_utc_instant(text: Column) -> Column:
    """Parse a UTC timestamp in the publisher's exact format, with optional fractional seconds."""
    return when(text.rlike(_UTC_INSTANT), text.try_cast("timestamp"))


def whole_volume(number: Column) -> Column:
    """Truncate a double toward zero to a long, returning null if it is non-finite or overflows 64 bits."""
    return when(
        (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.try_cast("long")
    )
