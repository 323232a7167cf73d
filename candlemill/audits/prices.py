"""Detect bars that pass silver validation but have inconsistent OHLC prices, and suggest repairs where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from candlemill.functions.rounding import MICROS_SCALE
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS

PRICE_VIOLATIONS = {
    "high_below_low": "high < low",
    "open_outside": "open < low OR open > high",
    "close_outside": "close < low OR close > high",
    "non_positive_price": "least(open, high, low) <= 0",
}

_ANY_PRICE_VIOLATION = " OR ".join(PRICE_VIOLATIONS.values())


def violated_price_rules() -> Column:
    """Return an array of the names of the price consistency rules that a bar violates."""
    return array_compact(
        array(
            *[
                when(expr(condition), rule)
                for rule, condition in PRICE_VIOLATIONS.items()
            ]
        )
    )


def impossible_bars(bars: DataFrame) -> DataFrame:
    """Return one row per silver bar and violated price consistency rule."""
    return bars.filter(_ANY_PRICE_VIOLATION).select(
        *BAR_KEY, explode(violated_price_rules()).alias("rule"), *PRICE_COLUMNS
    )


def repairs(bars: DataFrame) -> DataFrame:
    """Return inconsistent bars that can be fixed by swapping high and low or shifting a decimal point by one place.

    The output contains the repaired prices, and `changed` lists the modified columns. Nothing is written back.
    """
    low = least("low", "high")
    high = greatest("low", "high")

    def rescale_to_range(price: Column) -> Column:
        candidates = [
            price,
            F.round(price / 10, MICROS_SCALE),
            F.round(price * 10, MICROS_SCALE),
        ]
        return coalesce(
            *[when(candidate.between(low, high), candidate) for candidate in candidates]
        )

    repaired = {
        "open": rescale_to_range(col("open")),
        "high": high,
        "low": low,
        "close": rescale_to_range(col("close")),
    }
    changed_cols = concat_ws(
        ",", *[when(col(name) != col("sent")[name], name) for name in PRICE_COLUMNS]
    )
    return (
        bars.filter(_ANY_PRICE_VIOLATION)
        .withColumns({"sent": struct(*PRICE_COLUMNS), **repaired})
        .filter(f"NOT ({_ANY_PRICE_VIOLATION})")
        .select(*BAR_KEY, changed_cols.alias("changed"), *PRICE_COLUMNS)
    )
