"""Transform bronze messages into clean bars: one typed row per symbol and day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, when

from candlemill.functions.binding import evaluate_once
from candlemill.functions.rounding import round_cents
from candlemill.functions.text import parse_date
from candlemill.operators.ordering import keep_latest
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    BRONZE,
    GENERATION,
    PRICE_FIELDS,
    PRICE_COLUMNS,
    SILVER,
    OHLCV_COLUMNS,
)

# Higher than any real share price. Keeping prices below it lets the metrics be summed exactly.
PRICE_LIMIT = 1e11

_POSITIVE = "close > 0 AND volume > 0"
_IN_RANGE = f"greatest(abs(open), abs(high), abs(low), abs(close)) < {PRICE_LIMIT}D"
_DAILY_CHANGES = {"daily_range": "high - low", "price_change": "close - open"}


def drop_incomplete(bronze_df: DataFrame) -> DataFrame:
    """Drop messages with a null or NaN in any field."""
    return bronze_df.dropna(subset=PRICE_FIELDS.names)


def keep_tradable(bronze_df: DataFrame) -> DataFrame:
    """Keep messages with a positive close and volume whose prices are all within the limit."""
    return bronze_df.filter(f"{_POSITIVE} AND {_IN_RANGE}")


def parse_trade_date(df: DataFrame) -> DataFrame:
    """Parse the `date` string column, dropping rows where parsing fails."""
    return df.withColumn("date", evaluate_once(parse_date(col("date")))).filter(
        "date IS NOT NULL"
    )


def valid_bars(bronze_df: DataFrame) -> DataFrame:
    """Return the valid messages with a parsed date, without deduplicating."""
    return parse_trade_date(keep_tradable(drop_incomplete(bronze_df)))


def rejection_reason() -> Column:
    """Return the first reason `valid_bars` rejects a message, or null if the message is valid."""
    missing_checks = [f"{name} IS NULL" for name in PRICE_FIELDS.names] + [
        f"isnan({name})" for name in PRICE_COLUMNS
    ]
    return (
        when(F.expr(" OR ".join(missing_checks)), "incomplete")
        .when(parse_date(col("date")).isNull(), "bad_date")
        .when(~F.expr(_IN_RANGE), "out_of_range")
        .when(~F.expr(_POSITIVE), "non_positive")
    )


def arrival_order(messages_df: DataFrame) -> list[str]:
    """Return the columns that sort messages by arrival, with `generation` as the tiebreaker if present."""
    return (
        [*ARRIVAL_COLUMNS, GENERATION]
        if GENERATION in messages_df.columns
        else ARRIVAL_COLUMNS
    )


def deduplicate_bars(valid_df: DataFrame) -> DataFrame:
    """Keep the latest message per symbol and day, according to `arrival_order`."""
    return keep_latest(valid_df, BAR_KEY, arrival_order(valid_df))


def with_daily_changes(bars_df: DataFrame) -> DataFrame:
    """Add the daily range and open-to-close change, rounded to two decimal places."""
    return bars_df.withColumns(
        {name: F.expr(round_cents(expr)) for name, expr in _DAILY_CHANGES.items()}
    )


def clean_bars(bronze_df: DataFrame) -> DataFrame:
    """Return one bar per symbol and day. Validation runs first, so an invalid duplicate never replaces a valid bar."""
    return with_daily_changes(deduplicate_bars(valid_bars(bronze_df)))


def silver_rows(bronze_df: DataFrame, now: datetime) -> DataFrame:
    """Return clean bars in the silver schema, keeping the arrival columns for comparison in later merges."""
    return (
        clean_bars(bronze_df).withColumn("ingested_at", lit(now)).select(SILVER.names)
    )


def merge_outcomes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each source bar's merge action (`insert`, `update`, `same` or `stale`) and post-merge values."""

    def pack_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *BAR_KEY,
            struct(*OHLCV_COLUMNS).alias(name),
            struct(*ARRIVAL_COLUMNS).alias(f"{name}_arrival"),
        )

    old, new = col("old"), col("new")
    is_stale = col("old_arrival") > col("new_arrival")
    action = (
        when(old.isNull(), "insert")
        .when(is_stale, "stale")
        .when(old == new, "same")
        .otherwise("update")
    )
    joined_df = pack_join_side(source_df, "new").join(
        pack_join_side(target_df, "old"), BAR_KEY, "left"
    )
    merged_df = joined_df.withColumns(
        {
            "action": action,
            "old_close": old["close"],
            "kept": when(is_stale, old).otherwise(new),
        }
    )
    return merged_df.select(*BAR_KEY, "action", "old_close", "kept.*")


def find_quarantined_rows(bronze_df: DataFrame) -> DataFrame:
    """Return one row per rejected or superseded message, with the first applicable `reason` and its `copies` count."""
    fields = first(struct(*PRICE_FIELDS.names)).alias("fields")
    copy_count = count("*").alias("copies")
    messages_df = (
        bronze_df.groupBy(*ARRIVAL_COLUMNS)
        .agg(fields, copy_count)
        .select("fields.*", *ARRIVAL_COLUMNS, "copies")
    )
    # Force a sort-merge join: this side has nearly as many rows as the messages, so it must never be broadcast.
    latest_df = (
        deduplicate_bars(valid_bars(bronze_df)).select(ARRIVAL_COLUMNS).hint("merge")
    )
    reason = coalesce(rejection_reason(), lit("superseded"))
    return messages_df.join(latest_df, ARRIVAL_COLUMNS, "left_anti").select(
        *BRONZE.names, reason.alias("reason"), "copies"
    )
