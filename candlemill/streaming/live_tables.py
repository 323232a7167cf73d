"""Tables updated incrementally from the price topic.

Corrections and backfills can arrive arbitrarily late, so no watermark could safely evict a bar from a state
store. The stored tables serve as the state instead. Each batch is deduplicated by bar key and merged by arrival
order, so the merge is idempotent and independent of batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag

from candlemill.functions.periods import resolve_run_time
from candlemill.lake import silver_table
from candlemill.operators.gold import recompute_affected_metrics
from candlemill.operators.messages import decode_prices
from candlemill.operators.ordering import keep_latest
from candlemill.operators.silver import deduplicate_bars, silver_rows, valid_bars
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    LONG,
    METRICS,
    MONTH_KEY,
    SILVER,
    TEXT,
    columns,
)
from candlemill.sources.frames import cached
from candlemill.sources.snapshots import MonthlyTable, Table
from candlemill.streaming.consumer import Consumer

LIVE_GOLD = columns(columns(symbol=TEXT, month=TEXT, bars=LONG), METRICS)
RECENT_BARS = columns(
    **{
        name: SILVER[name].dataType
        for name in [*BAR_KEY, "close", "volume", *ARRIVAL_COLUMNS]
    }
)


def maintain_silver(messages: DataFrame, consumer: Consumer) -> DataFrame:
    """Upsert every valid message into a silver table, writing only the bars that a batch changes."""
    silver = silver_table(messages.sparkSession, consumer.path("silver"))

    def upsert_batch(batch: DataFrame, _: str) -> None:
        with cached(silver_rows(decode_prices(batch), resolve_run_time())) as updates:
            silver.upsert(updates, newest=ARRIVAL_COLUMNS)

    consumer.each_batch(messages, upsert_batch)
    return silver.read()


def maintain_gold(messages: DataFrame, consumer: Consumer) -> DataFrame:
    """Update a silver table as `maintain_silver` does, and recompute the monthly metrics that each batch affects."""
    spark = messages.sparkSession
    silver = silver_table(spark, consumer.path("silver"))
    gold = MonthlyTable(
        spark, consumer.path("gold"), LIVE_GOLD, MONTH_KEY, "trade_month", col("month")
    )

    def upsert_batch(batch: DataFrame, _: str) -> None:
        with cached(silver_rows(decode_prices(batch), resolve_run_time())) as updates:
            bars = silver.upsert(updates, newest=ARRIVAL_COLUMNS).after
            with cached(recompute_affected_metrics(bars, updates)) as monthly_metrics:
                gold.upsert(monthly_metrics)

    consumer.each_batch(messages, upsert_batch)
    return gold.read()


def maintain_quote_board(messages: DataFrame, consumer: Consumer) -> DataFrame:
    """Store the two latest bars per symbol, and return each symbol's latest quote with its daily return."""
    recent_bars = Table(
        messages.sparkSession, consumer.path("recent_bars"), RECENT_BARS
    )

    def upsert_batch(batch: DataFrame, _: str) -> None:
        combined = (
            valid_bars(decode_prices(batch))
            .select(RECENT_BARS.names)
            .unionByName(recent_bars.read())
        )
        recent_bars.replace(
            keep_latest(deduplicate_bars(combined), ["symbol"], ["date"], count=2)
        )

    consumer.each_batch(messages, upsert_batch)
    return build_quote_board(recent_bars.read())


def build_quote_board(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol with the previous date, previous close and daily return."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    lag_cols = {
        f"previous_{name}": lag(name).over(symbol_window) for name in ("date", "close")
    }
    latest_bars = keep_latest(
        bars.select(*BAR_KEY, "close", "volume").withColumns(lag_cols),
        ["symbol"],
        ["date"],
    )
    return latest_bars.withColumn(
        "day_return", col("close") / col("previous_close") - 1
    )
