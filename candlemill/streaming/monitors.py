"""Append-only views of the price and dead-letter topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, try_divide, when

from candlemill.operators.messages import decode_dead_letters, decode_prices
from candlemill.operators.silver import valid_bars
from candlemill.schemas import BAR_KEY, DATE, POSITION_COLUMNS, TEXT, TIMESTAMP, columns
from candlemill.sources.batches import BatchFolder
from candlemill.streaming.consumer import Consumer

ALERT_ABOVE, ALERT_BELOW = 1.05, 0.95

ALERTS = columns(symbol=TEXT, date=DATE, direction=TEXT, raised_at=TIMESTAMP)


def monitor_prices(messages: DataFrame, consumer: Consumer) -> DataFrame:
    """Emit the symbol, close and volume of every price message, as published."""
    fields = ["symbol", "close", "volume"]
    return consumer.append(
        decode_prices(messages, fields).select(*POSITION_COLUMNS, *fields), "prices"
    )


def monitor_dead_letters(dead_letters: DataFrame, consumer: Consumer) -> DataFrame:
    """Emit the symbol and rejection reason of every dead letter."""
    return consumer.append(
        decode_dead_letters(dead_letters).select("msg_offset", "symbol", "error"),
        "rejections",
    )


def alert_on_moves(
    messages: DataFrame,
    consumer: Consumer,
    upper_threshold: float = ALERT_ABOVE,
    lower_threshold: float = ALERT_BELOW,
) -> DataFrame:
    """Emit one alert per symbol, day and direction when a valid message's close/open ratio crosses a threshold.

    A bar can be resent arbitrarily late, so each alert keeps one state row indefinitely. Streaming
    `dropDuplicates` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines
    them map-side. An alert is new when its first and latest triggers fall in the same batch.
    """
    price_ratio = try_divide(col("close"), col("open"))
    direction = when(price_ratio > upper_threshold, "up").when(
        price_ratio < lower_threshold, "down"
    )
    triggered = (
        valid_bars(decode_prices(messages))
        .filter((col("open") > 0) & direction.isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy(*BAR_KEY, direction.alias("direction"))
        .agg(
            F.min("batch_time").alias("raised_at"),
            F.max("batch_time").alias("triggered_at"),
        )
    )
    alerts = BatchFolder(messages.sparkSession, consumer.path("alerts"), ALERTS)
    consumer.each_batch(
        triggered.filter("raised_at = triggered_at"), alerts.append, mode="update"
    )
    return alerts.read()
