"""Streaming queries over the two topics. Each reads its input from the beginning, stops, and returns its final result."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.inputs import create_consumer
from candlemill.schemas import BAR_KEY, OHLCV_COLUMNS
from candlemill.sources.tables import stream_documents, stream_table
from candlemill.streaming import live_tables, monitors, recovery, traffic


def stream_price_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbol, close and volume of each price message."""
    return monitors.monitor_prices(
        _stream_prices(spark, folder), create_consumer(spark)
    )


def stream_dlq_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbol and rejection reason of each dead letter."""
    return monitors.monitor_dead_letters(
        _stream_dead_letters(spark, folder), create_consumer(spark)
    )


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per symbol, date and direction when the close differs from the open by more than 5%."""
    return monitors.alert_on_moves(
        _stream_prices(spark, folder), create_consumer(spark)
    ).drop("raised_at")


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bars into a silver table directly from the price topic."""
    silver_df = live_tables.maintain_silver(
        _stream_prices(spark, folder), create_consumer(spark)
    )
    return silver_df.select(
        *BAR_KEY, *OHLCV_COLUMNS, "kafka_timestamp", "daily_range", "price_change"
    )


def stream_gold_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly metrics directly from the price topic."""
    return live_tables.maintain_gold(
        _stream_prices(spark, folder), create_consumer(spark)
    )


def stream_latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest close and its change from the previous day."""
    return live_tables.maintain_quote_board(
        _stream_prices(spark, folder), create_consumer(spark)
    )


def stream_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price topic's traffic per partition in ten-minute windows."""
    return traffic.track_partition_load(
        _stream_prices(spark, folder), create_consumer(spark)
    )


def stream_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejection rate over one-hour sliding windows, with alerts."""
    prices_df = stream_table(spark, folder, "price_messages")
    dead_letters_df = stream_table(spark, folder, "dead_letters")
    return traffic.track_reject_rate(prices_df, dead_letters_df, create_consumer(spark))


def stream_publish_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Identify publisher runs by sessionizing the messages on each partition."""
    return traffic.track_publish_runs(
        stream_table(spark, folder, "price_messages"), create_consumer(spark)
    )


def stream_dlq_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each dead letter to the first valid message for the same bar in the following three days."""
    return recovery.track_recoveries(
        _stream_prices(spark, folder),
        _stream_dead_letters(spark, folder),
        create_consumer(spark),
    )


def _stream_prices(spark: SparkSession, folder: str) -> DataFrame:
    return stream_documents(spark, folder, "price_messages")


def _stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return stream_documents(spark, folder, "dead_letters")
