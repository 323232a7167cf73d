"""Event-time window aggregations of topic traffic.

There is no watermark, because late messages must be counted in their original window. State still stays
small: messages are partially aggregated before the shuffle, and the number of windows grows with the time
range rather than message volume. Each batch overwrites the result table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    length,
    lit,
    unix_micros,
    window,
)

from candlemill.operators.messages import decode_prices
from candlemill.sources.frames import empty_frame
from candlemill.sources.snapshots import Table
from candlemill.streaming.consumer import Consumer

ALERT_MIN_FAILED = 5
ALERT_RATE_DENOMINATOR = 10
SESSION_GAP_MINUTES = 30


def track_partition_load(messages: DataFrame, consumer: Consumer) -> DataFrame:
    """Count messages, bytes and messages without a symbol per partition in ten-minute windows."""
    partition_load = (
        decode_prices(messages, ["symbol"])
        .groupBy(
            window("kafka_timestamp", "10 minutes")["start"].alias("window_start"),
            "msg_partition",
        )
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
            count_if(col("symbol").isNull()).alias("without_symbol"),
        )
    )
    return _maintain_result_table(partition_load, consumer, "partition_load")


def track_reject_rate(
    messages: DataFrame, dead_letters: DataFrame, consumer: Consumer
) -> DataFrame:
    """Compute the reject rate in one-hour sliding windows, alerting when both the reject count and rate are high."""
    rejected = col("rejected")
    sent = col("sent")
    failed = col("failed")
    rates = (
        messages.select("kafka_timestamp", lit(False).alias("rejected"))
        .union(dead_letters.select("kafka_timestamp", lit(True)))
        .groupBy(
            window("kafka_timestamp", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(count_if(~rejected).alias("sent"), count_if(rejected).alias("failed"))
        .withColumn("reject_rate", failed / (sent + failed))
        .withColumn(
            "alert",
            (failed >= ALERT_MIN_FAILED)
            & (failed * ALERT_RATE_DENOMINATOR > sent + failed),
        )
    )
    return _maintain_result_table(rates, consumer, "reject_rate")


def track_publish_runs(
    messages: DataFrame, consumer: Consumer, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each partition's messages; a gap longer than `gap_minutes` ends a session.

    A session window would send all of a partition's messages through one task. Instead, they are pre-aggregated
    in tumbling windows of the gap length, which cannot span two sessions, and those aggregates are merged.
    """
    spans = messages.groupBy(
        "msg_partition", window("kafka_timestamp", f"{gap_minutes} minutes")
    ).agg(
        F.min("kafka_timestamp").alias("first_message"),
        F.max("kafka_timestamp").alias("last_message"),
        count("*").alias("messages"),
    )
    return _maintain_result_table(
        spans,
        consumer,
        "publish_runs",
        lambda batch: _sessionize_spans(batch, gap_minutes),
    )


def _sessionize_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    partition_window = Window.partitionBy("msg_partition").orderBy("first_message")
    gap_us = unix_micros("first_message") - unix_micros(
        lag("last_message").over(partition_window)
    )
    return (
        spans.withColumn("starts_run", gap_us > gap_minutes * 60_000_000)
        .withColumn("run", count_if("starts_run").over(partition_window))
        .groupBy("msg_partition", "run")
        .agg(
            F.min("first_message").alias("first_message"),
            F.max("last_message").alias("last_message"),
            F.sum("messages").alias("messages"),
        )
        .drop("run")
    )


def _maintain_result_table(
    agg_df: DataFrame,
    consumer: Consumer,
    name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    spark = agg_df.sparkSession
    table = Table(
        spark, consumer.path(name), transform(empty_frame(spark, agg_df.schema)).schema
    )
    consumer.each_batch(
        agg_df, lambda batch, _: table.replace(transform(batch)), mode="complete"
    )
    return table.read()
