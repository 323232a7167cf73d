"""Checks on the price topic: consumer lag, offset gaps, partition routing and schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    length,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from candlemill.functions.json_text import get_member_types, decode_utf8
from candlemill.operators.groups import OrderedGroups
from candlemill.operators.messages import decode_prices, decode_prices_leniently
from candlemill.operators.silver import rejection_reason, valid_bars
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    POSITION_COLUMNS,
    PRICE_FIELDS,
    OHLCV_COLUMNS,
)
from candlemill.sources.scratch import materialize

# Right-shift amounts that group offsets into progressively larger blocks for gap detection.
_BLOCK_BITS = (12, 32)


def landing_backlog(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Report the last offset ingested into bronze and the pending backlog for each non-empty partition."""
    # Materialize so Spark has size statistics and broadcasts the offsets instead of shuffling the topic by partition.
    ingested_offsets = materialize(
        bronze.groupBy("msg_partition").agg(F.max("msg_offset").alias("landed_offset"))
    )
    is_pending = expr("landed_offset IS NULL OR msg_offset > landed_offset")
    return (
        messages.join(ingested_offsets, "msg_partition", "left")
        .groupBy("msg_partition", "landed_offset")
        .agg(
            F.max("msg_offset").alias("newest_offset"),
            count_if(is_pending).alias("waiting"),
            coalesce(F.sum(when(is_pending, length("msg_value"))), lit(0)).alias(
                "waiting_bytes"
            ),
            F.min(when(is_pending, col("kafka_timestamp"))).alias("waiting_since"),
        )
    )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive ingested messages in each partition.

    A topic has too few partitions to parallelize well, so gaps are first detected within blocks of offsets.
    Each block is then reduced to its first and last offset, and the search repeats across blocks. Only gaps
    and block boundaries are materialized, and bronze is scanned once.
    """
    message = struct(
        col("msg_offset").alias("offset"), col("kafka_timestamp").alias("time")
    )
    ranges = (
        bronze.select(ARRIVAL_COLUMNS)
        .distinct()
        .select("msg_partition", message.alias("first"), message.alias("last"))
    )
    previous_offset = col("below.offset")
    start_offset = col("first.offset")
    follows_gap = previous_offset < start_offset - 1
    gaps = []
    for block_id in [*[shiftright(start_offset, bits) for bits in _BLOCK_BITS], lit(0)]:
        block_window = Window.partitionBy("msg_partition", "block").orderBy(
            start_offset
        )
        windowed = ranges.withColumn("block", block_id).withColumns(
            {
                "below": lag("last").over(block_window),
                "is_last": lead(start_offset).over(block_window).isNull(),
            }
        )
        boundaries = materialize(
            windowed.filter(follows_gap | previous_offset.isNull() | col("is_last"))
        )
        gaps.append(boundaries.filter(follows_gap))
        ranges = boundaries.groupBy("msg_partition", "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return reduce(DataFrame.unionByName, gaps).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (start_offset - 1).alias("last_missing"),
        (start_offset - 1 - previous_offset).alias("missing"),
        col("below.time").alias("time_before"),
        col("first.time").alias("time_after"),
    )


def routing_audit(bronze: DataFrame) -> DataFrame:
    """Report each symbol's Kafka partition usage and the number of partition switches between consecutive messages."""
    partition = col("msg_partition")
    messages = bronze.filter(col("symbol").isNotNull()).select(
        "symbol", *ARRIVAL_COLUMNS
    )
    ordered = (
        OrderedGroups.of(messages, ["symbol"], ARRIVAL_COLUMNS)
        .with_previous("previous", partition)
        .rows()
    )
    partition_stats = ordered.groupBy("symbol", partition).agg(
        count("*").alias("sent"),
        count_if(col("previous") != partition).alias("switches"),
    )
    return partition_stats.groupBy("symbol").agg(
        F.sum("sent").alias("messages"),
        count("*").cast("int").alias("partitions_used"),
        min_by(partition, struct(-col("sent"), partition)).alias("main_partition"),
        F.sum("switches").alias("switches"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report each field name and JSON type seen on the topic, and whether the expected schema declares the field."""
    malformed_marker = array(
        struct(lit("").alias("member"), lit("malformed").alias("json_type"))
    )
    member_types = coalesce(
        get_member_types(decode_utf8(col("msg_value"))), malformed_marker
    )
    return (
        messages.select("kafka_timestamp", inline(member_types))
        .groupBy("member", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .withColumn("declared", col("member").isin(PRICE_FIELDS.names))
    )


def salvageable_bars(messages: DataFrame) -> DataFrame:
    """Return otherwise valid bars that were rejected for formatting, such as quoted numbers or incorrect casing."""
    rejected = (
        decode_prices(messages)
        .filter(rejection_reason().isNotNull())
        .select(*POSITION_COLUMNS, "msg_value")
    )
    return valid_bars(decode_prices_leniently(rejected)).select(
        *POSITION_COLUMNS, *BAR_KEY, *OHLCV_COLUMNS
    )
