"""Bronze ingestion audits: row counts per layer, column profiles and bar revision history."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    inline,
    lit,
    struct,
    when,
)

from candlemill.functions.periods import month_key, month_start, utc_day
from candlemill.functions.text import is_finite
from candlemill.operators.groups import OrderedGroups
from candlemill.operators.silver import arrival_order, valid_bars
from candlemill.schemas import (
    ARRIVAL_COLUMNS,
    BAR_KEY,
    DOUBLE,
    LONG,
    PRICE_FIELDS,
    TEXT,
    OHLCV_COLUMNS,
)

LATE_AFTER_DAYS = 1


def layer_sizes(stages: Mapping[str, DataFrame], bronze: DataFrame) -> DataFrame:
    """Return row counts for each named stage and bronze, plus the valid, silver and gold counts derived from bronze.

    The derived counts are computed in a single pass, using a bitmask of days with a bar per symbol and month.
    """
    stage_counts = [
        df.agg(lit(layer).alias("layer"), count("*").alias("row_count"))
        for layer, df in {**stages, "bronze": bronze}.items()
    ]
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("date"))
    monthly = (
        valid_bars(bronze)
        .groupBy("symbol", month_start(col("date")))
        .agg(count("*").alias("messages"), bit_count(bit_or(day_bit)).alias("bars"))
    )
    derived = monthly.agg(
        F.sum("messages").alias("valid"),
        F.sum("bars").alias("silver"),
        count("*").alias("gold"),
    )
    return reduce(
        DataFrame.union,
        [*stage_counts, derived.fillna(0).unpivot([], None, "layer", "row_count")],
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each message field by landing month: null, non-finite and exact distinct counts, plus min and max."""
    value_types = {"text": TEXT, "real": DOUBLE, "whole": LONG}

    def to_field_struct(name: str) -> Column:
        field_type = PRICE_FIELDS[name].dataType
        values = [
            (col(name) if dtype == field_type else lit(None).cast(dtype)).alias(alias)
            for alias, dtype in value_types.items()
        ]
        return struct(lit(name).alias("field"), *values)

    month = month_start(utc_day(col("kafka_timestamp"))).alias("month")
    unpivoted = bronze.select(month, *PRICE_FIELDS.names).select(
        "month", inline(array(*map(to_field_struct, PRICE_FIELDS.names)))
    )
    value_counts = unpivoted.groupBy("month", "field", *value_types).count()

    is_null = col("text").isNull() & col("real").isNull() & col("whole").isNull()
    is_non_finite = col("real").isNotNull() & ~is_finite(col("real"))
    numeric_value = when(~is_non_finite, coalesce("real", col("whole").cast("double")))
    return value_counts.groupBy(
        month_key(col("month")).alias("landing_month"), "field"
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") * is_null.cast("long")).alias("null_count"),
        F.sum(col("count") * is_non_finite.cast("long")).alias("non_finite"),
        count_if(~is_null & ~is_non_finite).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def landing_profile(bronze: DataFrame) -> DataFrame:
    """Count new bars, duplicates, corrections and late-arriving bars among each UTC day's valid messages."""
    previous_ohlcv = col("previous")
    ohlcv = col("figures")
    lag_days = when(previous_ohlcv.isNull(), datediff("landing_day", "date"))
    return (
        _group_messages_by_bar(bronze)
        .rows()
        .withColumn("landing_day", utc_day(col("kafka_timestamp")))
        .groupBy("landing_day")
        .agg(
            count_if(previous_ohlcv.isNull()).alias("new_bars"),
            count_if(previous_ohlcv == ohlcv).alias("repeats"),
            count_if(previous_ohlcv != ohlcv).alias("corrections"),
            count_if(lag_days > LATE_AFTER_DAYS).alias("late_bars"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def revision_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar. Consecutive messages with identical OHLCV values form one version."""
    is_new_version = ~col("previous").eqNullSafe(col("figures"))
    versioned = (
        _group_messages_by_bar(bronze)
        .with_running_sum("number", is_new_version.cast("int"))
        .rows()
    )
    # Emit each message for its own version. A correction emits a second row to end the previous version.
    is_end_marker = col("ends")
    end_flags = when(col("previous") != col("figures"), lit([False, True])).otherwise(
        lit([False])
    )
    version = (col("number") - is_end_marker.cast("int")).cast("int")
    return (
        versioned.withColumn("ends", explode(end_flags))
        .groupBy(*BAR_KEY, version.alias("version"))
        .agg(
            *[
                F.max(when(~is_end_marker, col("figures")[name])).alias(name)
                for name in OHLCV_COLUMNS
            ],
            count_if(~is_end_marker).alias("messages"),
            F.min(when(~is_end_marker, col("kafka_timestamp"))).alias("valid_from"),
            F.min(when(is_end_marker, col("kafka_timestamp"))).alias("valid_to"),
        )
    )


def closes_as_known(bronze: DataFrame) -> DataFrame:
    """Return each symbol's latest close as of the end of every UTC day on which it received a valid message.

    Backtesting on silver introduces look-ahead bias from late-arriving bars and corrections. This returns the
    point-in-time close alongside the `final_close` of the same bar.
    """
    message = struct("date", *arrival_order(bronze), "close").alias("message")
    messages = valid_bars(bronze).select(
        *BAR_KEY, utc_day(col("kafka_timestamp")).alias("known_on"), message
    )
    # A single pass yields one row per landing day and one per bar, so the number of days bounds each window partition.
    grouped = messages.groupingSets(
        [["symbol", "known_on"], BAR_KEY], *BAR_KEY, "known_on"
    )
    is_bar = col("date").isNotNull()
    latest = col("latest")
    running_latest = F.max(when(~is_bar, latest)).over(
        Window.partitionBy("symbol").orderBy("known_on")
    )
    final_close = F.max(when(is_bar, latest["close"])).over(
        Window.partitionBy("symbol", "newest.date")
    )
    return (
        grouped.agg(F.max("message").alias("latest"))
        .withColumn("newest", when(is_bar, latest).otherwise(running_latest))
        .withColumn("final_close", final_close)
        .filter(~is_bar)
        .select("symbol", "known_on", "newest.date", "newest.close", "final_close")
    )


def _group_messages_by_bar(bronze: DataFrame) -> OrderedGroups:
    """Group valid messages by bar in arrival order, with current (`figures`) and lagged (`previous`) OHLCV values."""
    messages = valid_bars(bronze).select(
        *BAR_KEY, *ARRIVAL_COLUMNS, struct(*OHLCV_COLUMNS).alias("figures")
    )
    return OrderedGroups.of(messages, BAR_KEY, ARRIVAL_COLUMNS).with_previous(
        "previous", col("figures")
    )
