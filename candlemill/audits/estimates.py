"""Low-cost summary statistics for bronze. Map-side aggregation means only sketches or counts are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_micros,
    xxhash64,
)

from candlemill.functions.periods import month_key, month_start, utc_day
from candlemill.functions.statistics import percentile_estimates
from candlemill.functions.text import parse_utc_instant

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
_SKETCH_BITS = 14
_LATENCY_RANK_ERROR = 0.0005


def distinct_bars(bronze: DataFrame) -> DataFrame:
    """Estimate distinct counts of symbols and (symbol, raw date) pairs per landing month and overall (`all`)."""
    monthly_sketches = (
        bronze.dropna(subset=["symbol", "date"])
        .groupBy(_landing_month())
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "date"), _SKETCH_BITS).alias("bars"),
        )
    )
    labeled = monthly_sketches.withColumn(
        "landing_month", explode(array(month_key(col("month")), lit("all")))
    )
    # Emit the `all` row even when the input is empty.
    default_total = bronze.sparkSession.range(1).select(
        lit("all").alias("landing_month"), lit(0).alias("rows")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("symbols", "bars")
    ]
    grouped = labeled.unionByName(default_total, allowMissingColumns=True).groupBy(
        "landing_month"
    )
    return grouped.agg(F.sum("rows").alias("row_count"), *estimates)


def publish_latency(
    bronze: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate validation-to-publish latency percentiles in microseconds, per landing month and Kafka partition."""
    latency_us = unix_micros("kafka_timestamp") - unix_micros(
        parse_utc_instant(col("processed_at"))
    )
    estimates = percentile_estimates(col("delay"), percents, _LATENCY_RANK_ERROR)
    return (
        bronze.select(_landing_month(), "msg_partition", latency_us.alias("delay"))
        .groupBy("month", "msg_partition")
        .agg(count("delay").alias("row_count"), estimates.alias("estimates"))
        .filter(col("row_count") > 0)
        .select("*", inline("estimates").alias("percent", "delay_us"))
        .select(
            month_key(col("month")).alias("landing_month"),
            "msg_partition",
            "percent",
            "row_count",
            "delay_us",
        )
    )


def heavy_symbols(bronze: DataFrame, one_in: int = 100) -> DataFrame:
    """Find heavy hitters: symbols that account for at least 1 / `one_in` of a landing month's rows.

    A hot key is reduced to one count per task before the shuffle, so exact counts cost no more than a sketch.
    """
    rows_with_symbol = bronze.filter(col("symbol").isNotNull())
    counts = rows_with_symbol.groupBy(_landing_month(), "symbol").agg(
        count("*").alias("estimated_rows")
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = broadcast(
        counts.groupBy("month").agg(F.sum("estimated_rows").alias("month_rows"))
    )
    heavy_hitters = counts.join(monthly_totals, "month").filter(
        col("estimated_rows") * one_in >= col("month_rows")
    )
    return heavy_hitters.select(
        month_key(col("month")).alias("landing_month"),
        "symbol",
        "estimated_rows",
        "month_rows",
    )


def _landing_month() -> Column:
    return month_start(utc_day(col("kafka_timestamp"))).alias("month")
