"""Daily per-symbol analytics: returns, price streaks, stock splits and volume spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    first,
    lit,
    ln,
    max_by,
    min_by,
    product,
    size,
    sort_array,
    try_divide,
    when,
)

from candlemill.analytics.series import preceding, lag_bars, cumulative_window
from candlemill.functions.binding import evaluate_once
from candlemill.functions.statistics import median_of_sorted
from candlemill.schemas import BAR_KEY

SPLIT_RATIOS = (2, 3, 4, 5, 10)
SPLIT_TOLERANCE = 0.08


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute unadjusted close-to-close, overnight and cumulative returns for every bar."""
    close = col("close")
    prev_close = col("previous_close")
    return bars.withColumn("previous_close", lag_bars("close")).select(
        *BAR_KEY,
        datediff("date", lag_bars("date")).alias("gap_days"),
        (close / prev_close - 1).alias("simple_return"),
        ln(close / prev_close).alias("log_return"),
        (col("open") / prev_close - 1).alias("overnight_return"),
        (close / first(close).over(cumulative_window()) - 1).alias("cumulative_return"),
    )


def price_streaks(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` rising, falling or unchanged closes. A flat run suggests a stale feed."""
    close = col("close")
    prev_close = col("previous_close")
    direction = col("direction")
    return (
        bars.withColumn("previous_close", lag_bars("close"))
        .filter(prev_close.isNotNull())
        .withColumn(
            "direction",
            when(close > prev_close, "up")
            .when(close < prev_close, "down")
            .otherwise("flat"),
        )
        .withColumn("turns", direction != lag_bars(direction))
        .withColumn("run", count_if("turns").over(cumulative_window()))
        .groupBy("symbol", "run", direction)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("bars"),
            min_by(prev_close, "date").alias("from_close"),
            max_by(close, "date").alias("to_close"),
        )
        .filter(col("bars") >= min_bars)
        .select(
            "symbol",
            "start_date",
            "end_date",
            direction,
            "bars",
            "from_close",
            "to_close",
        )
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Detect splits from the gap between a close and the next open, and back-adjust earlier bars.

    A close outside its day's low-high range is a bad tick, so the gap after it is not treated as a split.
    """
    valid_close = when(col("close").between(col("low"), col("high")), col("close"))
    gap_ratio = when(col("open") > 0, try_divide(lag_bars(valid_close), col("open")))
    ratios = [float(ratio) for ratio in SPLIT_RATIOS] + [
        1 / ratio for ratio in SPLIT_RATIOS
    ]
    matches = [
        when(F.abs(col("gap") / ratio - 1) < SPLIT_TOLERANCE, ratio) for ratio in ratios
    ]
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = col("factor")
    return (
        bars.withColumn("gap", gap_ratio)
        .withColumn("split_ratio", coalesce(*matches, lit(1.0)))
        .withColumn(
            "factor", coalesce(product("split_ratio").over(later_bars_window), lit(1.0))
        )
        .select(
            *BAR_KEY,
            "split_ratio",
            factor,
            try_divide(col("close"), factor).alias("adj_close"),
            (col("volume") * factor).alias("adj_volume"),
        )
    )


def volume_spikes(
    bars: DataFrame, lookback: int = 20, multiple: float = 3.0
) -> DataFrame:
    """Return bars whose volume exceeds `multiple` times the median volume of the preceding `lookback` bars."""
    volume = col("volume")
    recent_volumes = col("recent")
    median_volume = col("usual_volume")
    return (
        bars.select(
            *BAR_KEY,
            volume,
            collect_list(volume).over(preceding(lookback)).alias("recent"),
        )
        .filter(
            (size(recent_volumes) == lookback)
            & (volume > multiple * array_min(recent_volumes))
        )
        .withColumn("recent", evaluate_once(sort_array(recent_volumes)))
        .withColumn("usual_volume", median_of_sorted(recent_volumes))
        .filter(volume > multiple * median_volume)
        .select(
            *BAR_KEY, volume, median_volume, (volume / median_volume).alias("ratio")
        )
    )
