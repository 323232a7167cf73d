"""Technical indicators. Each value depends only on the current and earlier bars."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    unix_date,
    when,
)

from candlemill.analytics.series import (
    Series,
    bar_number,
    symbol_window,
    latest,
    apply_per_symbol,
    lag_bars,
    cumulative_window,
)
from candlemill.functions.rounding import MICROS_SCALE, exact_sum, to_units
from candlemill.schemas import BAR_KEY

WILDER_PERIOD = 14
YEAR_DAYS = 364


def moving_average_bands(bars: DataFrame) -> DataFrame:
    """Compute the 20, 50 and 200-bar simple moving averages (SMA) and Bollinger Bands, null until a window is full.

    Spark recomputes a sliding frame for every row, so the 200-bar SMA is derived from four 50-bar SMAs.
    """
    sma_columns = {
        f"sma_{size}": when(bar_number() >= size, avg("close").over(latest(size)))
        for size in (20, 50)
    }
    sma_20 = col("sma_20")
    sma_50 = col("sma_50")
    band_offset = col("width")
    return bars.withColumns(
        sma_columns | {"width": 2 * stddev_pop("close").over(latest(20))}
    ).select(
        *BAR_KEY,
        "close",
        sma_20,
        sma_50,
        (
            (
                sma_50
                + lag_bars(sma_50, 50)
                + lag_bars(sma_50, 100)
                + lag_bars(sma_50, 150)
            )
            / 4
        ).alias("sma_200"),
        (sma_20 + band_offset).alias("upper_band"),
        (sma_20 - band_offset).alias("lower_band"),
    )


def with_trend(bars: DataFrame, short: int, long: int) -> DataFrame:
    """Add `lead`, positive when the short SMA exceeds the long SMA, and drop each symbol's first `long - 1` bars.

    The averages are compared as exact sums, so rounding error cannot cause a crossover on a constant price.
    """

    def rolling_sum(size: int) -> Column:
        return col("total") - coalesce(lag_bars("total", size), lit(0))

    running_total = expr(exact_sum(to_units("close", MICROS_SCALE))).over(
        cumulative_window()
    )
    return (
        bars.withColumns({"total": running_total, "number": bar_number()})
        .withColumn("lead", rolling_sum(short) * long - rolling_sum(long) * short)
        .where(col("number") >= long)
    )


def average_crossovers(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Find the bars where the short SMA crosses the long SMA, with the return until the next crossover."""
    lead, side = col("lead"), col("side")
    return (
        with_trend(bars, short, long)
        .where(lead != 0)
        .withColumn("side", when(lead > 0, "above").otherwise("below"))
        .withColumn("crosses", side != lag_bars(side))
        .where("crosses")
        .select(
            *BAR_KEY,
            side,
            "close",
            F.lead("date").over(symbol_window()).alias("next_date"),
            (F.lead("close").over(symbol_window()) / col("close") - 1).alias(
                "return_to_next"
            ),
        )
    )


def year_high_low(bars: DataFrame) -> DataFrame:
    """Compute each bar's high and low over 52 calendar weeks, and flag new highs and lows.

    A sliding frame would scan a year of rows per bar. Instead, the calendar is split into fixed 52-week blocks, so
    a bar's lookback is a prefix of its own block plus a suffix of the previous one, each a running min/max.
    To compute the suffix, every bar is replicated into the next block.
    """
    epoch_day = unix_date("date")
    is_replica = col("lent")
    high, low, prior_high, prior_low = map(col, ("high", "low", "top", "bottom"))
    prefix_window = (
        Window.partitionBy("symbol", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = Window.partitionBy("symbol", "borrower").orderBy(desc("place"))
    return (
        bars.repartition("symbol")
        .withColumns(
            {
                "block": floor(epoch_day / YEAR_DAYS),
                "place": pmod(epoch_day, lit(YEAR_DAYS)),
            }
        )
        .withColumns(
            {
                "top": F.max(high).over(prefix_window),
                "bottom": F.min(low).over(prefix_window),
            }
        )
        .withColumn("lent", explode(lit([False, True])))
        .withColumn("borrower", col("block") + is_replica.cast("int"))
        .withColumns(
            {
                "top": greatest(
                    prior_high, F.max(when(is_replica, high)).over(suffix_window)
                ),
                "bottom": least(
                    prior_low, F.min(when(is_replica, low)).over(suffix_window)
                ),
            }
        )
        .where(~is_replica)
        .select(
            *BAR_KEY,
            greatest(high, prior_high).alias("high_52w"),
            least(low, prior_low).alias("low_52w"),
            (prior_high.isNotNull() & (high > prior_high)).alias("new_high"),
            (prior_low.isNotNull() & (low < prior_low)).alias("new_low"),
        )
    )


def ema_macd(bars: DataFrame) -> DataFrame:
    """Compute the 12 and 26-bar exponential moving averages of the close, the MACD, and its 9-bar signal line."""
    schema = "date date, ema_12 double, ema_26 double, macd double, macd_signal double"
    return apply_per_symbol(bars.select(*BAR_KEY, "close"), _macd, schema)


def rsi_atr(bars: DataFrame) -> DataFrame:
    """Compute Wilder's relative strength index and average true range, starting at each symbol's 15th bar."""
    schema = "date date, true_range double, atr double, rsi double"
    return apply_per_symbol(
        bars.select(*BAR_KEY, "high", "low", "close"), _wilder_indicators, schema
    )


def _exponential_average(values: np.ndarray, alpha: float) -> np.ndarray:
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _macd(series: Series) -> Series:
    fast, slow = (
        _exponential_average(series["close"], 2 / (span + 1)) for span in (12, 26)
    )
    signal = _exponential_average(fast - slow, 2 / (9 + 1))
    return {
        "date": series["date"],
        "ema_12": fast,
        "ema_26": slow,
        "macd": fast - slow,
        "macd_signal": signal,
    }


def _wilder_indicators(series: Series) -> Series | None:
    if len(series["close"]) <= WILDER_PERIOD:
        return None

    def smooth(values: np.ndarray) -> np.ndarray:
        return _exponential_average(
            np.append(values[:WILDER_PERIOD].mean(), values[WILDER_PERIOD:]),
            1 / WILDER_PERIOD,
        )

    high = series["high"][1:]
    low = series["low"][1:]
    prev_close = series["close"][:-1]
    change = np.diff(series["close"])
    true_range = np.maximum.reduce(
        [high - low, np.abs(high - prev_close), np.abs(low - prev_close)]
    )
    gain = smooth(np.maximum(change, 0))
    loss = smooth(np.maximum(-change, 0))
    return {
        "date": series["date"][WILDER_PERIOD:],
        "true_range": true_range[WILDER_PERIOD - 1 :],
        "atr": smooth(true_range),
        "rsi": np.divide(
            100 * gain, gain + loss, out=np.full_like(gain, 50), where=gain + loss > 0
        ),
    }
