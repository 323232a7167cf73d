"""Per-symbol risk metrics: volatility, drawdown, value at risk and return outliers."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    ln,
    sort_array,
    stddev_samp,
    struct,
    when,
    year,
)

from candlemill.analytics.series import (
    Series,
    bar_number,
    latest,
    compute_filtered_returns,
    apply_per_symbol,
    lag_bars,
    relative_range,
    cumulative_window,
)
from candlemill.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252


def rolling_volatility(bars: DataFrame, size: int = 21) -> DataFrame:
    """Compute annualised volatility and mean relative range over each full rolling window of `size` returns."""
    returns = bars.withColumn("log_return", ln(col("close") / lag_bars("close")))
    windowed = returns.select(
        *BAR_KEY,
        (
            stddev_samp("log_return").over(latest(size))
            * math.sqrt(TRADING_DAYS_PER_YEAR)
        ).alias("volatility"),
        avg(relative_range()).over(latest(size)).alias("relative_range"),
        bar_number().alias("number"),
    )
    return windowed.filter(col("number") > size).drop("number")


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from a peak close, with its peak, trough and recovery dates."""
    date = col("date")
    close = col("close")
    peak = col("peak")
    trough = col("worst")
    drawdown = struct((close / peak - 1).alias("change"), date, peak)
    has_drawdown = trough["change"] < 0
    return (
        bars.withColumn("peak", F.max(close).over(cumulative_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.max(1 - close / peak).alias("max_drawdown"),
            F.max(
                when(
                    has_drawdown & (date < trough["date"]) & (close == trough["peak"]),
                    date,
                )
            ).alias("peak_date"),
            F.min(when(has_drawdown, trough["date"])).alias("trough_date"),
            F.min(
                when(
                    has_drawdown & (date > trough["date"]) & (close >= trough["peak"]),
                    date,
                )
            ).alias("recovery_date"),
        )
    )


def value_at_risk(bars: DataFrame, min_days: int = 40) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall at 95% confidence, per symbol and year."""
    days, tail = col("days"), col("tail")
    threshold = element_at(tail, -1)
    tail_mean = aggregate(tail, lit(0.0), lambda acc, x: acc + x) / F.size(tail)
    return (
        compute_filtered_returns(bars)
        .groupBy("symbol", year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            sort_array(collect_list("daily_return")).alias("returns"),
        )
        .filter(days >= min_days)
        .withColumn("tail", F.slice("returns", 1, ceil(days / 20).cast("int")))
        .withColumns(
            {"var_95": 0 - threshold, "shortfall_95": 0 - least(tail_mean, threshold)}
        )
        .drop("returns", "tail")
    )


def return_outliers(
    bars: DataFrame, deviations: float = 4.0, min_returns: int = 30
) -> DataFrame:
    """Detect log-return outliers by iterative sigma clipping, so that a large outlier doesn't mask a smaller one."""

    def find_outliers(series: Series) -> Series | None:
        returns = np.log(series["close"][1:] / series["close"][:-1])
        if len(returns) < min_returns:
            return None
        clip_iteration = _sigma_clip_iterations(returns, deviations)
        is_outlier = clip_iteration > 0
        return {
            "date": series["date"][1:][is_outlier],
            "log_return": returns[is_outlier],
            "removed_in": clip_iteration[is_outlier],
        }

    return apply_per_symbol(
        bars.select(*BAR_KEY, "close"),
        find_outliers,
        "date date, log_return double, removed_in int",
    )


def _sigma_clip_iterations(values: np.ndarray, deviations: float) -> np.ndarray:
    """Return the 1-based iteration in which each value is clipped, or 0 for inliers."""
    clip_iteration = np.zeros(len(values), dtype=np.int32)
    while np.ptp(inliers := values[clip_iteration == 0]) > 0:
        is_outlier = (clip_iteration == 0) & (
            np.abs(values - inliers.mean()) > deviations * inliers.std(ddof=1)
        )
        if not is_outlier.any():
            break
        clip_iteration[is_outlier] = clip_iteration.max() + 1
    return clip_iteration
