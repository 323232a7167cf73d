"""Score each bar against its symbol's baseline to detect data errors that fixed validation rules miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    ln,
    log2,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from candlemill.analytics.series import symbol_window, lag_bars, relative_range
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS

ANOMALY_THRESHOLD = 8.0

_QUARTILES = [0.25, 0.5, 0.75]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bounds that prevent every tick of a low-volatility symbol from being flagged as an anomaly.
_MIN_PRICE_SCALE = 0.002
_MIN_VOLUME_SCALE = 0.1
_MIN_PRICE = 1e-9


def anomaly_scores(bars: DataFrame, limit: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each bar's `score`, the `signal` that produced it, and `is_anomaly` (score at or above `limit`).

    A symbol's baseline is the median and interquartile range of its own returns, ranges and volumes, both of
    which are robust to outliers. Each signal measures deviation from that baseline on a robust z-score scale:

    - `close_spike`: the close is far from both adjacent closes. A level shift, such as a split, doesn't count.
    - `open_gap`: the open is far from both the previous close and the same day's close.
    - `range`: the day's range is unusually wide.
    - `outside_range`: the open or close is outside the low-high range, measured on a much finer scale.
    - `volume`: the volume is far from that of the surrounding days.
    - `frozen`: all four prices match the previous day's. The rarer this is for the symbol, the higher the score.
    """
    history_window = Window.partitionBy("symbol")
    symbol_stats = {
        f"{name}_quartiles": percentile(name, _QUARTILES)
        for name in ("move", "width", "volume_shift")
    }
    symbol_stats["frozen_share"] = avg(col("frozen").cast("double"))
    with_stats = _build_features(bars).withColumns(
        {name: stat.over(history_window) for name, stat in symbol_stats.items()}
    )

    def robust_scale(name: str, min_scale: float) -> Column:
        quartiles = col(f"{name}_quartiles")
        return greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(min_scale))

    def subtract_median(name: str) -> Column:
        return col(name) - col(f"{name}_quartiles")[1]

    signals = {
        "close_spike": col("spike") / robust_scale("move", _MIN_PRICE_SCALE),
        "open_gap": col("gap") / robust_scale("move", _MIN_PRICE_SCALE),
        "range": subtract_median("width")
        / robust_scale("width", _MIN_PRICE_SCALE**0.5),
        "outside_range": col("overshoot") / _MIN_PRICE_SCALE * 2,
        "volume": F.abs(subtract_median("volume_shift"))
        / robust_scale("volume_shift", _MIN_VOLUME_SCALE),
        "frozen": when(col("frozen"), -4 * log2("frozen_share")),
    }
    scores = [
        struct(greatest(score, lit(0.0)).alias("score"), lit(name).alias("signal"))
        for name, score in signals.items()
    ]
    top_signals = with_stats.select(*BAR_KEY, greatest(*scores).alias("strongest"))
    return top_signals.select(*BAR_KEY, "strongest.*").withColumn(
        "is_anomaly", col("score") >= limit
    )


def _build_features(bars: DataFrame) -> DataFrame:
    open_, high, low, close = map(col, PRICE_COLUMNS)
    log_open = col("opened")
    log_close = col("closed")
    log_volume = col("traded")
    positive_open = greatest(open_, lit(_MIN_PRICE))
    log_bars = bars.withColumns(
        {"opened": ln(positive_open), "closed": ln(close), "traded": ln("volume")}
    )
    # The first and last bars have only one neighbor, so use the two nearest bars on the available side.
    prev_log_close = coalesce(
        lag_bars(log_close), lead(log_close, 2).over(symbol_window())
    )
    next_log_close = coalesce(
        lead(log_close).over(symbol_window()), lag_bars(log_close, 2)
    )
    centered_window = symbol_window().rowsBetween(-5, 5)
    neighbor_log_volume = try_divide(
        F.sum(log_volume).over(centered_window) - log_volume,
        count("*").over(centered_window) - 1,
    )
    prices = struct(*PRICE_COLUMNS)
    return log_bars.select(
        *BAR_KEY,
        (log_close - lag_bars(log_close)).alias("move"),
        greatest(
            log_close - greatest(prev_log_close, next_log_close),
            least(prev_log_close, next_log_close) - log_close,
        ).alias("spike"),
        least(F.abs(log_open - lag_bars(log_close)), F.abs(log_open - log_close)).alias(
            "gap"
        ),
        sqrt(F.abs(relative_range())).alias("width"),
        (
            greatest(greatest(open_, close) - high, low - least(open_, close)) / close
        ).alias("overshoot"),
        (log_volume - neighbor_log_volume).alias("volume_shift"),
        prices.eqNullSafe(lag_bars(prices)).alias("frozen"),
    )
