"""Signal evaluation: a moving average crossover backtest and a volume spike event study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    posexplode,
    product,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from candlemill.analytics.indicators import with_trend
from candlemill.analytics.market import with_market_return
from candlemill.analytics.returns import volume_spikes
from candlemill.analytics.series import (
    RETURN_LIMIT,
    symbol_window,
    compute_filtered_returns,
    lag_bars,
)
from candlemill.schemas import BAR_KEY


def crossover_backtest(
    bars: DataFrame, short: int = 20, long: int = 50, cost: float = 0.001
) -> DataFrame:
    """Backtest holding each symbol only while its short moving average is above its long one, versus buy-and-hold.

    Signals take effect on the next bar, and each trade incurs `cost` as a fraction of the position.
    Returns large enough to indicate a split or a bad tick are treated as 0.
    """
    daily_return = col("close") / lag_bars("close") - 1
    is_held = col("held")
    is_trade = is_held != coalesce(lag_bars("lead", 2) > 0, lit(False))
    strategy_growth = when(is_held, col("growth")).otherwise(1.0) * when(
        col("trades"), 1 - cost
    ).otherwise(1.0)
    return (
        with_trend(bars, short, long)
        .withColumn("held", lag_bars("lead") > 0)
        .withColumns(
            {
                "growth": when(
                    F.abs(daily_return) <= RETURN_LIMIT, 1 + daily_return
                ).otherwise(1.0),
                "trades": is_trade,
            }
        )
        .filter(is_held.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            count_if(is_held).alias("days_held"),
            count_if("trades").alias("trades"),
            (product(strategy_growth) - 1).alias("strategy_return"),
            (product("growth") - 1).alias("hold_return"),
        )
    )


def spike_event_study(bars: DataFrame, before: int = 5, after: int = 10) -> DataFrame:
    """Compute the mean excess return over the market at each `distance`, in bars, from a volume spike.

    `events` counts the spikes that have a bar at that distance. `measured` excludes those whose return is missing or
    large enough to indicate a split or a bad tick. Only spike rows are exploded into their event windows,
    which avoids a range self-join on each symbol's dates.
    """
    excess_return = col("neighbor.excess")
    returns = with_market_return(compute_filtered_returns(bars)).withColumn(
        "excess", expr("daily_return - market_return")
    )
    event_window_cols = [
        lead(struct("excess"), offset).over(symbol_window())
        for offset in range(-before, after + 1)
    ]
    return (
        bars.select(BAR_KEY)
        .join(returns, BAR_KEY, "left")
        .select(*BAR_KEY, array(*event_window_cols).alias("neighbors"))
        .join(volume_spikes(bars).select(BAR_KEY), BAR_KEY)
        .select(posexplode("neighbors").alias("place", "neighbor"))
        .filter("neighbor IS NOT NULL")
        .groupBy((col("place") - before).alias("distance"))
        .agg(
            count("*").alias("events"),
            count(excess_return).alias("measured"),
            avg(excess_return).alias("mean_excess"),
            try_divide(stddev_samp(excess_return), sqrt(count(excess_return))).alias(
                "standard_error"
            ),
            avg(F.abs(excess_return)).alias("mean_absolute_excess"),
        )
    )
